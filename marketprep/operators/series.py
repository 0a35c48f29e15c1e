"""Per-series window features over a panel of daily bars.

A series is one key (a ticker) in row order; lags and trailing windows count
rows, not calendar days. Trailing statistics exclude the current row and are
NULL unless every one of the ``n`` rows exists and is non-null. All features
of one series share one window partitioning, so the panel is shuffled once by
the series key and every statistic is computed inside that exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketprep.functions.numeric import RATIO_EPSILON, finite, log_ratio, ratio_minus_one, safe_div

# Row order within a series: by date, ties by the bar's values (nulls first).
BAR_ORDER = ("date", "open", "high", "low", "close", "volume")


def series_window(key: str | Sequence[str] = "ticker", order: Sequence[str] = BAR_ORDER) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def prev(col: str | Column, w: WindowSpec, k: int = 1) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lag(c, k).over(w)


def pct_change(col: str, w: WindowSpec) -> Column:
    """``x / previous - 1``; NULL on the first row, on NULL inputs and on a zero divisor."""
    return ratio_minus_one(F.col(col), prev(col, w))


def log_change(col: str, w: WindowSpec) -> Column:
    """``ln(x / previous)``; NULL when the ratio is NULL or not positive."""
    return log_ratio(F.col(col), prev(col, w))


def opening_gap(w: WindowSpec, open_col: str = "open", close_col: str = "close") -> Column:
    """``(open - previous close) / previous close``."""
    pc = prev(close_col, w)
    return safe_div(F.col(open_col) - pc, pc)


def trailing_mean(col: str | Column, w: WindowSpec, n: int) -> Column:
    """Mean of the ``n`` rows before the current one; NULL unless all ``n`` are present."""
    c = F.col(col) if isinstance(col, str) else col
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def trailing_mean_incl(col: str | Column, w: WindowSpec, n: int) -> Column:
    """Mean of the ``n`` rows ending at the current one; NULL unless all ``n`` are present."""
    c = F.col(col) if isinstance(col, str) else col
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def trailing_std(col: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation of the ``n`` rows before the current one."""
    c = F.col(col) if isinstance(col, str) else col
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, F.stddev_samp(c).over(frame))


def ratio_to(col: str | Column, mean: Column, eps: float = RATIO_EPSILON) -> Column:
    """``x / (mean + eps)``, NULL when either is NULL or the divisor is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return safe_div(c, mean + F.lit(eps))


def add_lags(df: DataFrame, col: str, w: WindowSpec, offsets: Sequence[int], name: str) -> DataFrame:
    """``name.format(k=k)`` is ``col`` from ``k`` rows earlier, for each offset."""
    return df.withColumns({name.format(k=k): prev(col, w, k) for k in offsets})


# ---------------------------------------------------------------------------
# Exponentially weighted mean
# ---------------------------------------------------------------------------

def _block_rows(spans: Sequence[float]) -> int:
    """Rows per block so that one block ages every weight below 1e-17.

    Within a block weights are ``r**-p`` for offsets ``p``; the block is kept
    short enough that these stay far inside double range.
    """
    rows = 1
    for s in spans:
        r = (s - 1.0) / (s + 1.0)
        if r > 0:
            rows = max(rows, math.ceil(math.log(1e-17) / math.log(r)))
    for s in spans:
        r = (s - 1.0) / (s + 1.0)
        if r > 0 and rows * -math.log(r) > 600:
            raise ValueError(f"spans {list(spans)} are too far apart to share one block size")
    return rows


def add_ewm_means(df: DataFrame, col: str, key: str | Sequence[str], pos_order: Sequence[str],
                  spans: dict[str, float]) -> DataFrame:
    """Add exponentially weighted means of ``col`` (one output column per span).

    With ``r = (span - 1) / (span + 1)`` the mean at row ``t`` is
    ``sum(r**(t-i) * x_i) / sum(r**(t-i))`` over earlier-or-equal rows with a
    non-null ``x_i``; NULL rows add nothing but still age older values. The
    mean is NULL before the first non-null value.

    A single running sum of ``r**-i * x_i`` overflows on long series, so each
    series is cut into blocks of ``B`` rows: a row's numerator and
    denominator are the running sums within its block plus ``r**B`` times the
    previous block's totals. Blocks further back weigh less than 1e-17 next
    to the latest value. The result is computed at non-null rows and carried
    forward to NULL rows, where it is unchanged because aging scales the
    numerator and denominator alike.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(c).asc_nulls_first() for c in pos_order]
    w = Window.partitionBy(*keys).orderBy(*order)
    decaying = {name: s for name, s in spans.items() if s > 1}
    out = df
    tmp = ["__ewm_pos", "__ewm_block", "__ewm_off"]
    if decaying:
        b = _block_rows(list(decaying.values()))
        out = out.withColumn("__ewm_pos", F.row_number().over(w) - 1)
        out = out.withColumns({
            "__ewm_block": F.floor(F.col("__ewm_pos") / b),
            "__ewm_off": F.col("__ewm_pos") % b,
        })
        in_block = Window.partitionBy(*keys, "__ewm_block").orderBy("__ewm_pos").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        prev_block = Window.partitionBy(*keys).orderBy("__ewm_block").rangeBetween(-1, -1)
        x = F.col(col)
        present = x.isNotNull()
        for name, s in decaying.items():
            r = (s - 1.0) / (s + 1.0)
            wx, wd = f"__{name}_wx", f"__{name}_wd"
            out = out.withColumns({
                wx: F.when(present, x * F.pow(F.lit(1.0 / r), F.col("__ewm_off"))),
                wd: F.when(present, F.pow(F.lit(1.0 / r), F.col("__ewm_off"))),
            })
            rb = F.lit(r ** b)
            num = F.sum(wx).over(in_block) + rb * F.coalesce(F.sum(wx).over(prev_block), F.lit(0.0))
            den = F.sum(wd).over(in_block) + rb * F.coalesce(F.sum(wd).over(prev_block), F.lit(0.0))
            out = out.withColumn(name, F.when(present, num / den))
            out = out.withColumn(name, F.last(name, ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            tmp += [wx, wd]
    for name, s in spans.items():
        if s <= 1:
            # r = 0: the mean is the latest non-null value.
            out = out.withColumn(name, F.last(col, ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return out.drop(*[c for c in tmp if c in out.columns])


__all__ = [
    "BAR_ORDER", "series_window", "prev", "pct_change", "log_change", "opening_gap", "trailing_mean",
    "trailing_mean_incl", "trailing_std", "ratio_to", "add_lags", "add_ewm_means", "finite",
]
