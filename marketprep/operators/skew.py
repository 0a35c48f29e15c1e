"""Per-series window features that stay parallel when one series holds much of the table.

A window partitioned by the series key puts each series in one task. When a
series is hot (a ticker with a third of all bars, say), its rows are instead
range-partitioned on (key, order) into many partitions. Each partition is
then given a halo: copies of the last ``halo`` rows of the same series that
lie in earlier partitions. Window features whose look-back fits in the halo
are computed per (partition, key) and the halo copies are dropped, so every
row gets the value it would get from a window over its whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketprep.session import ensure_checkpoint_dir

# Rows of look-back carried into each partition: two blocks of the exponentially
# weighted means (508 rows each for span 26), plus the 30-row windows and lags.
HALO_ROWS = 1100
# A series above this many rows is split across range partitions.
HOT_SERIES_ROWS = 20_000_000
# Window features make wide rows that a task sorts several times, so it is given series of about this many rows in all.
ROWS_PER_TASK = 100_000
# Above this many halo ranges the small range table is joined without a broadcast.
MAX_BROADCAST_RANGES = 1_000_000
_LOW_BITS = (1 << 33) - 1


def series_sizes(df: DataFrame, key: str | Sequence[str]) -> tuple[int, int]:
    """Rows of the largest series and of all (one aggregate, combined map-side)."""
    keys = [key] if isinstance(key, str) else list(key)
    row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("m"), F.sum("n").alias("all")).collect()[0]
    return int(row["m"] or 0), int(row["all"] or 0)


def spread_series(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many parts as its ``rows`` need.

    Left to itself, Spark sizes tasks by the narrow rows it shuffles, not by the wide ones made of them.
    Small tables stay as they are.
    """
    parts = -(-rows // ROWS_PER_TASK)
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts, *keys) if parts > least else df


def _order(key: str, order: Sequence[str]) -> list[Column]:
    return [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]


def with_halo(df: DataFrame, key: str, order: Sequence[str], halo: int = HALO_ROWS,
              partitions: int | None = None, ahead: int = 0) -> DataFrame:
    """``df`` range-partitioned on (key, order) with ``__pid``, plus halo copies flagged by ``__halo``.

    The copies are the ``halo`` rows before each partition and the ``ahead`` rows behind it.
    Rows equal in key and order share a partition: a window could not tell which of them comes first,
    and might drop the wrong one with the halo.

    Rows are numbered inside each range partition from the partition's sort
    (no extra shuffle). One small summary row per (partition, key) gives each
    partition's first position in its series, from which the driver lists
    the ranges of earlier rows each partition needs. The numbered rows are
    checkpointed, so positions stay fixed if a stage is recomputed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order(key, order)
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = (ranged.withColumn("__mid", mid)
                .withColumns({"__pid": F.shiftright(F.col("__mid"), 33).cast("int"),
                              "__idx": F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))})
                .drop("__mid").checkpoint(eager=True))
    summary = (numbered.groupBy(key, "__pid")
               .agg(F.min("__idx").alias("first"), F.count(F.lit(1)).alias("n")).collect())
    by_key: dict[object, list] = {}
    for r in summary:
        by_key.setdefault(r[key], []).append((r["__pid"], r["first"], r["n"]))
    ranges = []
    for k, parts in by_key.items():
        parts.sort()
        starts, pos = [], 0
        for pid, first, n in parts:
            starts.append(pos)
            pos += n
        for j, (q, _, _) in enumerate(parts):
            lo, hi = max(0, starts[j] - halo), starts[j]
            for i in range(j - 1, -1, -1):
                p, first, n = parts[i]
                a, b = max(lo, starts[i]), min(hi, starts[i] + n)
                if a < b:
                    ranges.append((k, p, first + a - starts[i], first + b - starts[i], q))
                if starts[i] <= lo:
                    break
            end = starts[j] + parts[j][2]
            for i in range(j + 1, len(parts)):
                p, first, n = parts[i]
                if starts[i] >= end + ahead:
                    break
                ranges.append((k, p, first, first + min(n, end + ahead - starts[i]), q))
    rows = numbered.withColumn("__halo", F.lit(False))
    if not ranges:
        return rows
    key_type = df.schema[key].dataType.simpleString()
    spec = spark.createDataFrame(ranges, f"__k {key_type}, __src int, __lo bigint, __hi bigint, __dst int")
    if len(ranges) <= MAX_BROADCAST_RANGES:
        spec = F.broadcast(spec)
    cond = [numbered[key].eqNullSafe(spec["__k"]), numbered["__pid"] == spec["__src"],
            numbered["__idx"] >= spec["__lo"], numbered["__idx"] < spec["__hi"]]
    copies = (numbered.join(spec, cond).withColumn("__pid", F.col("__dst"))
              .drop("__k", "__src", "__lo", "__hi", "__dst").withColumn("__halo", F.lit(True)))
    return rows.unionByName(copies)


def per_series(df: DataFrame, key: str, order: Sequence[str], fn: Callable[[DataFrame, list[str]], DataFrame],
               halo: int = HALO_ROWS, hot_rows: int = HOT_SERIES_ROWS, partitions: int | None = None,
               carried: Sequence[str] = (), ahead: int = 0) -> DataFrame:
    """Apply window features ``fn(df, keys)`` per series, splitting hot series across partitions.

    ``fn`` may look back at most ``halo`` rows and forward ``ahead`` rows within ``keys``. With
    no series above ``hot_rows`` it runs once over ``[key]``. Columns in
    ``carried`` keep their last value through rows without one, however many;
    it is handed on from partition to partition.
    """
    largest, rows = series_sizes(df, key)
    if largest <= hot_rows:
        return fn(spread_series(df, [key], rows), [key])
    spread = with_halo(df, key, order, halo, partitions, ahead)
    out = fn(spread, ["__pid", key])
    out = out.where(~F.col("__halo"))
    if carried:
        last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))))["value"].alias(f"__last_{c}")
                for c in carried]
        before = Window.partitionBy("__key").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
        ends = out.groupBy("__pid", F.col(key).alias("__key")).agg(*last).select("__pid", "__key", *[
            F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__last_{c}") for c in carried])
        ends = ends.withColumnRenamed("__pid", "__end_pid")
        out = out.join(ends, (F.col("__pid") == F.col("__end_pid")) & F.col(key).eqNullSafe(F.col("__key")), "left")
        out = out.withColumns({c: F.coalesce(c, f"__last_{c}") for c in carried}).drop("__end_pid", "__key", *[f"__last_{c}" for c in carried])
    return out.drop("__pid", "__idx", "__halo")
