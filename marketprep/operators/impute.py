"""Null filling: position-based interpolation and a least-squares regression imputer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketprep.functions.numeric import finite
from marketprep.operators import skew
from marketprep.operators.ordering import global_position, position_rows
from marketprep.operators.skew import HOT_SERIES_ROWS, series_sizes, spread_series

MIN_PREDICTORS = 2
MIN_KNOWN_TARGETS = 50


def _fill(value: Column, pos: Column, prev: Column, nxt: Column) -> Column:
    """Linear interpolation between the nearest known points, edges carried."""
    interp = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
    return (F.when(value.isNotNull(), value.cast("double"))
            .when(prev.isNotNull() & nxt.isNotNull(), interp)
            .when(nxt.isNotNull(), nxt["v"])
            .when(prev.isNotNull(), prev["v"]))


def interpolate_by_key(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[Column],
                       suffix: str = "") -> DataFrame:
    """Fill NULLs linearly by row position within each key group, then carry edge values.

    Positions follow ``order`` and count rows, not dates. A group with no
    known value stays NULL. Nearest known points come from running frames in
    both directions (a frame ending at the last row would be quadratic).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("__p", F.row_number().over(w))
    up = Window.partitionBy(*keys).orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.col("__p").desc()).rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    new = {}
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("__p").alias("p"), F.col(c).cast("double").alias("v")))
        new[c + suffix] = _fill(F.col(c), F.col("__p"), F.last(known, True).over(up), F.last(known, True).over(down))
    return out.withColumns(new).drop("__p")


def interpolate_in_order(df: DataFrame, cols: Sequence[str], order: Sequence[Column], suffix: str = "",
                         keys: Sequence[str] = (), rows_per_task: int | None = None) -> DataFrame:
    """Fill NULLs linearly by row position in ``order``, within each ``keys`` group if given.

    Rows are numbered by a range-partitioned sort on (keys, order) (see
    ``ordering``), so even a key holding a third of all rows spreads over
    many partitions. Each partition fills from its own rows and, at its
    edges, from the nearest known values of earlier and later partitions,
    found from one small summary row per partition; a carried value is used
    only when it belongs to the same key. No window spans a whole key, and
    in tables of more than ``rows_per_task`` rows each task fills a single
    partition of at most about so many (``skew.ROWS_PER_TASK`` unless given).
    """
    keys, rows_per_task = list(keys), rows_per_task or skew.ROWS_PER_TASK
    p = position_rows(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], rows_per_task=rows_per_task)
    rows = p.rows.withColumn("__pos", global_position(p))
    key_struct = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]) if keys else F.lit(0)

    def point(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col("__pos").alias("p"), F.col(c).cast("double").alias("v"),
                                                     key_struct.alias("k")))

    summary = rows.groupBy("__pid").agg(*[
        agg(point(c)).alias(f"{name}{i}") for i, c in enumerate(cols) for name, agg in (("f", F.min), ("l", F.max))
    ]).collect()
    by_pid = {r["__pid"]: r for r in summary}
    pids = sorted(by_pid)
    up = Window.partitionBy("__pid").orderBy("__idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("__pid").orderBy(F.col("__idx").desc()).rowsBetween(Window.unboundedPreceding,
                                                                                   Window.currentRow)
    point_type = rows.select(point(cols[0]).alias("x")).schema["x"].dataType.simpleString() if cols else ""
    key_types = [df.schema[k].dataType for k in keys]

    def lit_point(pt) -> Column:
        k = (F.struct(*[F.lit(pt["k"][f"k{j}"]).cast(t).alias(f"k{j}") for j, t in enumerate(key_types)])
             if keys else F.lit(0))
        return F.struct(F.lit(int(pt["p"])).cast("bigint").alias("p"), F.lit(float(pt["v"])).alias("v"),
                        k.alias("k"))

    new = {}
    for i, c in enumerate(cols):
        before, after, last_seen = {}, {}, None
        for pid in pids:
            before[pid] = last_seen
            if by_pid[pid][f"l{i}"] is not None:
                last_seen = by_pid[pid][f"l{i}"]
        first_seen = None
        for pid in reversed(pids):
            after[pid] = first_seen
            if by_pid[pid][f"f{i}"] is not None:
                first_seen = by_pid[pid][f"f{i}"]

        def carry(table):
            pairs = [(pid, pt) for pid, pt in table.items() if pt is not None]
            if not pairs:
                return F.lit(None).cast(point_type)
            m = F.create_map(*[x for pid, pt in pairs for x in (F.lit(pid), lit_point(pt))])
            return F.element_at(m, F.col("__pid"))

        def same_key(pt: Column) -> Column:
            return F.when(pt["k"].eqNullSafe(key_struct), pt)

        inner_prev, inner_next = F.last(point(c), True).over(up), F.last(point(c), True).over(down)
        prev = same_key(F.when(inner_prev.isNotNull(), inner_prev).otherwise(carry(before)))
        nxt = same_key(F.when(inner_next.isNotNull(), inner_next).otherwise(carry(after)))
        new[c + suffix] = _fill(F.col(c), F.col("__pos"), prev, nxt)
    if p.total > rows_per_task:
        rows = rows.repartitionById(max(p.offsets) + 1, F.col("__pid"))
    return rows.withColumns(new).drop("__pid", "__idx", "__pos")


def interpolate(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[Column],
                suffix: str = "", hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Linear interpolation within key groups: windows per group, or a range-partitioned pass past ``hot_rows``."""
    if not keys:
        return interpolate_in_order(df, cols, order, suffix)
    largest, rows = series_sizes(df, keys)
    if largest > hot_rows:
        return interpolate_in_order(df, cols, order, suffix, keys=keys)
    return interpolate_by_key(spread_series(df, keys, rows), cols, keys, order, suffix)


# ---------------------------------------------------------------------------
# Least squares
# ---------------------------------------------------------------------------

def _design(cols: Sequence[str]) -> list[Column]:
    return [F.coalesce(finite(F.col(c).cast("double")), F.lit(0.0)).alias(f"__x{i}") for i, c in enumerate(cols)]


def centred_gram(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and the centred cross-product matrix of ``cols`` (NULL counts as 0).

    Means come from one aggregate; each task then sums its centred outer
    products with NumPy, and Spark adds the per-task matrices by cell.
    """
    k = len(cols)
    design = df.select(*_design(cols))
    row = design.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"__x{i}").alias(f"m{i}") for i in range(k)]).collect()[0]
    n = int(row["n"])
    if n == 0:
        return 0, np.zeros(k), np.zeros((k, k))
    means = np.array([row[f"m{i}"] for i in range(k)], dtype="float64")

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((k, k))
        for b in batches:
            x = b.to_numpy(dtype="float64") - means
            acc += x.T @ x
        iu = np.triu_indices(k)
        yield pd.DataFrame({"cell": (iu[0] * k + iu[1]).astype("int32"), "v": acc[iu]})

    cells = (design.mapInPandas(partial, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect())
    gram = np.zeros((k, k))
    for r in cells:
        i, j = divmod(r["cell"], k)
        gram[i, j] = gram[j, i] = r["v"]
    return n, means, gram


@dataclass
class RegressionImputer:
    """Least squares with an intercept, ``target ~ predictors``, fitted on rows with a known target.

    NULL predictors count as 0 when fitting and predicting. Only NULL targets
    are replaced. Rank-deficient designs (complete one-hot sets, duplicated
    columns) get the minimum-norm solution, whose in-sample predictions equal
    any other least-squares solution's.
    """

    target: str
    predictors: Sequence[str]
    intercept: float = 0.0
    coef: list[float] = field(default_factory=list)
    n: int = 0

    def fit(self, train: DataFrame) -> RegressionImputer:
        known = train.where(finite(F.col(self.target).cast("double")).isNotNull())
        n, means, gram = centred_gram(known, [*self.predictors, self.target])
        return self.solve(n, means, gram)

    def solve(self, n: int, means: np.ndarray, gram: np.ndarray) -> RegressionImputer:
        """Fit from the row count, means and centred cross-products of predictors then target."""
        self.n = int(n)
        k = len(self.predictors)
        if n == 0:
            self.coef, self.intercept = [0.0] * k, 0.0
            return self
        sxx, sxy = gram[:k, :k], gram[:k, k]
        scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
        # A column is constant if its spread is rounding noise next to its own values, whatever the others' units.
        live = scale > 1e-12 * np.sqrt(scale**2 + n * np.asarray(means[:k], float) ** 2)
        beta = np.zeros(k)
        if live.any():
            d = scale[live]
            a = sxx[np.ix_(live, live)] / np.outer(d, d)
            sol, *_ = np.linalg.lstsq(a, sxy[live] / d, rcond=1e-10)
            beta[live] = sol / d
        self.coef = beta.tolist()
        self.intercept = float(means[k] - beta @ means[:k])
        return self

    def _value(self, c: str) -> Column:
        return finite(F.col(c).cast("double"))

    def prediction(self) -> Column:
        terms = [F.lit(self.intercept)]
        terms += [F.lit(b) * F.coalesce(self._value(c), F.lit(0.0)) for c, b in zip(self.predictors, self.coef)
                  if b != 0.0]
        # A balanced sum keeps the generated code shallow for designs with many predictors.
        while len(terms) > 1:
            terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
        return terms[0]

    def transform(self, df: DataFrame, flag: str | None = None) -> DataFrame:
        y = self._value(self.target)
        cols = {self.target: F.coalesce(y, self.prediction())}
        if flag:
            cols = {flag: y.isNull(), **cols}
        return df.withColumns(cols)


# ---------------------------------------------------------------------------
# Many sequential regressions from one pass
# ---------------------------------------------------------------------------

LOCAL_PATTERNS = 2000  # matrices worked on by the driver, some 20 KB each; more of them stay on the executors
HELD_PATTERNS = 500  # matrices that a task holds at a time
BRANCH = 100  # matrices added by a task at each level of the tree

Fill = tuple[int, int, np.ndarray]  # place among the nullable columns, row that it replaces, and that row


def _pattern(nullable: Sequence[str]) -> Column:
    if not nullable:
        return F.lit("")
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in nullable])


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"pat": rows["pat"][:1], "branch": rows["branch"][:1] // BRANCH, "m": [np.sum(np.stack(rows["m"]), axis=0)]})


def column_means(df: DataFrame, cols: Sequence[str]) -> tuple[int, dict[str, int], dict[str, float]]:
    """The number of rows, and per column the missing (or not finite) values and the mean with these as 0."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, missing, total = 0, np.zeros(len(cols), np.int64), np.zeros(len(cols))
        for b in batches:
            x = b.to_numpy(dtype="float64")
            known = np.isfinite(x)
            rows, missing, total = rows + len(x), missing + (~known).sum(0), total + np.where(known, x, 0.0).sum(0)
        yield pd.DataFrame({"i": range(len(cols)), "rows": rows, "missing": missing, "total": total})

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(sums, "i int, rows long, missing long, total double")
    found = {r["i"]: r for r in parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("rows", "missing", "total")]).collect()}
    rows = found[0]["rows"] if found else 0
    return rows, {c: found[i]["missing"] if rows else 0 for i, c in enumerate(cols)}, {c: found[i]["total"] / rows if rows else 0.0 for i, c in enumerate(cols)}


def packed_moments(design: DataFrame, shift: np.ndarray) -> DataFrame:
    """One row per null pattern with the packed cross products of an intercept and the shifted design columns.

    Every task sends one packed matrix per pattern it met. Each level of a tree adds at most BRANCH times fewer of them.
    """
    k = len(shift) + 1
    upper = np.triu_indices(k)
    schema = "pat string, branch int, m array<double>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, sums = TaskContext.get().partitionId(), {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"pat": list(sums), "branch": task // BRANCH, "m": [m[upper] for m in sums.values()]})

        for b in batches:
            z = np.c_[np.ones(len(b)), b.iloc[:, 1:].to_numpy(dtype="float64") - shift]
            for pat, at in b.groupby("__pat").indices.items():
                sums[pat] = sums.get(pat, 0.0) + z[at].T @ z[at]
                if len(sums) >= HELD_PATTERNS:
                    yield rows()
                    sums = {}
        if sums:
            yield rows()

    return (design.mapInPandas(partial, schema).groupBy("pat", "branch").applyInPandas(_add, schema)
            .groupBy("pat").applyInPandas(_add, schema).select("pat", "m"))


def filled_moments(patterns: Iterable[tuple[str, np.ndarray]], k: int, fills: Sequence[Fill], target: int, rows: Sequence[int]) -> np.ndarray:
    """Cross products of some design columns with all earlier fills in place, over the rows that know the target.

    Within a pattern all fills together are one linear map of a row, so the moments ``S`` of the raw data become ``A S A'``.
    """
    total, upper = np.zeros((len(rows), len(rows))), np.triu_indices(k)
    for pat, packed in patterns:
        if pat[target] == "1":
            continue
        s, a = np.zeros((k, k)), np.eye(k)
        s[upper] = packed
        s += np.triu(s, 1).T
        for place, row, values in fills:
            if pat[place] == "1":
                a[row] = values @ a
        total += a[rows] @ s @ a[rows].T
    return total


@dataclass
class PatternMoments:
    """Moments of the design per pattern of NULL columns, from which a whole chain of regressions is fitted.

    Every row belongs to the pattern of the ``nullable`` columns that are NULL in it. The data are read once for all
    models, whatever the number of patterns: few matrices are handled by the driver, many by the tasks that hold them.
    Values are shifted by their means first to keep the sums accurate.
    """

    cols: list[str]
    nullable: list[str]
    shift: np.ndarray
    patterns: DataFrame | list[tuple[str, np.ndarray]]
    fills: list[Fill] = field(default_factory=list)

    @classmethod
    def compute(cls, train: DataFrame, cols: Sequence[str], nullable: Sequence[str], means: Mapping[str, float],
                store: Callable[[DataFrame], DataFrame], local_patterns: int = LOCAL_PATTERNS) -> PatternMoments:
        """One pass for the moments, which ``store`` keeps for the fits. ``means`` of the columns need not be exact."""
        cols, nullable = list(cols), list(nullable)
        design = train.select(_pattern(nullable).alias("__pat"), *_design(cols))
        shift = np.array([means[c] for c in cols], dtype="float64")
        patterns = store(packed_moments(design, shift))
        rows = patterns.limit(local_patterns + 1).collect()
        if len(rows) <= local_patterns:
            patterns = [(r["pat"], np.array(r["m"])) for r in rows]
        return cls(cols, nullable, shift, patterns)

    def moments(self, target: int, rows: Sequence[int]) -> np.ndarray:
        k, fills = len(self.cols) + 1, list(self.fills)
        if isinstance(self.patterns, list):
            return filled_moments(self.patterns, k, fills, target, rows)

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = [filled_moments(zip(b["pat"], b["m"]), k, fills, target, rows).ravel() for b in batches]
            yield pd.DataFrame({"m": [np.sum(sums, axis=0)] if sums else []})

        parts = self.patterns.mapInPandas(partial, "m array<double>").collect()
        return np.sum([r["m"] for r in parts] or [np.zeros(len(rows) ** 2)], axis=0).reshape(len(rows), len(rows))

    def fit(self, target: str, predictors: Sequence[str]) -> RegressionImputer:
        """Fit ``target`` on rows where it is known, with every earlier fill in place, then record its fill."""
        t = self.nullable.index(target)
        z = [0, *[self.cols.index(p) + 1 for p in predictors], self.cols.index(target) + 1]
        g = self.moments(t, z)
        n = g[0, 0]
        model = RegressionImputer(target, list(predictors))
        if n < 0.5:
            return model.solve(0, np.zeros(0), np.zeros((0, 0)))
        mean_z = g[0, 1:] / n
        centred = g[1:, 1:] - n * np.outer(mean_z, mean_z)
        model.solve(int(round(n)), mean_z + self.shift[np.array(z[1:]) - 1], centred)
        row = np.zeros(len(self.cols) + 1)
        beta, pz = np.array(model.coef), np.array(z[1:-1])
        row[0] = model.intercept - self.shift[z[-1] - 1] + float(beta @ self.shift[pz - 1])
        row[pz] = beta
        self.fills.append((t, z[-1], row))
        return model


def apply_fills(df: DataFrame, models: Sequence[RegressionImputer]) -> DataFrame:
    """Apply a chain of regression fills, each of which sees the fills before it. Filled columns become double.

    Only rows with a missing target go through Python: a long chain of wide linear expressions would give generated
    code too large to compile, so it runs as NumPy products on Arrow batches. ``df`` is read twice and should be stored.
    """
    if not models:
        return df
    targets = {m.target for m in models}
    df = df.withColumns({t: finite(F.col(t).cast("double")) for t in targets})
    specs = [(m.target, list(m.predictors), np.asarray(m.coef, dtype="float64"), float(m.intercept))
             for m in models]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            used = list(dict.fromkeys(c for target, preds, *_ in specs for c in (target, *preds)))
            x = b[used].apply(pd.to_numeric, errors="coerce").to_numpy(dtype="float64", copy=True)
            missing, place = ~np.isfinite(x), {c: i for i, c in enumerate(used)}
            x[missing] = 0.0
            for target, preds, coef, b0 in specs:
                rows = np.flatnonzero(missing[:, place[target]])
                x[rows, place[target]] = b0 + x[np.ix_(rows, [place[c] for c in preds])] @ coef
            yield b.assign(**{t: x[:, place[t]] for t in targets})

    gaps = reduce(or_, [F.col(t).isNull() for t in sorted(targets)])
    return df.where(~gaps).unionByName(df.where(gaps).mapInPandas(fill, df.schema))
