"""Robust and standard scaling fitted on training rows, applied by projection.

Fitting reads only the rows it is given (the training side); the fitted
state is a small dict of statistics per column that can be stored as JSON
and applied to any split.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketprep.functions.numeric import finite

QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of the approximate quartiles: relative rank error 1 / accuracy.
APPROX_ACCURACY = 10_000
FEW_VALUES = 5_000  # per quantile, read by the driver


@dataclass
class Bracket:
    """Two observed values between which the neighbouring ranks ``first`` and ``last`` (from 0) of a column lie."""

    column: str
    first: int
    last: int
    low: float
    high: float
    read: bool  # whether few enough values lie within to read them
    margin: float = 2.0  # ranks that a sketch may be off, in units of its accuracy


def tally(values: DataFrame, brackets: Sequence[Bracket]) -> dict[int, Row]:
    """How many values of its column are below each bracket, equal to its low end, within it and up to its high end.

    One pass for all brackets; every task sends one row per bracket, with the values within where these are to be read.
    """
    bounds = [(values.columns.index(b.column), b.low, b.high, b.read) for b in brackets]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, held = np.zeros((len(bounds), 4), np.int64), [[] for _ in bounds]
        for batch in batches:
            columns = [batch[c].to_numpy(dtype="float64") for c in batch]
            for i, (at, low, high, read) in enumerate(bounds):
                v = columns[at]
                within = (v > low) & (v < high)
                sums[i] += (v < low).sum(), (v == low).sum(), within.sum(), (v <= high).sum()
                if read:
                    held[i].append(v[within])
        yield pd.DataFrame({"i": range(len(bounds)), **dict(zip(("below", "low", "inside", "upto"), sums.T)), "held": [np.concatenate(h) if h else np.zeros(0) for h in held]})

    parts = values.mapInPandas(count, "i int, below long, low long, inside long, upto long, held array<double>")
    return {r["i"]: r for r in parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("below", "low", "inside", "upto")],
                                                      F.sort_array(F.flatten(F.collect_list("held"))).alias("held")).collect()}


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES, accuracy: int = APPROX_ACCURACY,
                    few: int = FEW_VALUES) -> tuple[dict[str, dict[float, float | None]], dict[str, int]]:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``, for every column at once.

    A sketch brackets each quantile between two observed values. A counting pass tells how many values are below and
    within each bracket, and reads those within if there are at most about ``few``; otherwise a sketch of them narrows
    the bracket by thousands of times. No value is sorted, shuffled or stored as a whole, and each pass serves all columns.
    """
    result: dict[str, dict[float, float | None]] = {c: {p: None for p in probs} for c in cols}
    if not cols:
        return result, {}
    values = df.select(*[finite(F.col(c).cast("double")).alias(c) for c in cols])
    sides = [min(max(p + side / accuracy, 0.0), 1.0) for p in probs for side in (-2, 2)]
    row = values.agg(*[agg for i, c in enumerate(cols) for agg in (
        F.count(c).alias(f"n{i}"), F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"), F.percentile_approx(c, sides, accuracy).alias(f"q{i}"))]).first()
    counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    ends = {c: (row[f"min{i}"], row[f"max{i}"]) for i, c in enumerate(cols)}
    left: dict[tuple[str, float], Bracket] = {}
    for i, c in enumerate(cols):
        for k, p in enumerate(probs):
            if counts[c]:
                at = p * (counts[c] - 1)
                low, high = ends[c] if counts[c] <= few else row[f"q{i}"][2 * k : 2 * k + 2]
                left[c, p] = Bracket(c, math.floor(at), math.ceil(at), low, high, counts[c] <= few or 4 * counts[c] / accuracy <= few)
    while left:
        items, large = list(left.items()), []
        found = tally(values, [b for _, b in items])
        for i, ((c, p), b) in enumerate(items):
            r = found[i]
            before = r["below"] + r["low"]
            if b.first < r["below"] or b.last >= r["upto"]:  # the sketch missed it: start from all values
                (b.low, b.high), b.margin, b.read = ends[c], 4 * b.margin, counts[c] <= few
            elif b.read or b.last < before or b.first >= before + r["inside"]:
                at_rank = [b.low if k < before else b.high if k >= before + r["inside"] else r["held"][k - before] for k in (b.first, b.last)]
                result[c][p] = at_rank[0] + (at_rank[1] - at_rank[0]) * (p * (counts[c] - 1) - b.first)
                del left[c, p]
            elif r["inside"] <= few:
                b.read = True
            else:
                aim = [min(max((k - before) / r["inside"] + side / accuracy, 0.0), 1.0) for k, side in ((b.first, -b.margin), (b.last, b.margin))]
                large.append((b, before, r["inside"], aim))
        if large:
            inside = [F.when((F.col(b.column) > F.lit(b.low)) & (F.col(b.column) < F.lit(b.high)), F.col(b.column)) for b, *_ in large]
            sketch = values.agg(*[F.percentile_approx(v, aim, accuracy).alias(f"q{i}") for i, (v, (*_, aim)) in enumerate(zip(inside, large))]).first()
            for (b, before, n, _), (low, high) in zip(large, sketch):
                b.low, b.high = b.low if b.first < before else low, b.high if b.last >= before + n else high
                b.read = 2 * b.margin * n / accuracy <= few
    return result, counts


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                     accuracy: int = APPROX_ACCURACY) -> tuple[dict[str, list[float | None]], dict[str, int]]:
    """Greenwald-Khanna quantile sketches (``percentile_approx``), one aggregate for all columns.

    Each value returned is an observed value whose rank is within ``n / accuracy`` of ``p * n``.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = finite(F.col(c).cast("double"))
        aggs += [F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).collect()[0]
    return ({c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(cols)},
            {c: int(row[f"n{i}"]) for i, c in enumerate(cols)})


@dataclass
class RobustScaler:
    """``(x - median) / (Q3 - Q1)``, dividing by 1 when the range is 0; NULLs stay NULL."""

    cols: Sequence[str]
    approximate: bool = False
    stats: dict[str, dict] = field(default_factory=dict)

    def fit(self, train: DataFrame) -> RobustScaler:
        if self.approximate:
            qs, counts = approx_quantiles(train, self.cols)
            q = {c: dict(zip(QUARTILES, qs[c])) for c in self.cols}
        else:
            q, counts = exact_quantiles(train, self.cols)
        self.stats = {c: {"n": counts[c], "q1": q[c][0.25], "median": q[c][0.5], "q3": q[c][0.75]} for c in self.cols}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c in self.cols:
            s = self.stats.get(c)
            if not s or s["n"] == 0:
                continue
            iqr = s["q3"] - s["q1"]
            new[c] = (finite(F.col(c).cast("double")) - F.lit(s["median"])) / F.lit(iqr if iqr != 0 else 1.0)
        return df.withColumns(new) if new else df


@dataclass
class StandardScaler:
    """``(x - mean) / sd`` with the population deviation, dividing by 1 when it is 0."""

    cols: Sequence[str]
    stats: dict[str, dict] = field(default_factory=dict)

    def fit(self, train: DataFrame) -> StandardScaler:
        aggs = []
        for i, c in enumerate(self.cols):
            v = finite(F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = train.agg(*aggs).collect()[0]
        self.stats = {c: {"n": int(row[f"n{i}"]), "mean": row[f"m{i}"], "sd": row[f"s{i}"]}
                      for i, c in enumerate(self.cols)}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c in self.cols:
            s = self.stats.get(c)
            if not s or s["n"] == 0:
                continue
            sd = s["sd"] if s["sd"] else 1.0
            new[c] = (finite(F.col(c).cast("double")) - F.lit(s["mean"])) / F.lit(sd)
        return df.withColumns(new) if new else df


def scaler_state(robust: RobustScaler | None, standard: StandardScaler | None) -> list[dict]:
    """Fitted statistics as plain records, one per scaled column."""
    out = []
    if robust:
        for c in robust.cols:
            s = robust.stats[c]
            out.append({"column_name": c, "method": "robust", "n": s["n"], "q1": s["q1"], "median": s["median"],
                        "q3": s["q3"], "mean": None, "sd": None})
    if standard:
        for c in standard.cols:
            s = standard.stats[c]
            out.append({"column_name": c, "method": "standard", "n": s["n"], "q1": None, "median": None, "q3": None,
                        "mean": s["mean"] if s["n"] else None, "sd": s["sd"] if s["n"] else None})
    return out


def state_json(records: list[dict]) -> str:
    return json.dumps(records, indent=1, sort_keys=True)
