"""Learned one-hot encoding: levels are fitted from the data, then applied lazily."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_LEVEL = "unknown"


def output_column(source: str, level: str) -> str:
    return f"{source}_{level}".lower().replace(" ", "_")


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (source_column, level) with the rows having it; NULL is ``unknown``."""
    parts = [
        df.select(F.lit(c).alias("source_column"),
                  F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN_LEVEL)).alias("level"))
        .groupBy("source_column", "level").agg(F.count(F.lit(1)).alias("rows"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    name = F.lower(F.replace(F.concat(F.col("source_column"), F.lit("_"), F.col("level")), F.lit(" "), F.lit("_")))
    return out.select("source_column", "level", name.alias("output_column"), "rows")


@dataclass
class OneHot:
    """One 0/1 column per sorted level of each source column; none is dropped.

    ``fit`` runs one aggregate and keeps only the level names; ``transform`` is
    a projection. A level not seen when fitting sets no column.
    """

    cols: Sequence[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> OneHot:
        rows = level_counts(df, self.cols).select("source_column", "level").collect()
        levels: dict[str, list[str]] = {c: [] for c in self.cols}
        for r in rows:
            levels[r["source_column"]].append(r["level"])
        for lv in levels.values():
            lv.sort()
        self.levels = levels
        return self

    def output_columns(self) -> list[str]:
        return [output_column(c, lv) for c in self.cols for lv in self.levels.get(c, [])]

    def transform(self, df: DataFrame) -> DataFrame:
        new = {}
        for c in self.cols:
            value = F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN_LEVEL))
            for lv in self.levels.get(c, []):
                new[output_column(c, lv)] = (value == F.lit(lv)).cast("int")
        return df.withColumns(new)
