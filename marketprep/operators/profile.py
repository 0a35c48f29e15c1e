"""Null profiles of numeric columns and the column choices built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.functions.numeric import finite

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
MAX_NULL_FRACTION = 0.5
MIN_PREDICTOR_VALUES = 100


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("id",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def _missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return finite(col).isNull()
    return col.isNull()


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: nulls (NaN and infinities included), rows and null percentage.

    All columns are counted in a single aggregate pass.
    """
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(_missing(df, c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("__rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)
    ])).alias("p"))
    return stacked.select(
        "p.column_name", F.col("p.nulls").cast("bigint").alias("nulls"), F.col("__rows").cast("bigint").alias("rows"),
        F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("p.nulls") / F.col("__rows")).alias("null_pct"))


def sparse_columns(profile: DataFrame, max_null: float = MAX_NULL_FRACTION) -> DataFrame:
    """``dropped`` when strictly more than ``max_null`` of the values are null."""
    frac = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    return profile.select("column_name", frac.alias("null_fraction"),
                          F.coalesce(frac > F.lit(max_null), F.lit(False)).alias("dropped"))


def predictor_columns(profile: DataFrame, dropped: Sequence[str] = (),
                      min_count: int = MIN_PREDICTOR_VALUES) -> DataFrame:
    """Columns not dropped, with their non-null count; ``eligible`` above ``min_count`` strictly."""
    kept = profile.where(~F.col("column_name").isin(*dropped)) if dropped else profile
    non_null = (F.col("rows") - F.col("nulls")).cast("bigint")
    return kept.select("column_name", non_null.alias("non_null"), (non_null > F.lit(min_count)).alias("eligible"))
