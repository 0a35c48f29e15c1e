"""The chronological train/test cutoff and split."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_RATIO = 0.85


def cutoff_date(df: DataFrame, ratio: float = TRAIN_RATIO, date_col: str = "date") -> tuple[dt.date, int]:
    """The date at 0-based position ``floor(n * ratio)`` of the ``n`` sorted distinct dates.

    Returns the cutoff and ``n``. Fails when there are no dates or the
    position is past the last date (a ratio of 1). The distinct dates are
    one row per calendar day, so they are numbered in one task. ``df`` is read once.
    """
    dates = df.select(F.col(date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    numbered = dates.select("d", F.row_number().over(Window.orderBy("d")).alias("place"), F.count("*").over(Window.partitionBy()).alias("n"))
    row = numbered.where(F.col("place") == F.least(F.floor(F.col("n") * F.lit(float(ratio))) + 1, "n")).first()
    if row is None:
        raise ValueError("no dates to split")
    if math.floor(row["n"] * ratio) >= row["n"]:
        raise ValueError(f"ratio {ratio} leaves no test dates")
    return row["d"], row["n"]


def split_label(date_col: str, cutoff: dt.date):
    """``train`` for dates up to the cutoff, ``test`` after it, NULL for a NULL date."""
    d = F.col(date_col)
    return F.when(d <= F.lit(cutoff), F.lit("train")).when(d > F.lit(cutoff), F.lit("test"))


def temporal_split(df: DataFrame, cutoff: dt.date, date_col: str = "date") -> DataFrame:
    """Add ``split``; rows with a NULL date belong to neither side and are dropped."""
    return df.withColumn("split", split_label(date_col, cutoff)).where(F.col("split").isNotNull())
