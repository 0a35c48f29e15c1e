"""Landed daily price bars to the stock and indicator bar tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.functions.dates import iso_date_prefix
from marketprep.functions.numeric import finite
from marketprep.sources.tables import bounded_broadcast

# Collection window of the bar loads: start inclusive, end exclusive.
DEFAULT_START = "2018-01-01"
DEFAULT_END = "2027-01-01"

PRICE_COLUMNS = ("open", "high", "low", "close")


def _window_prefilter(start: str, end: str):
    # A valid ``yyyy-mm-dd`` text is inside [start, end) only if it also
    # sorts inside it as a string; this form reaches the Parquet reader and
    # lets it skip row groups by their min/max statistics.
    dt.date.fromisoformat(start)
    dt.date.fromisoformat(end)
    return (F.col("Date") >= F.lit(start)) & (F.col("Date") < F.lit(end))


def ingest_bars(raw: DataFrame, symbols: DataFrame, kind: str, label_col: str,
                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One dated, labelled bar per landed quote of a listed symbol of ``kind``.

    Quotes join symbols on the exact ticker; unknown tickers and symbols
    without quotes give nothing. ``date`` is the wall-clock day written at
    the start of ``Date``; rows without a valid date or outside
    ``[start, end)`` are dropped. Repeated landed rows stay repeated. NaN or
    infinite prices become NULL. ``id`` is a unique bigint.
    """
    listed = symbols.where(F.col("kind") == kind).select("ticker", F.col("label").alias(label_col))
    day = iso_date_prefix(F.col("Date"))
    bars = (
        raw.where(_window_prefilter(start, end))
        .withColumn("date", day)
        .where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
        .join(bounded_broadcast(listed), "ticker")
    )
    return bars.select(
        F.monotonically_increasing_id().alias("id"),
        "date",
        *[finite(F.col(c.capitalize())).alias(c) for c in PRICE_COLUMNS],
        F.col("Volume").alias("volume"),
        label_col,
        "ticker",
    )


def stock_bars(raw: DataFrame, symbols: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return ingest_bars(raw, symbols, "stock", "company", start, end)


def indicator_bars(raw: DataFrame, symbols: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return ingest_bars(raw, symbols, "indicator", "indicator", start, end)


def missing_symbols(raw: DataFrame, symbols: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Listed symbols with no landed quote in the window, and landed tickers no symbol lists.

    ``problem`` is ``no_data`` or ``unlisted``; ``rows`` counts all landed rows
    of the ticker, whatever their date.
    """
    day = iso_date_prefix(F.col("Date"))
    in_window = ((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))).cast("int")
    per_ticker = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max(in_window), F.lit(0)).alias("in_window"),
    )
    sym = symbols.select("ticker", "kind")
    joined = sym.join(per_ticker, "ticker", "full_outer")
    problem = (
        F.when(F.col("kind").isNull(), F.lit("unlisted"))
        .when(F.coalesce(F.col("in_window"), F.lit(0)) == 0, F.lit("no_data"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("ticker", "problem", "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )
