"""Jobs over the historical ticker-tagged headline corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.operators.features import news_features
from marketprep.plans.common import export_location, landed, table_location
from marketprep.sources import ticker_news as tn
from marketprep.sources.csv_io import export_csv
from marketprep.sources.tables import with_row_id, write_table

HF_COLUMNS = ("date", "headline", "source", "ticker", "url")
# A larger corpus is exported as several files, each written and read by a task of its own.
ROWS_PER_FILE = 3_000_000


def curated(spark: SparkSession, root: str) -> DataFrame:
    return tn.curate_ticker_news(landed(spark, root, "raw_ticker_news"), landed(spark, root, "companies"))


def curate_ticker_news(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store the curated corpus as ``hf_news`` and export it newest first, with a byte-order mark."""
    stored = write_table(with_row_id(curated(spark, root)), table_location(spark, "hf_news"))
    export_csv(stored.select(*HF_COLUMNS), export_location(spark, "hf_news_csv"),
               [F.col("date").desc_nulls_last()], bom=True, files=-(-stored.count() // rows_per_file))
    return stored.select(*HF_COLUMNS)


def ticker_news_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, first and last date, distinct sources and tickers of the curated corpus."""
    return curated(spark, root).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("ticker").alias("tickers"),
    )


def ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated headlines per ticker, their share, ranked largest first.

    The ranking window runs over the per-ticker counts, one row per listed
    company, never over the headlines themselves.
    """
    counts = curated(spark, root).groupBy("ticker").agg(F.count(F.lit(1)).alias("headlines"))
    everything = Window.partitionBy()
    ranked = counts.withColumns({
        "share": F.col("headlines") / F.sum("headlines").over(everything),
        "rank": F.row_number().over(Window.orderBy(F.col("headlines").desc(), F.col("ticker").asc())).cast("int"),
    })
    return ranked.select("ticker", "headlines", "share", "rank")


def ticker_news_features(spark: SparkSession, root: str) -> DataFrame:
    """Headline length and the day's curated headline count, stored on ``hf_news``."""
    feats = news_features(with_row_id(curated(spark, root)), with_sources=False)
    stored = write_table(feats, table_location(spark, "hf_news"))
    return stored.select("date", "ticker", "source", "headline", "headline_len", "daily_article_count")
