"""Streaming jobs over the landed tables of a folder, run until every landed row is processed.

Each job treats the folder's file for its input as a file stream, processes
what has landed (``availableNow``) and returns the result table. Running a
job again on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketprep.plans.common import landed, table_location
from marketprep.schemas import PAYLOADS, RAW_QUOTES, RAW_TICKER_NEWS
from marketprep.sources.tables import read_stored
from marketprep.streaming import jobs as st


def _stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table's own file, or all files that land in its folder; a pattern matches either."""
    return st.landed_stream(spark, f"{root.rstrip('/')}/{name}.[p]arquet", schema)


def streaming_news_collection(spark: SparkSession, root: str) -> DataFrame:
    """Collected news kept current from the payload stream, one row per fingerprint, and upserted into ``news_articles``."""
    paths = st.StreamPaths.under(spark, "news_articles_stream", root)
    st.collect_news_stream(spark, _stream(spark, root, "payloads", PAYLOADS), landed(spark, root, "registry"), paths,
                           articles=table_location(spark, "news_articles"))
    return read_stored(spark, paths.table).select(*st.NEWS_STREAM_COLUMNS)


def streaming_ticker_news_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily curated headline counts per ticker, kept current from the corpus stream."""
    paths = st.StreamPaths.under(spark, "ticker_news_counts_stream", root)
    st.ticker_news_counts_stream(spark, _stream(spark, root, "raw_ticker_news", RAW_TICKER_NEWS),
                                 landed(spark, root, "companies"), paths)
    return read_stored(spark, paths.table).select("date", "ticker", "headlines", "daily_article_count")


def incremental_stock_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar returns and trailing statistics, kept current from the quote stream."""
    paths = st.StreamPaths.under(spark, "stock_returns_stream", root)
    st.stock_returns_stream(spark, _stream(spark, root, "raw_quotes", RAW_QUOTES), landed(spark, root, "symbols"),
                            paths)
    return spark.read.parquet(paths.table).select(*st.RETURN_STREAM_COLUMNS)
