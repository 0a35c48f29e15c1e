"""Structured Streaming versions of news collection, ticker-news counts and per-bar returns.

Each job reads landed rows as a file stream and keeps its progress in a
checkpoint below ``spark.checkpoint.dir``, so a stopped job resumes where it
left off. Every micro-batch is written under its batch id, replacing any
earlier attempt of the same batch, so a batch replayed after a failure
neither loses nor repeats rows. The final tables equal the batch jobs over
all rows that have arrived, whatever the batching and arrival order.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.operators import features as feat
from marketprep.operators import news as news_ops
from marketprep.operators.series import BAR_ORDER
from marketprep.operators.skew import per_series
from marketprep.session import work_path
from marketprep.sources import feeds, quotes
from marketprep.sources.tables import (
    BUCKET, bounded_broadcast, bucket_of, in_buckets, read_stored, replace_buckets, upsert_table, write_table)
from marketprep.sources.ticker_news import curate_ticker_news


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint, its batch log and its result table."""

    checkpoint: str
    log: str
    table: str

    @classmethod
    def under(cls, spark: SparkSession, name: str, source: str) -> StreamPaths:
        """Paths of job ``name`` reading ``source``: one checkpoint per source, resumed on every rerun."""
        tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        base = ("streams", f"{name}-{tag}")
        return cls(work_path(spark, *base, "checkpoint"), work_path(spark, *base, "log"),
                   work_path(spark, *base, "table"))


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a declared schema; it may be a pattern of folders or files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _log_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write a batch's rows under its id, replacing a partial earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def _run(query, available_now: bool) -> None:
    q = query.trigger(availableNow=True).start() if available_now else query.start()
    if available_now:
        q.awaitTermination()


# ---------------------------------------------------------------------------
# News collection
# ---------------------------------------------------------------------------

NEWS_STREAM_COLUMNS = ("fingerprint", "date", "headline", "summary", "url", "source", "source_categories", "tags",
                       "source_rank", "payload_seq", "entry_pos")


def link_end() -> Column:
    """Equal for all articles of one URL and for all of one fingerprint, which is hashed from a text ending in ``|`` and the URL."""
    return F.substring_index("url", "|", -1)


def _first_articles(candidates: DataFrame) -> DataFrame:
    """The first row per URL of a search source, then the first per fingerprint."""
    listed = F.col("kind") == F.lit(feeds.HTML_KIND)
    entries = feeds.first_per_search_url(candidates.where(~listed).select(*feeds.ARTICLE_COLUMNS, "kind")).drop("kind")
    rows = entries.unionByName(candidates.where(listed).select(*feeds.ARTICLE_COLUMNS))
    return news_ops.first_per_fingerprint(rows).select(*NEWS_STREAM_COLUMNS)


def collect_news_stream(spark: SparkSession, payloads: DataFrame, registry: DataFrame, paths: StreamPaths,
                        available_now: bool = True, articles: str | None = None) -> None:
    """Parse landing payloads per micro-batch and keep the collected-news table current.

    Parsing is row-local, so each batch parses only its own payloads and logs
    the candidate articles. The keyed choices (first row per search-source
    URL, then first per fingerprint in arrival order) are then taken over the
    logged candidates, so a row that arrives late but is earlier in arrival
    order still wins. Log and result share their buckets, which keep all rows
    that compete in either choice together. A batch reads and replaces only
    the buckets of its own articles.

    ``articles`` names a table shared with other collections; each batch upserts its articles there by fingerprint.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        p = feeds.with_registry(df, registry)
        entries = feeds.valid_articles(feeds.feed_entries(p)).select(*feeds.ARTICLE_COLUMNS, "kind")
        links = feeds.listing_links(p).select(*feeds.ARTICLE_COLUMNS).withColumn("kind", F.lit(feeds.HTML_KIND))
        candidates = entries.unionByName(links)
        arrived = f"{paths.log}/batch_id={batch_id}"
        candidates.withColumn(BUCKET, bucket_of(link_end())).write.mode("overwrite").partitionBy(BUCKET).parquet(arrived)
        new = spark.read.schema(candidates.withColumn(BUCKET, F.lit(0)).schema).parquet(arrived)
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        if not touched:
            if not in_buckets(spark, paths.table):
                write_table(_first_articles(new), paths.table)
            return
        logged = spark.read.parquet(paths.log)
        if in_buckets(spark, paths.table):
            replace_buckets(_first_articles(logged.where(F.col(BUCKET).isin(touched))), paths.table, link_end(), touched)
        else:
            replace_buckets(_first_articles(logged), paths.table, link_end())
        if articles:
            changed = read_stored(spark, paths.table).join(new.select("url").distinct(), "url", "left_semi")
            upsert_table(changed.select(*NEWS_STREAM_COLUMNS), articles, "fingerprint")

    query = payloads.writeStream.foreachBatch(batch).option("checkpointLocation", paths.checkpoint)
    _run(query, available_now)


# ---------------------------------------------------------------------------
# Daily ticker-news counts
# ---------------------------------------------------------------------------

def ticker_news_counts_stream(spark: SparkSession, raw: DataFrame, companies: DataFrame, paths: StreamPaths,
                              available_now: bool = True) -> None:
    """Running headline counts per (date, ticker) of the curated corpus.

    The counts are Spark's streaming aggregation state, one small row per
    (date, ticker) with no watermark, so late rows still count toward their
    own date. That state is bounded by calendar days times listed companies,
    so each batch rewrites the whole (small) count table with the day totals.
    """
    counts = curate_ticker_news(raw, companies).groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("headlines"))

    def batch(df: DataFrame, batch_id: int) -> None:
        day = Window.partitionBy("date")
        out = df.withColumn("daily_article_count", F.sum("headlines").over(day).cast("bigint"))
        write_table(out.select("date", "ticker", "headlines", "daily_article_count"), paths.table)

    query = (counts.writeStream.outputMode("complete").foreachBatch(batch)
             .option("checkpointLocation", paths.checkpoint))
    _run(query, available_now)


# ---------------------------------------------------------------------------
# Per-bar returns and trailing statistics
# ---------------------------------------------------------------------------

RETURN_STREAM_COLUMNS = ("ticker", "date", "close", "daily_return", "close_ma_7", "close_ma_30",
                         "volatility_7d", "volatility_30d")


def stock_returns_stream(spark: SparkSession, raw: DataFrame, symbols: DataFrame, paths: StreamPaths,
                         available_now: bool = True) -> None:
    """Per-bar returns and trailing statistics, recomputed only for tickers that got new rows.

    Each batch logs its bars; the series of the tickers it touched are then
    recomputed from all their logged bars (so a late row also corrects the
    rows after it; a hot ticker is spread over range partitions) and only
    those tickers' partitions of the result table are replaced.
    """
    symbols = symbols.select("ticker", "label", "kind")

    def batch(df: DataFrame, batch_id: int) -> None:
        bars = quotes.stock_bars(df, symbols).drop("id")
        _log_batch(bars, paths.log, batch_id)
        touched = bars.select("ticker").distinct()
        logged = spark.read.parquet(paths.log).drop("batch_id")
        series = logged.join(bounded_broadcast(touched), "ticker", "left_semi")
        out = per_series(series, "ticker", BAR_ORDER, lambda d, k: feat.return_volatility(
            feat.close_moving_averages(feat.bar_returns(d, k), k), k))
        (out.select(*RETURN_STREAM_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ticker").parquet(paths.table))

    query = raw.writeStream.foreachBatch(batch).option("checkpointLocation", paths.checkpoint)
    _run(query, available_now)
