"""Jobs over the landed feed and listing-page payloads: collection, filtering and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.functions.urls import site_root_url
from marketprep.operators import news as ops
from marketprep.operators.features import news_features
from marketprep.plans.common import export_location, landed, table_location
from marketprep.sources import feeds
from marketprep.sources.csv_io import export_csv
from marketprep.sources.tables import write_table

NEWS_CSV_COLUMNS = ("date", "headline", "summary", "url", "source", "source_categories", "tags")
COLLECTED_COLUMNS = ("fingerprint", "date", "headline", "summary", "url", "source", "source_categories", "tags",
                     "source_rank", "payload_seq", "entry_pos")


def payloads_with_sources(spark: SparkSession, root: str) -> DataFrame:
    return feeds.with_registry(landed(spark, root, "payloads"), landed(spark, root, "registry"))


def _articles(df: DataFrame) -> DataFrame:
    return df.select(*feeds.ARTICLE_COLUMNS)


def parse_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Article rows of the RSS/Atom feed and forum sources."""
    p = payloads_with_sources(spark, root).where(F.col("kind").isin("rss", "reddit_rss"))
    return _articles(feeds.valid_articles(feeds.feed_entries(p)))


def parse_search_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Article rows of the search-result feeds, first row per URL within each search source."""
    p = payloads_with_sources(spark, root).where(F.col("kind") == feeds.SEARCH_KIND)
    return _articles(feeds.first_per_search_url(feeds.valid_articles(feeds.feed_entries(p))))


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Article rows of the HTML listing pages."""
    p = payloads_with_sources(spark, root).where(F.col("kind") == feeds.HTML_KIND)
    return _articles(feeds.listing_links(p))


def site_root_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Article rows of the HTML listing pages, with hrefs of one leading slash resolved against the site's host."""
    p = payloads_with_sources(spark, root).where(F.col("kind") == feeds.HTML_KIND)
    return _articles(feeds.listing_links(p, resolve=site_root_url))


def all_articles(payloads: DataFrame) -> DataFrame:
    """Union of the article rows of every source kind, each payload parsed once."""
    entries = feeds.valid_articles(feeds.feed_entries(payloads))
    entries = feeds.first_per_search_url(entries)
    return entries.unionByName(feeds.listing_links(payloads)).select(*feeds.ARTICLE_COLUMNS)


def collected(spark: SparkSession, root: str) -> DataFrame:
    """The first article per fingerprint over all landed payloads (not stored)."""
    rows = ops.first_per_fingerprint(all_articles(payloads_with_sources(spark, root)))
    return rows.select(*COLLECTED_COLUMNS)


def relevant(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_keywords(collected(spark, root))


def collect_news(spark: SparkSession, root: str) -> DataFrame:
    """Collect all landed news into ``news_articles`` and export it newest first."""
    stored = write_table(collected(spark, root), table_location(spark, "news_articles"))
    export_csv(stored.select(*NEWS_CSV_COLUMNS), export_location(spark, "news_articles_csv"),
               [F.col("date").desc_nulls_last()], bom=True)
    return stored


def relevant_news(spark: SparkSession, root: str) -> DataFrame:
    """Collected articles mentioning an infrastructure keyword, stored and exported as the filtered file."""
    stored = write_table(relevant(spark, root), table_location(spark, "relevant_news"))
    export_csv(stored.select(*NEWS_CSV_COLUMNS), export_location(spark, "relevant_news_csv"),
               [F.col("date").desc_nulls_last()], bom=True)
    return stored


def relevant_news_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row about the keyword-filtered news: rows, first and last date, distinct sources."""
    return relevant(spark, root).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("source").alias("sources"))


def export_news_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write collected news as the live news CSV and return the file read back."""
    from marketprep.sources.csv_io import read_csv
    from marketprep.schemas import NEWS_ARTICLES
    path = export_location(spark, "news_articles_csv")
    export_csv(collected(spark, root).select(*NEWS_CSV_COLUMNS), path, [F.col("date").desc_nulls_last()], bom=True)
    schema = type(NEWS_ARTICLES)(NEWS_ARTICLES.fields[1:])
    return read_csv(spark, path, schema)


def unparsed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list of payloads that yield no articles, written beside the collected news."""
    bad = feeds.unparsed_payloads(payloads_with_sources(spark, root))
    return write_table(bad, table_location(spark, "unparsed_payloads"))


def live_news_features(spark: SparkSession, root: str) -> DataFrame:
    """Headline length and the day's article and distinct source counts, stored on ``news_articles``."""
    feats = news_features(collected(spark, root), with_sources=True)
    stored = write_table(feats, table_location(spark, "news_articles"))
    return stored.select("fingerprint", "date", "source", "headline_len", "daily_article_count", "daily_source_count")


def daily_source_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_source_counts(collected(spark, root))


def publication_frequency(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_counts(relevant(spark, root))


def articles_by_source(spark: SparkSession, root: str) -> DataFrame:
    return ops.ranked_counts(relevant(spark, root), "source", "articles")


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    return ops.keyword_frequency(relevant(spark, root))


def source_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ops.source_timeline(relevant(spark, root))


def headline_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.length_histogram(relevant(spark, root))


REPORT_TABLES = ("publication_frequency", "articles_by_source", "keyword_frequency", "source_timeline",
                 "headline_length_histogram")


def news_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the five chart tables of the news report from one stored copy of the filtered news.

    The filtered news is written once and every chart reads that table, so
    parsing and deduplication are not repeated per chart. Returns one row per
    chart table with its stored row count.
    """
    filtered = write_table(relevant(spark, root), table_location(spark, "report_input"))
    builders = {
        "publication_frequency": ops.daily_counts,
        "articles_by_source": lambda d: ops.ranked_counts(d, "source", "articles"),
        "keyword_frequency": ops.keyword_frequency,
        "source_timeline": ops.source_timeline,
        "headline_length_histogram": ops.length_histogram,
    }
    counts = []
    for name in REPORT_TABLES:
        stored = write_table(builders[name](filtered), table_location(spark, f"report_{name}"))
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def headline_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Term weights of every collected headline, from one stored copy of the collected news."""
    articles = collected(spark, root).select("fingerprint", "headline")
    return ops.headline_tfidf(write_table(articles, table_location(spark, "tfidf_input")))


def source_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per registered source: payloads, those skipped, articles parsed, collected and relevant.

    All landed payloads are parsed once; the later stages read the stored articles.
    """
    payloads = payloads_with_sources(spark, root)
    parsed = write_table(all_articles(payloads), table_location(spark, "parsed_articles"))
    kept = ops.first_per_fingerprint(parsed).withColumn("relevant", ops.mentions_keyword().cast("bigint"))
    stages = {
        "payloads": landed(spark, root, "payloads").groupBy("source_rank").agg(F.count("*").alias("payloads")),
        "skipped": feeds.unparsed_payloads(payloads).groupBy("source_rank").agg(F.count("*").alias("skipped")),
        "parsed": parsed.groupBy("source_rank").agg(F.count("*").alias("parsed")),
        "collected": kept.groupBy("source_rank").agg(F.count("*").alias("collected"), F.sum("relevant").alias("relevant")),
    }
    out = landed(spark, root, "registry").select("source_rank", "name", "kind")
    for counts in stages.values():
        out = out.join(counts, "source_rank", "left")
    return out.fillna(0, ["payloads", "skipped", "parsed", "collected", "relevant"])
