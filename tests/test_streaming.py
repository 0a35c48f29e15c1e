"""Streaming jobs equal the batch jobs whatever the batching, arrival order and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketprep.operators import features as feat
from marketprep.plans import market, news, ticker_news
from marketprep.plans.common import landed
from marketprep.schemas import PAYLOADS, RAW_QUOTES, RAW_TICKER_NEWS
from marketprep.sources.tables import BUCKETS, read_stored, upsert_table, write_table
from marketprep.streaming import jobs as st


def _land_in_pieces(df, pieces: int) -> tuple[str, list]:
    """Split a table by a row hash into ``pieces`` files, so each mixes early and late dates."""
    folder = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    parts = []
    tagged = df.withColumn("__piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for i in reversed(range(pieces)):
        path = os.path.join(staged, f"piece{i}")
        tagged.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(path)
        parts.append(path)
    return folder, parts


def _land(folder: str, staged: str, n: int) -> None:
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, name), os.path.join(folder, f"p{n}-{name}"))


def _paths(name: str) -> st.StreamPaths:
    base = tempfile.mkdtemp(prefix=f"{name}-")
    return st.StreamPaths(base + "/checkpoint", base + "/log", base + "/table")


def _run_in_two_sessions_of_landing(spark, df, schema, pieces, start_job):
    folder, parts = _land_in_pieces(df, pieces)
    paths = _paths("stream")
    half = pieces // 2
    for n, p in enumerate(parts[:half]):
        _land(folder, p, n)
    start_job(st.landed_stream(spark, folder, schema, files_per_batch=1), paths)
    for n, p in enumerate(parts[half:], start=half):
        _land(folder, p, n)
    # A second run resumes from the checkpoint and sees only the files landed since.
    start_job(st.landed_stream(spark, folder, schema, files_per_batch=1), paths)
    start_job(st.landed_stream(spark, folder, schema, files_per_batch=1), paths)
    return paths


def _same_rows(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_news_stream_equals_batch(spark, sf001):
    payloads = landed(spark, sf001, "payloads")
    registry = landed(spark, sf001, "registry")
    got = read_stored(spark, _run_in_two_sessions_of_landing(
        spark, payloads, PAYLOADS, 4, lambda s, p: st.collect_news_stream(spark, s, registry, p)).table)
    expected = news.collected(spark, sf001).select(*st.NEWS_STREAM_COLUMNS)
    _same_rows(got.select(*st.NEWS_STREAM_COLUMNS), expected)


def test_news_stream_upserts_into_the_article_table(spark, sf001):
    registry = landed(spark, sf001, "registry")
    expected = news.collected(spark, sf001).select(*st.NEWS_STREAM_COLUMNS)
    articles = tempfile.mkdtemp(prefix="articles-") + "/table"
    # Made up for the test: an outdated version of an article, and one that the stream never sees.
    one = expected.limit(1)
    held = one.withColumn("summary", F.lit("outdated")).unionByName(one.withColumn("fingerprint", F.lit("elsewhere")))
    before = write_table(held.withColumn("headline_len", F.lit(1)), articles)
    _run_in_two_sessions_of_landing(
        spark, landed(spark, sf001, "payloads"), PAYLOADS, 2,
        lambda s, p: st.collect_news_stream(spark, s, registry, p, articles=articles))
    assert before.count() == 2 and before.where("summary = 'outdated'").count() == 1
    got = read_stored(spark, articles)
    assert got.where("fingerprint = 'elsewhere' and headline_len = 1").count() == 1
    _same_rows(got.where("fingerprint <> 'elsewhere'").select(*st.NEWS_STREAM_COLUMNS), expected)


def test_stock_return_stream_equals_batch(spark, odd):
    raw = landed(spark, odd, "raw_quotes")
    symbols = landed(spark, odd, "symbols")
    got = spark.read.parquet(_run_in_two_sessions_of_landing(
        spark, raw, RAW_QUOTES, 4, lambda s, p: st.stock_returns_stream(spark, s, symbols, p)).table)
    bars = market.stock_bars(spark, odd)
    expected = feat.return_volatility(feat.close_moving_averages(feat.bar_returns(bars)))
    _same_rows(got.select(*st.RETURN_STREAM_COLUMNS), expected.select(*st.RETURN_STREAM_COLUMNS))


def test_ticker_count_stream_equals_batch(spark, sf001):
    raw = landed(spark, sf001, "raw_ticker_news")
    companies = landed(spark, sf001, "companies")
    got = read_stored(spark, _run_in_two_sessions_of_landing(
        spark, raw, RAW_TICKER_NEWS, 3, lambda s, p: st.ticker_news_counts_stream(spark, s, companies, p)).table)
    curated = ticker_news.curated(spark, sf001)
    per_day = curated.groupBy("date").agg(F.count(F.lit(1)).alias("daily_article_count"))
    expected = (curated.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("headlines"))
                .join(per_day, "date").select("date", "ticker", "headlines", "daily_article_count"))
    _same_rows(got.select("date", "ticker", "headlines", "daily_article_count"), expected)


def test_upserts_write_only_the_buckets_of_their_keys(spark):
    path = tempfile.mkdtemp(prefix="upserts-") + "/table"
    write_table(spark.range(2000).selectExpr("cast(id as string) k", "0 n"), path)
    upsert_table(spark.createDataFrame([("5", 1)], "k string, n int"), path, "k")
    first = read_stored(spark, path)
    upsert_table(spark.createDataFrame([("7", 2), ("new", 2)], "k string, n int"), path, "k")
    versions = sorted(os.listdir(path))
    written = [sum(f.startswith("stored_bucket=") for f in os.listdir(f"{path}/{v}")) for v in versions]
    assert written[:2] == [0, BUCKETS] and 1 <= written[2] <= 2
    assert {tuple(r) for r in read_stored(spark, path).where("n > 0").collect()} == {("5", 1), ("7", 2), ("new", 2)}
    assert read_stored(spark, path).count() == 2001
    assert first.count() == 2000 and first.where("n > 0").count() == 1


def test_unfinished_versions_are_not_read(spark):
    path = tempfile.mkdtemp(prefix="unfinished-") + "/table"
    write_table(spark.range(3), path)
    later = write_table(spark.range(5), path).inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    os.rename(later + "/_SUCCESS", later + "/_started")
    assert read_stored(spark, path).count() == 3
