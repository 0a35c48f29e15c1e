"""Inputs at the edge of what the jobs meet: unusual links and dates, long gaps, many sources, odd CSV files.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.functions.dates import feed_timestamp
from marketprep.functions.urls import resolve_redirect
from marketprep.operators import news as news_ops
from marketprep.operators.features import indicator_features
from marketprep.operators.impute import RegressionImputer
from marketprep.plans import news, streams
from marketprep.sources import feeds


@pytest.mark.parametrize("text, expected", [
    ("2024-01-05", "2024-01-05 00:00:00"), ("2024-01-05T10:00Z", "2024-01-05 10:00:00"),
    ("Fri, 05 Jan 24 10:00:00 GMT", "2024-01-05 10:00:00"), ("Fri, 05 Jan 2024 10:00:00 -0400", "2024-01-05 14:00:00"),
    ("Fri, 05 January 2024 10:00:00 GMT", "2024-01-05 10:00:00"), ("05 Jan 2024", "2024-01-05 00:00:00"), ("Fri, 05 Jan 2024", "2024-01-05 00:00:00"),
    ("2024-01-05t10:00:00z", "2024-01-05 10:00:00"), ("5 May 2024 10:00", "2024-05-05 10:00:00"), ("2024-02-31", None), ("31 Feb 2024", None), ("soon", None)])
def test_feed_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "x string").select(feed_timestamp("x").cast("string")).first()
    assert row[0] == expected


@pytest.mark.parametrize("link, expected", [
    ("https://hub.example/r?q=a|b&url=https%253A%252F%252Fx.example%252Fa", "https://x.example/a"),
    ("https://hub.example/r?url=100%25+off%2Bnow", "100% off+now"), ("https://hub.example/r?url=", "https://hub.example/r?url=")])
def test_redirects_with_unusual_characters(spark, link, expected):
    assert spark.createDataFrame([(link,)], "x string").select(resolve_redirect(F.col("x"), "hub.example")).first()[0] == expected


def test_many_line_breaks_before_the_root_element(spark):
    body = "\n" * 50_000 + "<rss><channel><item><title>x</title></item></channel></rss>"
    rows = spark.createDataFrame([(1, 1, "rss", body), (2, 1, "rss", "<html/>")], "payload_seq long, source_rank int, kind string, body string")
    assert [r["payload_seq"] for r in feeds.unparsed_payloads(rows).collect()] == [2]


def test_listing_link_attributes_and_entities(spark):
    page = ('<a data-href="/no" href="/en/news/a-long-enough-slug?a=1&amp;b=|">A headline of more than twenty letters</a>')
    row = (1, 1, "html", "Rack", "https://racknews.example", "", dt.datetime(2026, 4, 1), page)
    df = spark.createDataFrame([row], "payload_seq long, source_rank int, kind string, source_name string, source_url string, "
                                      "source_categories string, fetched_at timestamp, body string")
    assert [r["url"] for r in feeds.listing_links(df).collect()] == ["https://racknews.example/en/news/a-long-enough-slug?a=1&b=|"]


def test_weighted_means_outlast_long_gaps_in_split_series(spark):
    day = dt.date(2000, 1, 1)
    rows = [("X", day + dt.timedelta(days=i), float(i % 7 + 1) if i < 300 or i >= 2800 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double").withColumns(
        {c: F.col("close") for c in ("open", "high", "low")}).withColumn("volume", F.lit(1).cast("long"))
    plain, split = ({r["date"]: r["indicator_ewm_12"] for r in indicator_features(df, hot_rows=n).collect()} for n in (10**9, 0))
    assert all(v is None or v == pytest.approx(split[d], rel=1e-9) for d, v in plain.items())
    assert [d for d, v in plain.items() if v is None] == [d for d, v in split.items() if v is None] or \
        {d for d, v in plain.items() if v is None} == {d for d, v in split.items() if v is None}


def test_timeline_of_many_sources(spark):
    rows = [(dt.date(2026, 4, 1 + i % 2), f"s{i}") for i in range(10_001)]
    out = news_ops.source_timeline(spark.createDataFrame(rows, "date date, source string"))
    assert out.agg(F.count("*"), F.sum("articles")).first()[:] == (20_002, 10_001)


def test_predictor_of_small_units_counts(spark):
    x, wide = np.linspace(1, 1.01, 50), np.linspace(0, 3e10, 50) ** 1.1
    table = np.column_stack([x, wide, 3 * x])
    centred = table - table.mean(0)
    fit = RegressionImputer("y", ["x", "wide"]).solve(50, table.mean(0), centred.T @ centred)
    assert fit.intercept + np.array(fit.coef) @ [2.0, wide.mean()] == pytest.approx(6, rel=1e-3)


def test_stream_reads_part_files_that_land_later(spark, sf0001, tmp_path):
    root = tmp_path / "landed"
    (root / "payloads.parquet").mkdir(parents=True)
    shutil.copy(os.path.join(sf0001, "registry.parquet"), root / "registry.parquet")
    payloads = spark.read.parquet(os.path.join(sf0001, "payloads.parquet"))
    for k in range(2):
        payloads.where(F.col("payload_seq") % 2 == k).write.mode("append").parquet(str(root / "payloads.parquet"))
        found = streams.streaming_news_collection(spark, str(root)).select("fingerprint").collect()
    assert sorted(found) == sorted(news.collected(spark, sf0001).select("fingerprint").collect())


def test_summary_of_relevant_news(spark, sf0001):
    rows = news.relevant(spark, sf0001).collect()
    dates = [r["date"] for r in rows if r["date"]]
    assert news.relevant_news_summary(spark, sf0001).first()[:] == (
        len(rows), min(dates, default=None), max(dates, default=None), len({r["source"] for r in rows if r["source"] is not None}))
