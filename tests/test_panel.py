"""Joint tables of stocks, indicators and news, compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketprep.operators import news as ops
from marketprep.operators.forecast import ReturnForecaster, forecast_inputs
from marketprep.operators.series import BAR_ORDER
from marketprep.operators.split import cutoff_date
from marketprep.plans import market, news
from marketprep.plans.common import indicator_bars, stock_bars
from tests.conftest import assert_rows_close, spark_rows

ONE_DAY = dt.timedelta(days=1)


def nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def series(bars):
    """The bars of each ticker in series order."""
    out = defaultdict(list)
    for r in bars.collect():
        out[r.ticker].append(r)
    return {t: sorted(rows, key=lambda r: nulls_first(r[c] for c in BAR_ORDER)) for t, rows in out.items()}


def windows(rows):
    days = sorted({r.date for r in rows})
    return {day: (before + ONE_DAY if before else day, day) for before, day in zip([None, *days], days)}


def change(now, before):
    return None if now is None or not before else now / before - 1


def test_forecasts_do_not_depend_on_later_quotes(spark, sf001):
    bars, indicators = stock_bars(spark, sf001).cache(), indicator_bars(spark, sf001).cache()
    cutoff, _ = cutoff_date(bars)
    later = sorted(r.date for r in bars.where(F.col("date") > F.lit(cutoff)).select("date").distinct().collect())
    day = later[len(later) // 2]

    def forecasts(change_from):
        changed = [df.withColumn("close", F.when(F.col("date") >= F.lit(change_from), F.col("close") * (2 + F.rand(3))).otherwise(F.col("close"))) for df in (bars, indicators)]
        rows = forecast_inputs(*changed)
        model = ReturnForecaster().fit(rows, cutoff)
        found = model.transform(rows.where((F.col("date") > F.lit(cutoff)) & (F.col("date") < F.lit(day))))
        return sorted((r.ticker, r.date, r.predicted) for r in found.collect())

    plain = forecasts(dt.date(2100, 1, 1))
    assert plain == forecasts(day) and len({p for *_, p in plain}) > len(plain) / 2


def test_forecasts_without_training_rows_are_zero(spark, sf0001):
    rows = forecast_inputs(stock_bars(spark, sf0001), indicator_bars(spark, sf0001))
    assert ReturnForecaster().fit(rows, dt.date(1999, 1, 1)).transform(rows).where("predicted <> 0 or predicted is null").count() == 0


def test_inputs_of_a_hot_series_equal_the_plain_ones(spark, sf0001):
    bars, indicators = stock_bars(spark, sf0001), indicator_bars(spark, sf0001)
    assert_rows_close(spark_rows(forecast_inputs(bars, indicators, hot_rows=0)), spark_rows(forecast_inputs(bars, indicators)))


@pytest.mark.parametrize("hot_rows", [0, 10**9])
def test_filled_returns_carry_known_values(spark, odd, hot_rows):
    expected = []
    for ticker, rows in series(stock_bars(spark, odd)).items():
        close = volume = None
        for k, r in enumerate(rows):
            now = r.close if r.close is not None else close, r.volume if r.volume is not None else volume
            expected.append((ticker, r.date, r.close, change(now[0], close) if k else None, change(now[1], volume) if k else None))
            close, volume = now
    assert_rows_close(spark_rows(market.filled_returns(spark, odd, hot_rows)), expected)


def test_weighted_returns_survive_long_gaps_in_hot_series(spark, tmp_path):
    # A made-up series with 2,500 missing closes in a row.
    day = dt.date(2018, 1, 1)
    quotes = [("A", f"{day + k * ONE_DAY} 00:00:00", *[None if 20 <= k < 2520 else 1.0 + k % 7] * 4, 5) for k in range(2600)]
    spark.createDataFrame(quotes, "ticker string, Date string, Open double, High double, Low double, Close double, Volume long").write.parquet(f"{tmp_path}/raw_quotes.parquet")
    spark.createDataFrame([("A", "A", "stock")], "ticker string, label string, kind string").write.parquet(f"{tmp_path}/symbols.parquet")
    root = str(tmp_path)
    plain = market.ewm_returns(spark, root)
    assert plain.where("ewm_return_12 is null").count() == 2
    assert_rows_close(spark_rows(market.ewm_returns(spark, root, hot_rows=0)), spark_rows(plain))


def test_tfidf_of_headlines(spark, sf001):
    rows = [(r.fingerprint, Counter(re.findall(r"\w{2,}", r.headline.lower()))) for r in news.collected(spark, sf001).collect()]
    rare = spark.createDataFrame([("a", "AI ai x2 x"), ("b", None), ("c", "a b c"), ("d", "über_1 ai")], "fingerprint string, headline string")
    small = [("a", Counter(["ai", "ai", "x2"])), ("b", Counter()), ("c", Counter()), ("d", Counter(["über_1", "ai"]))]
    for texts, found in ((rows, news.headline_tfidf(spark, sf001)), (small, ops.headline_tfidf(rare))):
        df = Counter(t for _, terms in texts for t in terms)
        expected = []
        for key, terms in texts:
            weight = {t: n * (math.log((1 + len(texts)) / (1 + df[t])) + 1) for t, n in terms.items()}
            length = math.sqrt(sum(w * w for w in weight.values()))
            expected += [(key, t, n, df[t], weight[t] / length) for t, n in terms.items()]
        assert_rows_close(spark_rows(found), expected)


def test_source_yield_adds_up(spark, sf001):
    found = {r.source_rank: r for r in news.source_yield(spark, sf001).collect()}
    by_source = {
        "payloads": spark.read.parquet(f"{sf001}/payloads.parquet"), "skipped": news.unparsed_payloads(spark, sf001),
        "collected": news.collected(spark, sf001), "relevant": news.relevant(spark, sf001),
        "parsed": news.parse_feed_entries(spark, sf001).unionByName(news.parse_search_feeds(spark, sf001)).unionByName(news.extract_listing_links(spark, sf001))}
    assert set(found) == {r.source_rank for r in spark.read.parquet(f"{sf001}/registry.parquet").collect()}
    for name, rows in by_source.items():
        counts = Counter(r.source_rank for r in rows.select("source_rank").collect())
        assert {k: r[name] for k, r in found.items()} == {k: counts[k] for k in found}


def test_links_from_the_root_of_a_site(spark):
    from marketprep.functions.urls import site_root_url

    base = "https://www.racknews.example:8080/en/news/"
    cases = {"/en/news/a-story": "https://www.racknews.example:8080/en/news/a-story", "a-story": base + "a-story", "//x/y": base + "x/y",
             "https://other.example/z": "https://other.example/z", "/": "https://www.racknews.example:8080/"}
    rows = spark.createDataFrame([*cases.items()], "href string, url string")
    assert rows.where(site_root_url(F.col("href"), F.lit(base)) != F.col("url")).count() == 0


def test_listing_links_from_the_site_root_have_no_doubled_path(spark, sf001):
    urls = [r.url for r in news.site_root_listing_links(spark, sf001).collect()]
    assert urls and not any("/en/news/en/news/" in u for u in urls)
