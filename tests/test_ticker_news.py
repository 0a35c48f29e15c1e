"""Ticker-news curation against its reference SQL, plus hand-made corner cases."""

from __future__ import annotations

import datetime as dt

import pytest

from marketprep.plans import ticker_news as jobs
from marketprep.plans.reference_sql import reference_sql
from marketprep.sources.ticker_news import curate_ticker_news
from tests.conftest import assert_rows_close, duck, spark_rows

JOBS = {
    "curate_ticker_news": jobs.curate_ticker_news,
    "ticker_news_summary": jobs.ticker_news_summary,
    "ticker_counts": jobs.ticker_counts,
    "ticker_news_features": jobs.ticker_news_features,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(JOBS[name](spark, root))
    expected = duck(root).execute(reference_sql(name)).fetchall()
    assert_rows_close(got, expected)


def test_curation_rules(spark):
    raw = spark.createDataFrame([
        ("a headline", None, "Pub", "2019-03-04 13:22:00-05:00", " krvx\t"),
        ("b", "u", "Pub", "2019-03-04T13:22:00Z", "KRVX"),
        ("c", "u", "Pub", "03/04/2019", "KRVX"),
        ("d", "u", "Pub", "2019-02-30", "KRVX"),
        ("e", "u", "Pub", "2017-12-31", "KRVX"),
        ("f", "u", None, "2018-01-01", " krvx "),
        ("g", "u", "Pub", "2018-01-01", None),
        ("h", "u", "Pub", "2018-01-01", "OTHER"),
        ("h", "u", "Pub", "2018-01-01", "krvx"),
        ("h", "u", "Pub", "2018-01-01", "krvx"),
    ], "headline string, url string, publisher string, date string, stock string")
    companies = spark.createDataFrame([("KRVX", "Korvex", None)], "ticker string, name string, sector string")
    got = sorted(tuple(r) for r in curate_ticker_news(raw, companies).collect())
    assert got == [
        (dt.date(2018, 1, 1), "f", None, "KRVX", "u"),
        (dt.date(2018, 1, 1), "h", "Pub", "KRVX", "u"),
        (dt.date(2018, 1, 1), "h", "Pub", "KRVX", "u"),
        (dt.date(2019, 3, 4), "a headline", "Pub", "KRVX", None),
        (dt.date(2019, 3, 4), "b", "Pub", "KRVX", "u"),
    ]
