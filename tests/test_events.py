"""Returns around news, missing trading days, leading indicators, company names and drift, compared with plain Python."""

from __future__ import annotations

import re
from datetime import date, timedelta

import numpy as np
import pytest
from marketprep.operators.drift import distribution_distance
from marketprep.operators.mentions import company_mentions
from marketprep.operators.split import cutoff_date
from marketprep.plans import market, modelling, news
from marketprep.plans.common import stock_bars
from tests.conftest import assert_rows_close, spark_rows
from tests.test_panel import ONE_DAY, change, series, windows


@pytest.fixture(params=["odd", "sf0001"])
def root(request):
    return request.getfixturevalue(request.param)


def returns(rows):
    return [change(r.close, b and b.close) for b, r in zip([None, *rows], rows)]


def mean(values):
    return sum(values) / len(values) if values else None


def event_bars(spark, root):
    """The position in its series of the first bar that knows the news of each ticker and day, and all series."""
    bars, place = series(stock_bars(spark, root)), {}
    for ticker, rows in bars.items():
        for day, (since, until) in windows(rows).items():
            first = next(k for k, r in enumerate(rows) if r.date == day)
            for k in range((until - since).days + 1):
                place[ticker, since + k * ONE_DAY] = first
    return bars, place


def mentions(articles, companies):
    for a in articles:
        for c in companies:
            name = " ".join((c.name or "").lower().split())
            if name:
                counts = [len(re.findall(rf"(?<!\w){re.escape(name)}(?!\w)", (text or "").lower())) for text in (a.headline, a.summary)]
                if any(counts):
                    yield a.fingerprint, c.ticker, a.date, *counts


def test_awkward_company_names(spark):
    # Made-up names and articles: signs, quoting, repeated words, accents, spaces and names inside names.
    names = ["AT&T", "  Acme \t Corp ", "Acme", "!!", r"a\Eb.c", "Été", "x x", "", None, "C++", "$1 Co", "Acme"]
    companies = spark.createDataFrame([(f"T{k}", n) for k, n in enumerate(names)], "ticker string, name string")
    texts = [("AT&T and at&t, not BAT&T", "acme corp; Acme  Corp"), (r"A\EB.C a\ebxc", None), (None, "x x x x été Ete"), ("C++ c++x !! $1 co", "acme_ acme"), (None, None), ("acme", "corp")]
    articles = spark.createDataFrame([(str(k), None, *t) for k, t in enumerate(texts)], "fingerprint string, date date, headline string, summary string")
    expected = [*mentions(articles.collect(), companies.collect())]
    assert len(expected) > 8
    assert_rows_close(spark_rows(company_mentions(articles, companies)), expected)


def test_feature_drift(spark, root):
    cutoff, _ = cutoff_date(stock_bars(spark, root))
    rows = market.stock_features(spark, root).collect()
    found = {r.column_name: r for r in modelling.feature_drift(spark, root).collect()}
    assert len(found) == 30
    for name, r in found.items():
        sides = [np.sort([x[name] for x in rows if x[name] is not None and (x.date <= cutoff) == train]) for train in (True, False)]
        assert [r.train_n, r.test_n] == [len(s) for s in sides]
        if min(map(len, sides)):
            at = np.concatenate(sides)
            share = [np.searchsorted(s, at, side="right") / len(s) for s in sides]
            assert r.distance == pytest.approx(np.abs(share[0] - share[1]).max(), abs=1e-9)
        else:
            assert r.distance is None


def test_distances_do_not_depend_on_the_number_of_ranges(spark):
    values = [(side, float(k % 37), float(k) if k % 5 else None) for k in range(400) for side in (["train"] if k % 3 else ["train", "test"])]
    df = spark.createDataFrame(values, "side string, a double, b double")
    few, many = (distribution_distance(df, ["a", "b"], "side", ("train", "test"), values_per_task=n).collect() for n in (10**6, 20))
    assert few == many and [r.train_n for r in few] == [400, 320]
