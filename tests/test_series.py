"""Hand-worked cases and pandas cross-checks for the per-series features."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketprep.operators import features as feat
from marketprep.operators import series as s
from marketprep.operators import skew
from marketprep.operators.impute import interpolate
from marketprep.operators.skew import with_halo
from marketprep.plans import market


def _bars(spark, closes, volumes=None, ticker="T"):
    volumes = volumes or [1] * len(closes)
    rows = [(i, dt.date(2020, 1, 1) + dt.timedelta(days=i), c, c, c, c, v, "Co", ticker)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "id long, date date, open double, high double, low double, close double, "
                                       "volume long, company string, ticker string")


def _col(df, name):
    return [r[0] for r in df.orderBy("date").select(name).collect()]


def test_returns_hand_cases(spark):
    df = feat.bar_returns(_bars(spark, [100.0, 110.0, 99.0], [0, 5, 0]))
    assert _col(df, "daily_return")[0] is None
    assert _col(df, "daily_return")[1:] == pytest.approx([0.1, -0.1])
    assert _col(df, "log_return")[1:] == pytest.approx([0.095310, -0.105361], abs=1e-6)
    assert _col(df, "volume_change") == [None, None, -1.0]


def test_returns_do_not_fill_nulls(spark):
    df = feat.bar_returns(_bars(spark, [100.0, None, 110.0]))
    assert _col(df, "daily_return") == [None, None, None]


def test_trailing_mean_and_deviation(spark):
    df = _bars(spark, [float(x) for x in range(1, 9)])
    w = s.series_window()
    df = df.withColumns({"m": s.trailing_mean("close", w, 7), "sd": s.trailing_std("close", w, 7)})
    assert _col(df, "m")[:7] == [None] * 7
    assert _col(df, "m")[7] == pytest.approx(4.0)
    assert _col(df, "sd")[7] == pytest.approx(2.160247, abs=1e-6)


def test_ewm_hand_case(spark):
    x = [None, None, 0.1, -0.1, None, 0.2]
    df = spark.createDataFrame([("T", i, v) for i, v in enumerate(x)], "ticker string, pos int, x double")
    out = s.add_ewm_means(df, "x", "ticker", ["pos"], {"e": 12.0})
    got = [r[0] for r in out.orderBy("pos").select("e").collect()]
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([0.1, -0.008333, -0.008333, 0.081396], abs=1e-6)


def _pandas_ewm(values, span):
    return pd.Series(values, dtype="float64").ewm(span=span, adjust=True, ignore_na=False).mean().tolist()


@pytest.mark.parametrize("n,null_every,gap", [(3000, 20, None), (1500, 7, (200, 1300))])
def test_ewm_matches_pandas_on_long_series(spark, n, null_every, gap):
    # Long series cross several blocks; the second case has a null run longer than a block.
    vals = []
    for i in range(n):
        v = math.sin(i * 0.37) * 0.05
        if i % null_every == 0 or (gap and gap[0] <= i < gap[1]):
            v = None
        vals.append(v)
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(vals)] + [("B", i, v) for i, v in enumerate(vals[:50])],
                               "ticker string, pos int, x double")
    out = s.add_ewm_means(df, "x", "ticker", ["pos"], {"e12": 12.0, "e26": 26.0})
    rows = out.where("ticker = 'A'").orderBy("pos").select("e12", "e26").collect()
    for span, idx in ((12, 0), (26, 1)):
        want = _pandas_ewm(vals, span)
        for r, w in zip(rows, want):
            if math.isnan(w):
                assert r[idx] is None
            else:
                assert r[idx] == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_ewm_series_do_not_mix(spark):
    df = spark.createDataFrame([("A", 0, 1.0), ("A", 1, 1.0), ("B", 0, None), ("B", 1, 3.0)],
                               "ticker string, pos int, x double")
    out = s.add_ewm_means(df, "x", "ticker", ["pos"], {"e": 12.0}).orderBy("ticker", "pos").collect()
    assert [r["e"] for r in out] == [1.0, 1.0, None, 3.0]


def test_ewm_returns_job_matches_pandas(spark, sf001):
    got = market.ewm_returns(spark, sf001).toPandas()
    bars = feat.bar_returns(market.stock_bars(spark, sf001)).toPandas()
    bars = bars.sort_values(["ticker", "date", "open", "high", "low", "close", "volume"], na_position="first")
    exp = []
    for t, g in bars.groupby("ticker"):
        x = g["daily_return"].shift(1)
        e12 = x.ewm(span=12, adjust=True, ignore_na=False).mean()
        e26 = x.ewm(span=26, adjust=True, ignore_na=False).mean()
        exp += list(zip(g["ticker"], g["date"], g["close"], e12, e26))
    key = lambda r: (r[0], str(r[1]), -1e300 if r[2] is None or r[2] != r[2] else r[2])
    exp.sort(key=key)
    act = sorted(got[["ticker", "date", "close", "ewm_return_12", "ewm_return_26"]].itertuples(index=False), key=key)
    assert len(act) == len(exp)
    for a, e in zip(act, exp):
        for i in (3, 4):
            if e[i] != e[i]:
                assert a[i] != a[i] or a[i] is None
            else:
                assert a[i] == pytest.approx(e[i], rel=1e-8, abs=1e-12)


def test_indicator_features_match_pandas(spark, sf001):
    bars = market.indicator_bars(spark, sf001)
    got = feat.indicator_features(bars).toPandas()
    got = got.sort_values(["ticker", "date", "open", "high", "low", "close", "volume"], na_position="first")
    for t, g in got.groupby("ticker"):
        c = g["close"].reset_index(drop=True)
        prev = c.shift(1)
        ret = (c / prev - 1).where(prev != 0)
        x = ret.shift(1)
        pd.testing.assert_series_equal(g["indicator_return"].reset_index(drop=True), ret, check_names=False,
                                       atol=1e-12)
        pd.testing.assert_series_equal(g["indicator_lag_5d"].reset_index(drop=True), c.shift(5), check_names=False)
        vol7 = x.rolling(7, min_periods=7).mean()
        pd.testing.assert_series_equal(g["indicator_vol_7d"].reset_index(drop=True), vol7, check_names=False,
                                       atol=1e-12)
        ma30 = c.shift(1).rolling(30, min_periods=30).mean()
        pd.testing.assert_series_equal(g["indicator_ma_30"].reset_index(drop=True), ma30, check_names=False,
                                       atol=1e-9)
        e12 = x.ewm(span=12, adjust=True, ignore_na=False).mean()
        pd.testing.assert_series_equal(g["indicator_ewm_12"].reset_index(drop=True), e12, check_names=False,
                                       atol=1e-10)


def test_stock_features_column_order(spark, sf0001):
    df = market.stock_features(spark, sf0001)
    assert df.columns[:9] == ["id", "date", "open", "high", "low", "close", "volume", "company", "ticker"]
    assert df.columns[9:] == list(feat.STOCK_FEATURES)
    assert len(feat.STOCK_FEATURES) == 68


def test_stock_features_plan_has_no_python(spark, sf0001):
    plan = market.stock_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_hot_series_spread_over_partitions_match_plain_windows(spark, sf001):
    from marketprep.operators.features import STOCK_FEATURES, indicator_features, stock_features
    from marketprep.plans.common import indicator_bars, stock_bars
    from tests.conftest import assert_rows_close

    bars = stock_bars(spark, sf001).drop("id").cache()
    plain = stock_features(bars)
    # hot_rows=0 treats every ticker as hot, so each series is cut across range partitions.
    spread = stock_features(bars, hot_rows=0)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", *STOCK_FEATURES]
    assert_rows_close([tuple(r) for r in spread.select(*cols).collect()],
                      [tuple(r) for r in plain.select(*cols).collect()], places=9)
    ind = indicator_bars(spark, sf001).drop("id").cache()
    assert_rows_close([tuple(r) for r in indicator_features(ind, hot_rows=0).collect()],
                      [tuple(r) for r in indicator_features(ind).collect()], places=9)


def test_halo_reaches_back_across_small_partitions(spark):
    from marketprep.operators.features import bar_returns, return_volatility
    from marketprep.operators.skew import per_series
    from tests.conftest import assert_rows_close

    # A made-up series of 400 bars cut into 64 range partitions, so the 30-row look-back spans several.
    day0 = dt.date(2020, 1, 1)
    rows = [("T", day0 + dt.timedelta(days=i), float(i), float(i + 2), float(i - 1), float(i + 1 + i % 7), i * 10)
            for i in range(400)]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                     "close double, volume long")

    def fn(d, k):
        return return_volatility(bar_returns(d, k), k)

    plain = per_series(df, "ticker", ("date",), fn)
    spread = per_series(df, "ticker", ("date",), fn, hot_rows=0, partitions=64)
    cols = ["date", "daily_return", "volatility_30d"]
    assert_rows_close([tuple(r) for r in spread.select(*cols).collect()],
                      [tuple(r) for r in plain.select(*cols).collect()], places=9)


def test_copies_of_a_bar_share_a_range(spark):
    # A made-up series of 40 days with five equal bars each.
    day = dt.date(2020, 1, 1)
    bars = spark.createDataFrame([("A", day + dt.timedelta(k // 5), *[float(k // 5)] * 4, 1) for k in range(200)],
                                 "ticker string, date date, open double, high double, low double, close double, volume long")
    ranges = with_halo(bars, "ticker", s.BAR_ORDER, partitions=16).where("not __halo").select("date", "__pid").distinct()
    assert ranges.select("__pid").distinct().count() > 4
    assert ranges.count() == 40


def test_wide_rows_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).select((F.col("id") % 100).cast("string").alias("k"), "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"))
    lagged = skew.per_series(rows, "k", ["id"], lambda d, keys: d.withColumn("before", F.lag("id").over(s.series_window(keys, ["id"]))))
    assert lagged.rdd.getNumPartitions() == 100
    assert lagged.where("before <=> if(id < 100, null, id - 100)").count() == 1000
    for keys in ((), ("k",)):
        filled = interpolate(rows, ["v"], keys, [F.col("id").asc()])
        assert filled.rdd.getNumPartitions() == 100
        assert filled.where("v is not null").count() == 1000
