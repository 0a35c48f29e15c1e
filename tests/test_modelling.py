"""Cutoff, split, null handling and scaling jobs against reference SQL and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketprep.operators.impute import RegressionImputer, interpolate_by_key, interpolate_in_order
from marketprep.operators.preprocess import handle_nulls, scale_splits
from marketprep.operators.scale import RobustScaler, StandardScaler, approx_quantiles, exact_quantiles, scaler_state
from marketprep.operators.split import cutoff_date
from marketprep.plans import modelling as jobs
from marketprep.plans.ticker_news import ticker_news_features
from tests.conftest import assert_rows_close

SQL_JOBS = {
    "train_cutoff_date": jobs.train_cutoff_date,
    "temporal_split": jobs.temporal_split,
    "null_profile": jobs.null_profile,
    "sparse_columns": jobs.sparse_columns,
    "predictor_columns": jobs.predictor_columns,
    "robust_scale": jobs.robust_scale,
    "standard_scale": jobs.standard_scale,
    "scaler_statistics": jobs.scaler_statistics,
    "interpolate_fill": jobs.interpolate_fill,
}


def test_cutoff_example(spark):
    days = [(dt.date(2020, 1, 1) + dt.timedelta(days=i),) for i in range(20)]
    df = spark.createDataFrame(days + days[:3], "date date")
    cutoff, n = cutoff_date(df)
    assert n == 20 and cutoff == dt.date(2020, 1, 18)


def test_cutoff_fails_without_dates_or_test_side(spark):
    with pytest.raises(ValueError):
        cutoff_date(spark.createDataFrame([(None,)], "date date"))
    with pytest.raises(ValueError):
        cutoff_date(spark.createDataFrame([(dt.date(2020, 1, 1),)], "date date"), ratio=1.0)


def test_scaler_examples(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    test = spark.createDataFrame([(20.0,), (1.0,), (None,)], "x double")
    robust = RobustScaler(["x"]).fit(train)
    assert robust.stats["x"]["median"] == 3.0 and robust.stats["x"]["q3"] - robust.stats["x"]["q1"] == 3.75
    got = [r["x"] for r in robust.transform(test).collect()]
    assert math.isclose(got[0], 17 / 3.75) and got[2] is None
    standard = StandardScaler(["x"]).fit(train)
    assert math.isclose(standard.stats["x"]["sd"], 3.491060, rel_tol=1e-6)
    got = [r["x"] for r in standard.transform(test).collect()]
    assert math.isclose(got[1], -0.930949, rel_tol=1e-5)


def test_constant_column_divides_by_one(spark):
    train = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    df = spark.createDataFrame([(7.0,)], "x double")
    assert RobustScaler(["x"]).fit(train).transform(df).first()["x"] == 2.0
    assert StandardScaler(["x"]).fit(train).transform(df).first()["x"] == 2.0


def test_exact_quantiles_against_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=997)
    b = np.r_[np.full(400, 3.0), rng.integers(0, 5, 300).astype(float)]
    rows = [(float(a[i]), float(b[i]) if i < len(b) else None) for i in range(len(a))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    q, n = exact_quantiles(df, ["a", "b"])
    assert n == {"a": 997, "b": 700}
    for col, values in (("a", a), ("b", b)):
        for p in (0.25, 0.5, 0.75):
            assert math.isclose(q[col][p], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("accuracy, few", [(10_000, 5000), (100, 50)])
def test_exact_quantiles_are_narrowed_down(spark, accuracy, few):
    rng = np.random.default_rng(3)
    a, b = np.r_[rng.standard_cauchy(3000), np.zeros(2000)], np.r_[np.repeat(7.0, 4000), rng.integers(0, 50, 1000)]
    rows = [(float(x), float(y), None if i else 3.0, None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    q, n = exact_quantiles(df, ["a", "b", "c", "d"], (0.0, 0.25, 0.5, 1.0), accuracy, few)
    assert n == {"a": 5000, "b": 5000, "c": 1, "d": 0} and set(q["d"].values()) == {None} and set(q["c"].values()) == {3.0}
    for name, values in (("a", a), ("b", b)):
        assert list(q[name].values()) == pytest.approx(np.quantile(values, list(q[name])), rel=1e-12)


def test_approx_quantiles_rank_error(spark, sf001):
    df = jobs.approx_feature_quantiles(spark, sf001)
    train = jobs._train(jobs._return_table(spark, sf001)).toPandas()
    for r in df.collect():
        values = np.sort(train[r["column_name"]].dropna().to_numpy(dtype=float))
        assert r["n"] == len(values)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks), (r["column_name"], v)
            assert np.min(np.abs(ranks - p * len(values))) <= 0.001 * len(values) + 1


def test_approx_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    q, n = approx_quantiles(df, ["x"])
    assert n == {"x": 0} and q["x"] == [None, None, None]


def test_regression_against_numpy(spark, sf001):
    got = jobs.regression_impute(spark, sf001).toPandas()
    table = jobs._return_table(spark, sf001).toPandas()
    train = table[(table["split"] == "train") & table["close"].notna()]
    x = np.c_[np.ones(len(train)), train[["open", "high", "low"]].fillna(0.0).to_numpy(dtype=float)]
    beta, *_ = np.linalg.lstsq(x, train["close"].to_numpy(dtype=float), rcond=None)
    xa = np.c_[np.ones(len(table)), table[["open", "high", "low"]].fillna(0.0).to_numpy(dtype=float)]
    expected = table.assign(imputed=table["close"].isna(), close=table["close"].fillna(pd.Series(xa @ beta)))
    key = ["ticker", "date", "split", "close", "imputed"]
    assert_rows_close([tuple(r) for r in got[key].itertuples(index=False)],
                      [tuple(r) for r in expected[key].itertuples(index=False)], places=4)
    assert got["imputed"].sum() == table["close"].isna().sum()


def test_regression_ignores_test_rows(spark):
    train = spark.createDataFrame([(float(i), 2.0 * i + 1, "train") for i in range(10)] + [(3.5, None, "train")],
                                  "x double, y double, split string")
    test = spark.createDataFrame([(100.0, 5.0, "test"), (20.0, None, "test")], "x double, y double, split string")
    model = RegressionImputer("y", ["x"]).fit(train)
    got = {r["x"]: (r["y"], r["f"]) for r in model.transform(train.unionByName(test), flag="f").collect()}
    assert math.isclose(got[3.5][0], 8.0) and got[3.5][1]
    assert math.isclose(got[20.0][0], 41.0) and got[100.0] == (5.0, False)


def _pandas_interpolate(values: list) -> list:
    s = pd.Series(values, dtype="float64")
    if s.notna().sum() == 0:
        return [None] * len(values)
    return s.interpolate(method="index", limit_direction="both").tolist()


def test_interpolation_by_key_and_in_order(spark):
    # Made-up series: nulls at both edges, between known values, and a key with no known value.
    rows = [("a", i, v) for i, v in enumerate([None, 1.0, None, None, 7.0, None])]
    rows += [("b", i, v) for i, v in enumerate([None, None])]
    rows += [("c", i, v) for i, v in enumerate([2.0, None, 3.0, 10.0, None])]
    df = spark.createDataFrame(rows, "k string, i int, v double").repartition(3)
    keyed = {(r["k"], r["i"]): r["v_f"] for r in
             interpolate_by_key(df, ["v"], ["k"], [F.col("i")], suffix="_f").collect()}
    for k in ("a", "b", "c"):
        values = [v for kk, _, v in rows if kk == k]
        for i, want in enumerate(_pandas_interpolate(values)):
            got = keyed[(k, i)]
            assert (got is None and want is None) or math.isclose(got, want), (k, i, got, want)
    ordered = interpolate_in_order(df, ["v"], [F.col("k"), F.col("i")]).orderBy("k", "i").collect()
    flat = _pandas_interpolate([v for _, _, v in sorted(rows)])
    assert [r["v"] for r in ordered] == pytest.approx(flat)


def test_interpolation_in_order_spans_partitions(spark):
    rng = np.random.default_rng(3)
    values = [None if rng.random() < 0.6 else float(rng.integers(0, 100)) for _ in range(3000)]
    values[:40] = [None] * 40
    values[-70:] = [None] * 70
    df = spark.createDataFrame(list(enumerate(values)), "i long, v double")
    got = [r["v"] for r in interpolate_in_order(df, ["v"], [F.col("i")]).orderBy("i").collect()]
    assert got == pytest.approx(_pandas_interpolate(values))


def test_handle_nulls_fits_on_train_only(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        a, b = float(rng.normal()), float(rng.normal())
        y = 3 * a - 2 * b + 1 if i % 7 else None
        sparse = None if i % 3 else 1.0
        rows.append(("t", i, a, b, y, sparse, "train" if i < 240 else "test"))
    df = spark.createDataFrame(rows, "ticker string, date int, a double, b double, y double, s double, split string")
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    train, test, report = handle_nulls(train, test, "ticker", [F.col("date")], exclude=("date",))
    assert report.dropped == ["s"] and report.regressed == ["y"]
    out = train.unionByName(test).toPandas()
    assert out["y"].notna().all()
    assert np.allclose(out["y"], 3 * out["a"] - 2 * out["b"] + 1)
    assert "s" not in out.columns


def test_write_splits_counts(spark, sf0001):
    got = {(r["table_name"], r["split"]): r["rows"] for r in jobs.write_splits(spark, sf0001).collect()}
    assert len(got) == 8
    cutoff = jobs.train_cutoff_date(spark, sf0001).first()["cutoff"]
    bars = jobs.stock_bars(spark, sf0001)
    assert got[("stock_prices", "train")] == bars.where(F.col("date") <= cutoff).count()
    assert got[("stock_prices", "test")] == bars.where(F.col("date") > cutoff).count()


def test_split_scaler_state_is_read_back(spark, sf0001):
    state = {(r["table_name"], r["column_name"]): r for r in jobs.split_scaler_state(spark, sf0001).collect()}
    assert {table for table, _ in state} == set(jobs.SPLIT_TABLES)
    cutoff = jobs.train_cutoff_date(spark, sf0001).first()["cutoff"]
    news = ticker_news_features(spark, sf0001).where(F.col("date") <= F.lit(cutoff))
    counts = [r["daily_article_count"] for r in news.collect()]  # never null, so nothing is imputed
    got = state["hf_news", "daily_article_count"]
    assert (got["method"], got["train_rows"], got["median"]) == ("standard", len(counts), None)
    assert got["mean"] == pytest.approx(np.mean(counts)) and got["sd"] == pytest.approx(np.std(counts))
    close = state["stock_prices", "close"]
    assert close["method"] == "robust" and close["q1"] <= close["median"] <= close["q3"] and close["mean"] is None


def test_scaling_without_training_rows(spark):
    test = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    train, same, robust, standard = scale_splits(test.where("a > 1"), test, ["a"], ["b"])
    assert train.count() == 0 and same.collect() == test.collect()
    assert [(r["column_name"], r["n"], r["median"], r["mean"]) for r in scaler_state(robust, standard)] == [
        ("a", 0, None, None), ("b", 0, None, None)]


@pytest.mark.parametrize("local_patterns", [0, 2000])
def test_pattern_moments_match_sequential_fits(spark, sf001, monkeypatch, local_patterns):
    monkeypatch.setattr("marketprep.operators.impute.HELD_PATTERNS", 3)
    base = jobs._return_table(spark, sf001)
    # Made-up gaps so that several columns need fills that feed each other.
    holes = {"open": "id % 5 = 0", "high": "id % 7 = 1", "volume": "id % 11 = 2", "close": "id % 3 = 0"}
    base = base.withColumns({c: F.when(F.expr(cond) & (F.col("split") == "train"), None).otherwise(F.col(c)) for c, cond in holes.items()})
    train, test, report = handle_nulls(base.where("split = 'train'"), base.where("split = 'test'"), "ticker", jobs.bar_order(), local_patterns=local_patterns)
    assert len(report.regressed) >= 4
    cols = [*jobs.RETURN_COLUMNS]
    rows = base.select("id", "split", *[F.col(c).cast("double") for c in cols]).orderBy("id").toPandas()
    learned = rows["split"] == "train"
    for c in report.regressed:
        x = np.c_[np.ones(len(rows)), rows[[p for p in cols if p != c]].fillna(0)]
        known = rows[c].notna()
        beta = np.linalg.lstsq(x[learned & known], rows[c][learned & known], rcond=None)[0]
        rows.loc[~known, c] = (x @ beta)[~known]
    found = train.unionByName(test).select("id", *cols).orderBy("id").toPandas()
    assert np.allclose(found[cols].to_numpy(float), rows[cols].to_numpy(float), rtol=1e-6, atol=1e-7)


def test_build_dataset_counts(spark, sf0001):
    from marketprep.plans.pipeline import build_dataset
    got = {(r["table_name"], r["split"]): r["rows"] for r in build_dataset(spark, sf0001).collect()}
    stock = got[("stock_prices", "all")]
    assert got[("stock_prices", "train")] + got[("stock_prices", "test")] == stock
    assert len([k for k in got if k[1] in ("train", "test")]) == 8
    assert got[("companies", "all")] > 0


def test_keyed_interpolation_in_order_matches_windows(spark):
    rng = np.random.default_rng(5)
    # Made-up keyed series: one key holds most rows, others are short or have no known value.
    rows = []
    for k, n in (("hot", 2500), ("a", 7), ("b", 3), (None, 40)):
        for i in range(n):
            v = None if rng.random() < 0.5 else float(rng.integers(0, 50))
            rows.append((k, i, None if k == "b" else v))
    df = spark.createDataFrame(rows, "k string, i int, v double")
    windows = {(r["k"], r["i"]): r["v_f"] for r in
               interpolate_by_key(df, ["v"], ["k"], [F.col("i")], suffix="_f").collect()}
    spread = {(r["k"], r["i"]): r["v_f"] for r in
              interpolate_in_order(df, ["v"], [F.col("i")], suffix="_f", keys=["k"]).collect()}
    assert windows.keys() == spread.keys()
    for key, want in windows.items():
        got = spread[key]
        assert (got is None and want is None) or math.isclose(got, want), (key, got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indicator_null_profile_against_pandas(spark, folder):
    from marketprep.operators.features import indicator_features
    from marketprep.plans.common import indicator_bars
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["column_name"]: (r["nulls"], r["rows"]) for r in jobs.indicator_null_profile(spark, root).collect()}
    cutoff = jobs.train_cutoff_date(spark, root).first()["cutoff"]
    table = indicator_features(indicator_bars(spark, root)).where(F.col("date") <= cutoff).toPandas()
    for c in jobs.INDICATOR_PROFILE_COLUMNS:
        values = pd.to_numeric(table[c], errors="coerce").astype(float)
        assert got[c] == (int((~np.isfinite(values)).sum()), len(table)), c


def test_ordered_interpolation_gives_each_task_few_rows(spark):
    df = spark.range(20_000).select(F.col("id").alias("i"), F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("v"))
    filled = interpolate_in_order(df, ["v"], [F.col("i")], rows_per_task=500).withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(r["task"] for r in filled).values()) <= 1000
    assert len(filled) == 20_000
    assert all(r["v"] == (1.0 if r["i"] == 0 else pytest.approx(r["i"])) for r in filled)


def test_ordered_interpolation_does_not_join_ranges_of_a_middling_table(spark):
    df = spark.range(3_000).select(F.col("id").alias("i"), F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias("v"))
    filled = interpolate_in_order(df, ["v"], [F.col("i")], rows_per_task=1000).withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(r["task"] for r in filled).values()) <= 1500
    assert sorted((r["i"], r["v"]) for r in filled)[1:] == [(i, pytest.approx(i)) for i in range(1, 3_000)]


def test_cutoff_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)
    # Made-up trading days, each twice.
    days = spark.sparkContext.parallelize([(dt.date(2024, 1, 1 + i % 20),) for i in range(40)], 2)
    rows = spark.createDataFrame(days.map(lambda r: (read.add(1), r)[1]), "date date")
    assert cutoff_date(rows) == (dt.date(2024, 1, 18), 20)
    assert read.value == 40
