"""CSV exports and reloads, company loads and the encoding rebuild."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from marketprep.operators.merge import insert_missing, require_unique_key
from marketprep.plans import market, storage
from marketprep.plans.common import export_location, table_location
from marketprep.sources.tables import read_stored
from tests.conftest import assert_rows_close, duck, spark_rows


def _single_csv(folder: str) -> str:
    parts = [p for p in os.listdir(folder) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), "rb") as fh:
        return fh.read().decode("utf-8")


def test_export_price_csv_layout(spark, sf001):
    storage.export_price_csv(spark, sf001)
    from marketprep.plans.common import export_location
    text = _single_csv(export_location(spark, "stock_prices_csv"))
    assert text.startswith("Date,Open,High,Low,Close,Volume,Company,Ticker\n")
    dates = [line.split(",")[0] for line in text.splitlines()[1:]]
    assert dates == sorted(dates)


def test_missing_csv_loads_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    assert storage.load_csv_table(spark, "hf_news", folder + "/absent").count() == 0


def test_bar_file_without_date_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(folder + "/bars.csv", "w") as fh:
        fh.write("Date,Open,High,Low,Close,Volume,Company,Ticker\n2024-01-02,1,2,0.5,1.5,10,Acme,ACM\n,1,1,1,1,1,Acme,ACM\n")
    with pytest.raises(ValueError):
        storage.load_exported_csvs(spark, {"stock_prices": folder + "/bars.csv"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_companies(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = storage.load_companies(spark, root)
    expected = duck(root).execute("SELECT ticker, name, sector FROM companies").fetchall()
    assert_rows_close(spark_rows(got.select("ticker", "name", "sector")), expected)
    assert got.select("id").distinct().count() == got.count()


def test_company_key_is_checked(spark):
    with pytest.raises(ValueError):
        require_unique_key(spark.createDataFrame([("A",), ("A",)], "ticker string"), "ticker")
    with pytest.raises(ValueError):
        require_unique_key(spark.createDataFrame([("A",), (None,)], "ticker string"), "ticker")


def test_insert_missing_is_idempotent(spark):
    existing = spark.createDataFrame([("A", "a", None), ("B", "b", "x")], "ticker string, name string, sector string")
    incoming = spark.createDataFrame([("B", "B2", "y"), ("C", "c", None), ("C", "c", None), ("é", "e", "z")],
                                     "ticker string, name string, sector string")
    once = insert_missing(existing, incoming, "ticker")
    assert sorted(spark_rows(once)) == [("A", "a", None, "existing"), ("B", "b", "x", "existing"),
                                        ("C", "c", None, "inserted"), ("é", "e", "z", "inserted")]
    twice = insert_missing(once.drop("origin"), incoming, "ticker")
    assert twice.where("origin = 'inserted'").count() == 0


def test_rebuild_encodings(spark, sf001):
    out = storage.rebuild_encodings(spark, sf001)
    cols = set(out.columns)
    assert "is_holiday" in cols and "day_name_monday" in cols and "quarter_4" in cols
    assert not cols & (set(storage.LEGACY_FLAGS) - {"is_holiday"})
    row = out.where("date = DATE'2020-07-03'").select("is_holiday", "day_name_friday").first()
    if row is not None:
        assert row["is_holiday"] == 1 and row["day_name_friday"] == 1


def test_results_outlive_the_replacement_of_their_table(spark, sf001):
    bars = market.load_market_indicators(spark, sf001)
    widened = market.indicator_features(spark, sf001)
    stored = read_stored(spark, table_location(spark, "market_indicators"))
    assert bars.count() == widened.count() == stored.count()
    assert {"id", "open", "indicator_ewm_12"} <= set(stored.columns)
    assert stored.select("id").exceptAll(bars.select("id")).count() == 0
