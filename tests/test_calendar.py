"""Hand-worked calendar and holiday cases."""

from __future__ import annotations

import datetime as dt

from marketprep.operators import calendar as cal
from marketprep.operators import features as feat


def _dates(spark, days):
    return spark.createDataFrame([(d,) for d in days], "date date")


def test_iso_week_and_weekday(spark):
    df = _dates(spark, [dt.date(2021, 1, 1), dt.date(2024, 12, 30)]).withColumns(cal.calendar_parts("date"))
    rows = {r["date"]: r for r in df.collect()}
    assert (rows[dt.date(2021, 1, 1)]["year"], rows[dt.date(2021, 1, 1)]["week_of_year"],
            rows[dt.date(2021, 1, 1)]["day_of_week"]) == (2021, 53, 4)
    assert (rows[dt.date(2024, 12, 30)]["week_of_year"], rows[dt.date(2024, 12, 30)]["day_of_week"]) == (1, 0)


def test_month_and_quarter_flags(spark):
    df = _dates(spark, [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]).withColumns(cal.calendar_flags("date"))
    rows = {r["date"]: r for r in df.collect()}
    a, b = rows[dt.date(2024, 2, 29)], rows[dt.date(2024, 3, 31)]
    assert (a["is_weekend"], a["is_month_end"], a["is_quarter_end"], a["is_month_start"]) == (0, 1, 0, 0)
    assert (b["is_weekend"], b["is_month_end"], b["is_quarter_end"]) == (1, 1, 1)


def test_holidays(spark):
    yes = [dt.date(2021, 6, 18), dt.date(2021, 12, 31), dt.date(2024, 10, 14), dt.date(2024, 11, 28),
           dt.date(2023, 1, 16), dt.date(2022, 12, 26), dt.date(2024, 5, 27), dt.date(2024, 9, 2)]
    no = [dt.date(2020, 6, 19), dt.date(2024, 3, 29), dt.date(2024, 5, 20), dt.date(2024, 11, 21)]
    df = _dates(spark, yes + no).withColumn("h", cal.holiday_flag("date"))
    got = {r["date"]: r["h"] for r in df.collect()}
    assert all(got[d] == 1 for d in yes), got
    assert all(got[d] == 0 for d in no), got


def test_fixed_onehot_weekend_is_all_zero(spark):
    df = _dates(spark, [dt.date(2024, 3, 30)]).withColumns(cal.fixed_onehot("date")).collect()[0]
    assert sum(df[f"day_name_{d}"] for d in cal.WEEKDAY_NAMES) == 0
    assert df["month_name_march"] == 1 and df["quarter_1"] == 1


def test_calendar_columns_count(spark):
    df = feat.calendar_columns(_dates(spark, [dt.date(2024, 3, 30)]))
    assert set(feat.STOCK_CALENDAR_FEATURES) <= set(df.columns)
    assert len(feat.STOCK_CALENDAR_FEATURES) == 43
