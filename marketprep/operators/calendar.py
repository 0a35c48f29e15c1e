"""Calendar encodings of a date column: parts, flags, names, holidays, one-hot and cyclical.

Everything here is a column expression on the row's own date, so it runs
inside whole-stage code generation with no join or shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday")
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december")

# Periods of the sine/cosine encodings.
CYCLE_PERIODS = {"day_of_week": 7, "month": 12, "week_of_year": 52, "day_of_month": 31}

# US federal holidays on a fixed day: (month, day, first year or None).
FIXED_HOLIDAYS = ((1, 1, None), (6, 19, 2021), (7, 4, None), (11, 11, None), (12, 25, None))
# US federal holidays on the n-th weekday of a month: (month, weekday with
# Monday 0, first and last day of month it can fall on). Last Monday of May is 25 to 31.
FLOATING_HOLIDAYS = ((1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31), (9, 0, 1, 7), (10, 0, 8, 14), (11, 3, 22, 28))


def _d(date_col: str | Column) -> Column:
    return F.col(date_col) if isinstance(date_col, str) else date_col


def calendar_parts(date_col: str | Column = "date") -> dict[str, Column]:
    d = _d(date_col)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": F.weekday(d),
        "day_of_month": F.dayofmonth(d),
    }


def calendar_flags(date_col: str | Column = "date") -> dict[str, Column]:
    """0/1 flags by calendar day (not trading day)."""
    d = _d(date_col)
    month_end = d == F.last_day(d)
    return {
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": month_end.cast("int"),
        "is_quarter_end": (month_end & (F.month(d) % 3 == 0)).cast("int"),
    }


def calendar_names(date_col: str | Column = "date") -> dict[str, Column]:
    """Full English day and month names, e.g. ``Monday`` and ``January``."""
    d = _d(date_col)
    return {"day_name": F.date_format(d, "EEEE"), "month_name": F.date_format(d, "MMMM")}


def _is_fixed_holiday(d: Column) -> Column:
    terms = []
    for month, day, since in FIXED_HOLIDAYS:
        t = (F.month(d) == month) & (F.dayofmonth(d) == day)
        if since is not None:
            t = t & (F.year(d) >= since)
        terms.append(t)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def holiday_flag(date_col: str | Column = "date") -> Column:
    """1 on a US federal holiday or its observed day, else 0.

    A fixed-date holiday on a Saturday is also observed on the Friday before,
    one on a Sunday on the Monday after; so 31 December can be New Year's
    observed day.
    """
    d = _d(date_col)
    wd = F.weekday(d)
    observed = (
        _is_fixed_holiday(d)
        | ((wd == 4) & _is_fixed_holiday(F.date_add(d, 1)))
        | ((wd == 0) & _is_fixed_holiday(F.date_sub(d, 1)))
    )
    for month, weekday, first, last in FLOATING_HOLIDAYS:
        dom = F.dayofmonth(d)
        observed = observed | ((F.month(d) == month) & (wd == weekday) & (dom >= first) & (dom <= last))
    return F.when(d.isNotNull(), observed.cast("int"))


def fixed_onehot(date_col: str | Column = "date") -> dict[str, Column]:
    """The fixed 21 indicator columns: weekdays Monday to Friday, 12 months, 4 quarters."""
    d = _d(date_col)
    cols = {f"day_name_{n}": (F.weekday(d) == i).cast("int") for i, n in enumerate(WEEKDAY_NAMES)}
    cols.update({f"month_name_{n}": (F.month(d) == i + 1).cast("int") for i, n in enumerate(MONTH_NAMES)})
    cols.update({f"quarter_{q}": (F.quarter(d) == q).cast("int") for q in range(1, 5)})
    return cols


def cyclical(parts: dict[str, Column]) -> dict[str, Column]:
    """``<part>_sin`` and ``<part>_cos`` of ``2*pi*x/period`` for each part in ``CYCLE_PERIODS``."""
    out: dict[str, Column] = {}
    for name, period in CYCLE_PERIODS.items():
        angle = parts[name] * F.lit(2.0 * math.pi / period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def add_calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Parts, flags and names in one projection."""
    return df.withColumns({**calendar_parts(date_col), "week_number": F.weekofyear(F.col(date_col)),
                           **calendar_flags(date_col), **calendar_names(date_col)})
