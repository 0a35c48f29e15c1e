"""Null-safe arithmetic on columns.

Missing values are SQL NULL throughout: NaN and infinities are turned into
NULL, and a division by zero gives NULL instead of an infinity or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to divisors of the bar and moving-average ratios.
RATIO_EPSILON = 1e-8


def finite(col: Column | str) -> Column:
    """The value when it is a finite number, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``; NULL when either is NULL, ``den`` is 0 or the result is not finite."""
    return finite(F.try_divide(num, den))


def ratio_minus_one(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1``, the simple change between two values."""
    return safe_div(cur, prev) - F.lit(1.0)


def log_ratio(cur: Column, prev: Column) -> Column:
    """``ln(cur / prev)``; NULL when the ratio is NULL or not positive."""
    r = safe_div(cur, prev)
    return F.when(r > 0, F.log(r))
