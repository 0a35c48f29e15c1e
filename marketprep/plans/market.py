"""Jobs over the landed quotes: bar tables, per-bar features and calendar encodings.

Each job takes a session and the folder holding the landed tables and returns
a DataFrame; jobs that store a table write it below ``spark.checkpoint.dir``
and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.operators import calendar as cal
from marketprep.operators import features as feat
from marketprep.operators.encode import level_counts
from marketprep.operators.series import BAR_ORDER
from marketprep.operators.skew import HOT_SERIES_ROWS, per_series
from marketprep.plans.common import indicator_bars, landed, stock_bars, table_location
from marketprep.sources import quotes
from marketprep.sources.tables import write_table


def load_stock_prices(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``stock_prices`` table from the landed quotes."""
    bars = stock_bars(spark, root)
    return write_table(bars.where(F.col("date").isNotNull()), table_location(spark, "stock_prices"))


def load_market_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the ``market_indicators`` table from the landed quotes."""
    bars = indicator_bars(spark, root)
    return write_table(bars.where(F.col("date").isNotNull()), table_location(spark, "market_indicators"))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the bar loads skip for lack of quotes, and landed tickers no symbol lists."""
    return quotes.missing_symbols(landed(spark, root, "raw_quotes"), landed(spark, root, "symbols"))


def indicator_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and date range per market indicator."""
    return indicator_bars(spark, root).groupBy("ticker").agg(
        F.first("indicator", ignorenulls=True).alias("indicator"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select("indicator", "ticker", "rows", "first_date", "last_date")


EXPORT_ORDER = ("date", "company", "ticker", "open", "high", "low", "close", "volume")


def first_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` stock bars in export order, with their 1-based rank (a top-k)."""
    order = [F.col(c).asc_nulls_first() for c in EXPORT_ORDER]
    top = stock_bars(spark, root).drop("id").orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "date", "open", "high", "low", "close", "volume", "company", "ticker")


def _bar_view(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("ticker", "date", *cols)


def _per_ticker(bars: DataFrame, fn, carried: Sequence[str] = (), hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Window features per ticker, with hot tickers spread over range partitions."""
    return per_series(bars, "ticker", BAR_ORDER, fn, hot_rows=hot_rows, carried=carried)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    df = _per_ticker(stock_bars(spark, root), feat.bar_returns)
    return _bar_view(df, ["close", "daily_return", "log_return", "gap", "volume_change"])


def return_lags(spark: SparkSession, root: str) -> DataFrame:
    df = _per_ticker(stock_bars(spark, root), lambda d, k: feat.return_lags(feat.bar_returns(d, k), k))
    return _bar_view(df, ["close", *[f"return_lag_{k}d" for k in feat.RETURN_LAGS]])


def close_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    df = _per_ticker(stock_bars(spark, root), feat.close_moving_averages)
    return _bar_view(df, ["close", *[f"close_ma_{n}" for n in feat.WINDOWS],
                          *[f"close_ma_ratio_{n}" for n in feat.WINDOWS]])


def return_volatility(spark: SparkSession, root: str) -> DataFrame:
    df = _per_ticker(stock_bars(spark, root), lambda d, k: feat.return_volatility(feat.bar_returns(d, k), k))
    return _bar_view(df, ["close", *[f"volatility_{n}d" for n in feat.WINDOWS]])


def volume_features(spark: SparkSession, root: str) -> DataFrame:
    df = _per_ticker(stock_bars(spark, root), feat.volume_features)
    return _bar_view(df, ["volume", "volume_ma_7", "volume_ratio"])


def ewm_returns(spark: SparkSession, root: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    means = [f"ewm_return_{n}" for n in feat.EWM_SPANS]
    df = _per_ticker(stock_bars(spark, root), lambda d, k: feat.ewm_returns(feat.bar_returns(d, k), k), means, hot_rows)
    return _bar_view(df, ["close", *means])


def filled_returns(spark: SparkSession, root: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Close and volume change of every bar against the last known value, so that a gap does not blank the next bar."""
    filled = _per_ticker(stock_bars(spark, root), feat.filled_bars, ["filled_close", "filled_volume"], hot_rows)
    df = _per_ticker(filled, feat.filled_returns, hot_rows=hot_rows)
    return _bar_view(df, ["close", "daily_return", "volume_change"])


def bar_ratios(spark: SparkSession, root: str) -> DataFrame:
    df = feat.bar_ratios(stock_bars(spark, root))
    return _bar_view(df, ["close", "price_range", "high_low_ratio", "close_open_ratio"])


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """Every stock bar with its 68 features, in declared column order."""
    return feat.stock_features(stock_bars(spark, root))


def indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator bar with its ten features, stored on ``market_indicators`` by id: the table is loaded and widened."""
    table = load_market_indicators(spark, root)
    stored = write_table(feat.indicator_features(table), table_location(spark, "market_indicators"))
    return stored.select("indicator", "date", "close", *feat.INDICATOR_FEATURES)


def _trading_dates(spark: SparkSession, root: str) -> DataFrame:
    return stock_bars(spark, root).select("date").where(F.col("date").isNotNull()).distinct()


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    parts = cal.calendar_parts("date")
    cols = {**parts, "week_number": parts["week_of_year"], **cal.calendar_flags("date"), **cal.calendar_names("date")}
    out = _trading_dates(spark, root).withColumns(cols)
    return out.select("date", "year", "quarter", "month", "week_of_year", "week_number", "day_of_week",
                      "day_of_month", "is_weekend", "is_month_start", "is_month_end", "is_quarter_end",
                      "day_name", "month_name")


def holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    return _trading_dates(spark, root).withColumn("is_holiday", cal.holiday_flag("date"))


def calendar_onehot(spark: SparkSession, root: str) -> DataFrame:
    return _trading_dates(spark, root).withColumns(cal.fixed_onehot("date"))


def cyclical_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _trading_dates(spark, root).withColumns(cal.cyclical(cal.calendar_parts("date")))


ONEHOT_SOURCES = ("day_name", "month_name", "quarter")


def onehot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Levels of day name, month name and quarter seen over the stock bars, and their columns."""
    bars = stock_bars(spark, root)
    named = bars.select(F.date_format("date", "EEEE").alias("day_name"),
                        F.date_format("date", "MMMM").alias("month_name"),
                        F.quarter("date").alias("quarter"))
    return level_counts(named, ONEHOT_SOURCES)
