"""The stock, indicator and news feature sets, in their declared column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.functions.numeric import RATIO_EPSILON, safe_div
from marketprep.functions.text import headline_len
from marketprep.operators import calendar as cal
from marketprep.operators import series as s
from marketprep.operators.skew import HOT_SERIES_ROWS, per_series

RETURN_LAGS = (1, 2, 3, 5, 10)
WINDOWS = (7, 14, 30)
EWM_SPANS = (12, 26)

STOCK_SERIES_FEATURES = (
    "daily_return", "log_return", "price_range", "gap", "volume_change", "volume_ma_7", "volume_ratio",
    *[f"return_lag_{k}d" for k in RETURN_LAGS],
    *[f"volatility_{n}d" for n in WINDOWS],
    *[f"close_ma_{n}" for n in WINDOWS],
    *[f"close_ma_ratio_{n}" for n in WINDOWS],
    *[f"ewm_return_{n}" for n in EWM_SPANS],
    "high_low_ratio", "close_open_ratio",
)
STOCK_CALENDAR_FEATURES = (
    "year", "quarter", "month", "week_of_year", "day_of_week", "is_weekend", "is_month_start",
    "is_month_end", "is_quarter_end", "day_name", "month_name", "week_number", "is_holiday",
    *[f"day_name_{n}" for n in cal.WEEKDAY_NAMES],
    *[f"month_name_{n}" for n in cal.MONTH_NAMES],
    *[f"quarter_{q}" for q in range(1, 5)],
    "day_of_month",
    *[f"{p}_{f}" for p in cal.CYCLE_PERIODS for f in ("sin", "cos")],
)
STOCK_FEATURES = STOCK_SERIES_FEATURES + STOCK_CALENDAR_FEATURES

INDICATOR_FEATURES = (
    "indicator_return", "indicator_log_return", "indicator_lag_1d", "indicator_lag_5d", "indicator_lag_10d",
    "indicator_vol_7d", "indicator_ma_7", "indicator_ma_30", "indicator_ma_ratio", "indicator_ewm_12",
)


def bar_returns(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Simple and log return, opening gap and volume change against the previous bar."""
    w = s.series_window(key)
    return bars.withColumns({
        "daily_return": s.pct_change("close", w),
        "log_return": s.log_change("close", w),
        "gap": s.opening_gap(w),
        "volume_change": s.pct_change("volume", w),
    })


def filled_bars(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """``filled_close`` and ``filled_volume``: the value, or the last known one of an earlier bar of the series."""
    so_far = s.series_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.withColumns({f"filled_{c}": F.last(c, ignorenulls=True).over(so_far) for c in ("close", "volume")})


def filled_returns(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Return and volume change between filled values. Needs ``filled_bars``."""
    w = s.series_window(key)
    return bars.withColumns({"daily_return": s.pct_change("filled_close", w), "volume_change": s.pct_change("filled_volume", w)})


def bar_ratios(bars: DataFrame) -> DataFrame:
    """Intraday range over close, high over low and close over open (row-local)."""
    return bars.withColumns({
        "price_range": safe_div(F.col("high") - F.col("low"), F.col("close")),
        "high_low_ratio": safe_div(F.col("high"), F.col("low") + F.lit(RATIO_EPSILON)),
        "close_open_ratio": safe_div(F.col("close"), F.col("open") + F.lit(RATIO_EPSILON)),
    })


def return_lags(df: DataFrame, key: str = "ticker", offsets=RETURN_LAGS) -> DataFrame:
    """``return_lag_Kd``: the daily return K rows earlier. Needs ``daily_return``."""
    return s.add_lags(df, "daily_return", s.series_window(key), offsets, "return_lag_{k}d")


def close_moving_averages(df: DataFrame, key: str = "ticker", windows=WINDOWS) -> DataFrame:
    w = s.series_window(key)
    df = df.withColumns({f"close_ma_{n}": s.trailing_mean("close", w, n) for n in windows})
    return df.withColumns({f"close_ma_ratio_{n}": s.ratio_to("close", F.col(f"close_ma_{n}")) for n in windows})


def return_volatility(df: DataFrame, key: str = "ticker", windows=WINDOWS) -> DataFrame:
    """Sample deviation of the previous N daily returns, not annualised. Needs ``daily_return``."""
    w = s.series_window(key)
    return df.withColumns({f"volatility_{n}d": s.trailing_std("daily_return", w, n) for n in windows})


def volume_features(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Mean volume of the previous 7 bars, and volume over (that mean + 1)."""
    w = s.series_window(key)
    df = df.withColumn("volume_ma_7", s.trailing_mean("volume", w, 7))
    return df.withColumn("volume_ratio", s.ratio_to("volume", F.col("volume_ma_7"), eps=1.0))


def ewm_returns(df: DataFrame, key: str = "ticker", spans=EWM_SPANS, prefix: str = "ewm_return_",
                source: str = "daily_return") -> DataFrame:
    """Weighted mean of the previous bars' ``source`` values, one column per span."""
    w = s.series_window(key)
    df = df.withColumn("__ewm_x", s.prev(source, w))
    df = s.add_ewm_means(df, "__ewm_x", key, s.BAR_ORDER, {f"{prefix}{n}": float(n) for n in spans})
    return df.drop("__ewm_x")


def calendar_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    """The 43 calendar, holiday, one-hot and cyclical stock columns."""
    parts = cal.calendar_parts(date_col)
    cols = {**parts, **cal.calendar_flags(date_col), **cal.calendar_names(date_col),
            "week_number": parts["week_of_year"], "is_holiday": cal.holiday_flag(date_col),
            **cal.fixed_onehot(date_col), **cal.cyclical(parts)}
    return df.withColumns(cols)


def _stock_series(df: DataFrame, keys: list[str]) -> DataFrame:
    df = bar_returns(df, keys)
    df = bar_ratios(df)
    df = volume_features(df, keys)
    df = return_lags(df, keys)
    df = return_volatility(df, keys)
    df = close_moving_averages(df, keys)
    return ewm_returns(df, keys)


def stock_features(bars: DataFrame, key: str = "ticker", hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """All 68 stock features appended to the bar columns, in declared order.

    Series features are NULL on rows with a NULL key; calendar features are
    filled for every row. A series above ``hot_rows`` rows is spread over
    range partitions (see ``skew.per_series``).
    """
    base = list(bars.columns)
    df = per_series(bars, key, s.BAR_ORDER, _stock_series, hot_rows=hot_rows,
                    carried=[f"ewm_return_{n}" for n in EWM_SPANS])
    df = calendar_columns(df)
    keyed = F.col(key).isNotNull()
    series_cols = [F.when(keyed, F.col(c)).alias(c) for c in STOCK_SERIES_FEATURES]
    return df.select(*base, *series_cols, *STOCK_CALENDAR_FEATURES)


def _indicator_series(bars: DataFrame, keys: list[str]) -> DataFrame:
    w = s.series_window(keys)
    df = bars.withColumns({
        "indicator_return": s.pct_change("close", w),
        "indicator_log_return": s.log_change("close", w),
        **{f"indicator_lag_{k}d": s.prev("close", w, k) for k in (1, 5, 10)},
        "indicator_ma_7": s.trailing_mean("close", w, 7),
        "indicator_ma_30": s.trailing_mean("close", w, 30),
    })
    df = df.withColumn("__x", s.prev("indicator_return", w))
    df = df.withColumn("indicator_vol_7d", s.trailing_mean_incl("__x", w, 7))
    df = df.withColumn("indicator_ma_ratio", s.ratio_to("close", F.col("indicator_ma_7")))
    return s.add_ewm_means(df, "__x", keys, s.BAR_ORDER, {"indicator_ewm_12": 12.0})


def indicator_features(bars: DataFrame, key: str = "ticker", hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """The ten indicator features; every statistic restarts in each series."""
    base = list(bars.columns)
    df = per_series(bars, key, s.BAR_ORDER, _indicator_series, hot_rows=hot_rows, carried=["indicator_ewm_12"])
    return df.select(*base, *INDICATOR_FEATURES)


def news_features(articles: DataFrame, with_sources: bool = True) -> DataFrame:
    """Headline length and the day's article count (and distinct source count).

    Per-day counts are a grouped aggregate joined back on the date; rows with a
    NULL date get NULL counts and are not counted together.
    """
    aggs = [F.count(F.lit(1)).alias("daily_article_count")]
    if with_sources:
        aggs.append(F.count_distinct("source").alias("daily_source_count"))
    daily = articles.where(F.col("date").isNotNull()).groupBy("date").agg(*aggs)
    out = articles.withColumn("headline_len", headline_len(F.col("headline")))
    return out.join(daily, "date", "left").select(*articles.columns, "headline_len",
                                                   *[a for a in ("daily_article_count", "daily_source_count")
                                                     if with_sources or a == "daily_article_count"])
