"""Jobs that turn the feature tables into chronological train and test sets.

One cutoff date, taken from the distinct stock trading dates, splits every
table. Null handling and scaling are fitted on the training side only and
applied to both sides, so no statistic of the test period leaks into the
training data. Fitted state is small (a few numbers per column) and is
stored beside the split tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.operators import features as feat
from marketprep.operators import profile as prof
from marketprep.operators import split as sp
from marketprep.operators.drift import distribution_distance
from marketprep.operators.impute import RegressionImputer, interpolate, interpolate_in_order
from marketprep.operators.preprocess import handle_nulls as impute_splits
from marketprep.operators.preprocess import finite_numbers, scale_splits
from marketprep.operators.scale import RobustScaler, StandardScaler, approx_quantiles, scaler_state
from marketprep.operators.series import BAR_ORDER
from marketprep.operators.skew import per_series
from marketprep.plans import news as news_jobs
from marketprep.plans import ticker_news as ticker_jobs
from marketprep.plans.common import indicator_bars, stock_bars, table_location
from marketprep.session import wide_rows
from marketprep.sources.tables import StoredSteps, with_row_id, write_table

# The stock return table: bar values and per-bar changes.
RETURN_COLUMNS = ("open", "high", "low", "close", "volume", "daily_return", "log_return", "gap", "volume_change")
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
CHANGE_COLUMNS = ("daily_return", "log_return", "gap")
INDICATOR_ROBUST = ("indicator_vol_7d", "indicator_ma_7", "indicator_ma_30")
INDICATOR_STANDARD = ("indicator_return", "indicator_log_return", "indicator_lag_1d", "indicator_lag_5d",
                      "indicator_lag_10d", "indicator_ma_ratio", "indicator_ewm_12")
NEWS_FEATURES = ("headline_len", "daily_article_count", "daily_source_count")
TICKER_NEWS_FEATURES = ("headline_len", "daily_article_count")
SPLIT_TABLES = ("stock_prices", "market_indicators", "news_articles", "hf_news")


def bar_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in BAR_ORDER]


def _stock_cutoff(spark: SparkSession, root: str) -> tuple[dt.date, int]:
    bars = stock_bars(spark, root)
    return sp.cutoff_date(bars.where(F.col("date").isNotNull()))


def train_cutoff_date(spark: SparkSession, root: str) -> DataFrame:
    """The cutoff date and how many distinct stock dates fall on each side of it."""
    cutoff, n = _stock_cutoff(spark, root)
    train = int(n * sp.TRAIN_RATIO) + 1
    return spark.createDataFrame([(cutoff, n, train, n - train)],
                                 "cutoff date, n_dates bigint, train_dates bigint, test_dates bigint")


def _split(df: DataFrame, cutoff: dt.date) -> DataFrame:
    return sp.temporal_split(df, cutoff)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Every stock bar labelled ``train`` or ``test`` by the shared cutoff."""
    cutoff, _ = _stock_cutoff(spark, root)
    return _split(stock_bars(spark, root), cutoff).select("ticker", "date", "close", "split")


def _return_table(spark: SparkSession, root: str) -> DataFrame:
    cutoff, _ = _stock_cutoff(spark, root)
    bars = per_series(stock_bars(spark, root), "ticker", BAR_ORDER, feat.bar_returns)
    return _split(bars, cutoff).select("id", "ticker", "date", "split", *RETURN_COLUMNS)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the stock return table over its training rows."""
    return prof.null_profile(_train(_return_table(spark, root)), RETURN_COLUMNS)


def sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which return-table columns are dropped for being more than half null in training."""
    return prof.sparse_columns(null_profile(spark, root))


def predictor_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which kept return-table columns have enough training values to act as predictors."""
    profile = null_profile(spark, root)
    profile = spark.createDataFrame(profile.collect(), profile.schema)  # one row per column
    dropped = [r["column_name"] for r in prof.sparse_columns(profile).where("dropped").collect()]
    return prof.predictor_columns(profile, dropped)


def regression_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing closes predicted from open, high and low by a model fitted on training bars."""
    table = _return_table(spark, root).select("ticker", "date", "split", "open", "high", "low", "close")
    model = RegressionImputer("close", ["open", "high", "low"]).fit(_train(table))
    return model.transform(table, flag="imputed").select("ticker", "date", "split", "close", "imputed")


def interpolate_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing volumes filled linearly by row position within each ticker and split."""
    table = _return_table(spark, root).select("ticker", "date", "split", *PRICE_COLUMNS)
    filled = interpolate(table, ["volume"], ["ticker", "split"], bar_order(), suffix="_filled")
    return filled.select("ticker", "date", "split", "volume_filled")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each number column of the stock table moves between the training and the test period."""
    columns = [*PRICE_COLUMNS, *feat.STOCK_SERIES_FEATURES]
    cutoff, _ = _stock_cutoff(spark, root)
    table = _split(feat.stock_features(stock_bars(spark, root)), cutoff).select("split", *columns)
    return distribution_distance(table, columns, "split", ("train", "test"))


def _sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")


def handle_nulls(spark: SparkSession, root: str) -> DataFrame:
    """The stock return table with every column that has training nulls imputed, both splits."""
    train, test = _sides(_return_table(spark, root))
    train, test, _ = impute_splits(train, test, key="ticker", order=bar_order())
    return train.unionByName(test)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Prices and volume scaled by training median and interquartile range."""
    table = _return_table(spark, root).select("ticker", "date", "split", *PRICE_COLUMNS)
    scaler = RobustScaler(PRICE_COLUMNS).fit(_train(table))
    return scaler.transform(table).select("ticker", "date", "split",
                                          *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS])


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Return columns standardised by training mean and population deviation."""
    table = _return_table(spark, root).select("ticker", "date", "split", *CHANGE_COLUMNS)
    scaler = StandardScaler(CHANGE_COLUMNS).fit(_train(table))
    return scaler.transform(table).select("ticker", "date", "split", *CHANGE_COLUMNS)


STATE_SCHEMA = ("column_name string, method string, n bigint, q1 double, median double, q3 double, "
                "mean double, sd double")


def _state_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    cols = ("column_name", "method", "n", "q1", "median", "q3", "mean", "sd")
    rows = [tuple(None if r["n"] == 0 and c not in ("column_name", "method", "n") else r[c] for c in cols)
            for r in records]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _store_state(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    """Write the fitted scaling state as one small JSON file beside the split tables."""
    path = table_location(spark, f"scaler_state_{table}")
    _state_frame(spark, records).coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(STATE_SCHEMA).json(path)


def scaler_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fitted robust and standard scaling state of the stock return columns, stored as JSON."""
    train = _train(_return_table(spark, root))
    robust = RobustScaler(PRICE_COLUMNS).fit(train)
    standard = StandardScaler(CHANGE_COLUMNS).fit(train)
    return _store_state(spark, "stock_returns", scaler_state(robust, standard))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Training quartiles of prices and volume from mergeable sketches (rank error below 0.001 n)."""
    train = _train(_return_table(spark, root))
    qs, counts = approx_quantiles(train, PRICE_COLUMNS)
    rows = [(c, counts[c], *[float(v) if v is not None and counts[c] else None for v in qs[c]])
            for c in PRICE_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, n bigint, q1 double, median double, q3 double")


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def scale_indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """Indicator features scaled with statistics fitted on indicator rows up to the stock cutoff."""
    cutoff, _ = _stock_cutoff(spark, root)
    table = _split(feat.indicator_features(indicator_bars(spark, root)), cutoff)
    train, test = _sides(table)
    train, test, _, _ = scale_splits(train, test, INDICATOR_ROBUST, INDICATOR_STANDARD)
    out = _as_double(train.unionByName(test), [*INDICATOR_ROBUST, *INDICATOR_STANDARD])
    return out.select("indicator", "date", "split", *INDICATOR_ROBUST, *INDICATOR_STANDARD)


def _news_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return feat.news_features(news_jobs.collected(spark, root), with_sources=True)


def scale_live_news_features(spark: SparkSession, root: str) -> DataFrame:
    """Collected news features standardised with statistics fitted on articles up to the stock cutoff."""
    cutoff, _ = _stock_cutoff(spark, root)
    table = _as_double(_split(_news_feature_table(spark, root), cutoff), NEWS_FEATURES)
    train, test = _sides(table)
    train, test, _, _ = scale_splits(train, test, (), NEWS_FEATURES)
    return train.unionByName(test).select("fingerprint", "date", "split", *NEWS_FEATURES)


# ---------------------------------------------------------------------------
# Whole-table preprocessing and the stored splits
# ---------------------------------------------------------------------------

def _write_sides(spark: SparkSession, table: str, train: DataFrame, test: DataFrame,
                 records: list[dict]) -> list[tuple]:
    """Replace ``train_<table>`` and ``test_<table>``; count what was stored."""
    out = []
    for side, df in (("train", train), ("test", test)):
        stored = write_table(df.drop("split"), table_location(spark, f"{side}_{table}"))
        out.append((table, side, stored.count()))
    _store_state(spark, table, records)
    return out


def _report(records: list[tuple], extra: dict[str, dict]) -> list[tuple]:
    return [(t, s, n, extra[t].get("dropped", ""), extra[t].get("imputed", ""), extra[t].get("scaled", ""))
            for t, s, n in records]


def _preprocess_series(spark: SparkSession, name: str, features: DataFrame, cutoff: dt.date
                       ) -> tuple[list[tuple], dict]:
    """Split a per-series feature table, impute within each series, scale, and store both sides.

    The labelled table is computed once and stored for the time of the job: every fit and both sides read it.
    """
    with StoredSteps(spark) as steps, wide_rows(spark):
        table = finite_numbers(features, prof.numeric_columns(features, exclude=("id",)))
        train, test = _sides(steps.store(_split(table, cutoff)))
        train, test, nulls = impute_splits(train, test, key="ticker", order=bar_order(), steps=steps)
        train, test, robust, standard = scale_splits(train, test)
        counts = _write_sides(spark, name, train, test, scaler_state(robust, standard))
    return counts, _summary(nulls, robust, standard)


def _interpolate_gaps(df: DataFrame, cols: Sequence[str], order: Sequence[Column], steps: StoredSteps) -> DataFrame:
    """Interpolate the columns that have NULLs (one count first; the ordered pass only when needed, and only once)."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    gaps = [c for c in cols if nulls[c]]
    return steps.store(interpolate_in_order(df, gaps, order)) if gaps else df


def _preprocess_news(spark: SparkSession, table_name: str, table: DataFrame, feature_cols: Sequence[str],
                     cutoff: dt.date) -> tuple[list[tuple], dict]:
    with StoredSteps(spark) as steps:
        train, test = _sides(steps.store(_split(_as_double(table, feature_cols), cutoff)))
        order = [F.col("date").asc()]
        train = _interpolate_gaps(train, feature_cols, order, steps)
        test = _interpolate_gaps(test, feature_cols, order, steps)
        train, test, robust, standard = scale_splits(train, test, (), feature_cols)
        counts = _write_sides(spark, table_name, train, test, scaler_state(robust, standard))
    return counts, {"imputed": ",".join(feature_cols), "scaled": _scaled(standard)}


def _scaled(*scalers: RobustScaler | StandardScaler | None) -> str:
    """The columns that had training values to fit their scaling on."""
    return ",".join(c for s in scalers if s for c in s.cols if s.stats[c]["n"])


def _summary(nulls, robust, standard) -> dict:
    return {"dropped": ",".join(nulls.dropped), "imputed": ",".join(nulls.regressed + nulls.interpolated),
            "scaled": _scaled(robust, standard)}


REPORT_SCHEMA = "table_name string, split string, rows bigint, dropped string, imputed string, scaled string"


def feature_tables(spark: SparkSession, root: str, names: Sequence[str] = SPLIT_TABLES) -> dict[str, DataFrame]:
    """The named feature tables, to be computed from the landed tables. Only the sizes of their series are counted here."""
    tables = {
        "stock_prices": lambda: feat.stock_features(stock_bars(spark, root)),
        "market_indicators": lambda: feat.indicator_features(indicator_bars(spark, root)),
        "news_articles": lambda: _news_feature_table(spark, root),
        "hf_news": lambda: feat.news_features(with_row_id(ticker_jobs.curated(spark, root)), with_sources=False),
    }
    return {name: tables[name]() for name in names}


def preprocess(spark: SparkSession, tables: dict[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """Split, impute, scale and store each given feature table; one report row per stored side."""
    records: list[tuple] = []
    extra: dict[str, dict] = {}
    for name, table in tables.items():
        if name in ("stock_prices", "market_indicators"):
            counts, info = _preprocess_series(spark, name, table, cutoff)
        else:
            cols = NEWS_FEATURES if name == "news_articles" else TICKER_NEWS_FEATURES
            counts, info = _preprocess_news(spark, name, table, cols, cutoff)
        records += counts
        extra[name] = info
    return spark.createDataFrame(_report(records, extra), REPORT_SCHEMA)


def _run(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    cutoff, _ = _stock_cutoff(spark, root)
    return preprocess(spark, feature_tables(spark, root, names), cutoff)


def preprocess_stock_prices(spark: SparkSession, root: str) -> DataFrame:
    """Split, impute and scale the stock feature table; store ``train_``/``test_stock_prices``."""
    return _run(spark, root, ["stock_prices"])


def preprocess_market_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Split, impute per indicator and scale the indicator features; store both sides."""
    return _run(spark, root, ["market_indicators"])


def preprocess_news_tables(spark: SparkSession, root: str) -> DataFrame:
    """Split, interpolate by date and standardise both news feature tables; store both sides."""
    return _run(spark, root, ["news_articles", "hf_news"])


def preprocess_splits(spark: SparkSession, root: str) -> DataFrame:
    """All four feature tables split at one cutoff, imputed, scaled and stored; one row per stored table."""
    return _run(spark, root, SPLIT_TABLES)


def write_splits(spark: SparkSession, root: str) -> DataFrame:
    """Replace the eight train and test tables; rows stored in each, read back after writing."""
    return preprocess_splits(spark, root).select("table_name", "split", "rows")


def split_scaler_state(spark: SparkSession, root: str) -> DataFrame:
    """The scaling state stored beside the four pairs of split tables, one row per table and scaled column."""
    stored = preprocess_splits(spark, root).where("split = 'train'").select("table_name", F.col("rows").alias("train_rows"))
    states = [spark.read.schema(STATE_SCHEMA).json(table_location(spark, f"scaler_state_{name}"))
              .withColumn("table_name", F.lit(name)) for name in SPLIT_TABLES]
    return reduce(DataFrame.unionByName, states).join(stored, "table_name").select(
        "table_name", "column_name", "method", "train_rows", "q1", "median", "q3", "mean", "sd")

INDICATOR_PROFILE_COLUMNS = ("open", "high", "low", "close", "volume", *feat.INDICATOR_FEATURES)


def indicator_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per indicator bar and feature column over the indicator rows up to the stock cutoff."""
    cutoff, _ = _stock_cutoff(spark, root)
    table = _split(feat.indicator_features(indicator_bars(spark, root)), cutoff)
    return prof.null_profile(_train(table), INDICATOR_PROFILE_COLUMNS)
