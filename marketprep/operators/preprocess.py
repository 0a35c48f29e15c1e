"""Null handling and scaling of a split feature table, fitted on its training side only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.functions.numeric import finite
from marketprep.operators import profile as prof
from marketprep.operators.impute import (LOCAL_PATTERNS, MIN_KNOWN_TARGETS, MIN_PREDICTORS, PatternMoments,
                                         RegressionImputer, apply_fills, column_means, interpolate)
from marketprep.operators.scale import RobustScaler, StandardScaler
from marketprep.sources.tables import StoredSteps

# Columns scaled by median and interquartile range.
ROBUST_COLUMNS = (
    "open", "high", "low", "close", "volume", "volatility_7d", "volatility_14d", "volatility_30d",
    "close_ma_7", "close_ma_14", "close_ma_30", "volume_ma_7", "volume_ratio", "volume_change",
    "high_low_ratio", "close_open_ratio", "indicator_vol_7d", "indicator_ma_7", "indicator_ma_30",
)
# Columns standardised by mean and population deviation.
STANDARD_COLUMNS = (
    "daily_return", "log_return", "price_range", "gap", "close_ma_ratio_7", "close_ma_ratio_14", "close_ma_ratio_30",
    "ewm_return_12", "ewm_return_26", "return_lag_1d", "return_lag_2d", "return_lag_3d", "return_lag_5d",
    "return_lag_10d", "indicator_return", "indicator_log_return", "indicator_lag_1d", "indicator_lag_5d",
    "indicator_lag_10d", "indicator_ma_ratio", "indicator_ewm_12", "headline_len", "daily_article_count",
    "daily_source_count",
)

NOT_PREDICTORS = ("id", "date")


@dataclass
class NullReport:
    dropped: list[str] = field(default_factory=list)
    regressed: list[str] = field(default_factory=list)
    interpolated: list[str] = field(default_factory=list)


def finite_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN and infinities of ``cols`` as NULL."""
    dbl = [c for c in cols if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: finite(F.col(c)) for c in dbl}) if dbl else df


def handle_nulls(train: DataFrame, test: DataFrame, key: str | None, order: Sequence[Column],
                 exclude: Sequence[str] = ("id",), local_patterns: int = LOCAL_PATTERNS,
                 steps: StoredSteps | None = None) -> tuple[DataFrame, DataFrame, NullReport]:
    """Impute every numeric column with training nulls, in schema order.

    NaN and infinities become NULL. Columns more than half NULL in train are
    dropped from both sides. Each remaining column with training NULLs is
    filled by a regression on the eligible predictors (more than 100 known
    training values) when there are at least 2 of them and 50 known targets,
    else by interpolation within the split (and the series ``key``). Earlier
    fills feed later models; a column NULL only in test stays NULL there.

    Given ``steps``, both sides are taken for scans of stored rows without NaN or infinities (see ``finite_numbers``),
    and intermediate tables are kept there; otherwise all are stored in the shared folder. A run of regressions is fitted from one set of moments (see
    ``PatternMoments``) and applied at once; only an interpolation makes the training side be read again.
    """
    store = (steps or StoredSteps(train.sparkSession)).store
    cols = prof.numeric_columns(train, exclude=exclude)
    if steps is None:
        train, test = finite_numbers(train, cols), finite_numbers(test, cols)
    rows, nulls, means = column_means(train, cols)
    report = NullReport([c for c in cols if rows and nulls[c] / rows > prof.MAX_NULL_FRACTION])
    kept = [c for c in cols if c not in report.dropped]
    known = {c: rows - nulls[c] for c in kept}
    targets = [c for c in kept if nulls[c]]
    train, test = train.drop(*report.dropped), test.drop(*report.dropped)
    if not targets:
        return train, test, report
    if steps is None:
        train, test = store(train), store(test)
    design = [c for c in kept if c not in NOT_PREDICTORS]
    pending: list[RegressionImputer] = []
    moments: PatternMoments | None = None

    def apply_pending() -> tuple[DataFrame, DataFrame]:
        return (store(apply_fills(train, pending)), store(apply_fills(test, pending))) if pending else (train, test)

    for c in targets:
        predictors = [p for p in design if p != c and known[p] > prof.MIN_PREDICTOR_VALUES]
        if len(predictors) >= MIN_PREDICTORS and known[c] >= MIN_KNOWN_TARGETS:
            if moments is None:
                moments = PatternMoments.compute(train, design, [d for d in design if known[d] < rows], means, store, local_patterns)
            pending.append(moments.fit(c, predictors))
            report.regressed.append(c)
            known[c] = rows
        else:
            train, test = apply_pending()
            pending, moments = [], None
            train, test = store(_interpolate(train, [c], key, order)), store(_interpolate(test, [c], key, order))
            known[c] = train.where(F.col(c).isNotNull()).count()
            report.interpolated.append(c)
    train, test = apply_pending()
    return _as_double(train, targets), _as_double(test, targets), report


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    casts = {c: F.col(c).cast("double") for c in cols
             if c in df.columns and not isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))}
    return df.withColumns(casts) if casts else df


def _interpolate(df: DataFrame, cols: Sequence[str], key: str | None, order: Sequence[Column]) -> DataFrame:
    return interpolate(df, cols, [key] if key else [], order)


def scale_splits(train: DataFrame, test: DataFrame, robust_cols: Sequence[str] = ROBUST_COLUMNS,
                 standard_cols: Sequence[str] = STANDARD_COLUMNS
                 ) -> tuple[DataFrame, DataFrame, RobustScaler | None, StandardScaler | None]:
    """Fit both scalers on ``train`` (after imputation) and apply them to both sides.

    A column without training values has a state of nulls and is left as it is on both sides.
    """
    rc = [c for c in robust_cols if c in train.columns]
    sc = [c for c in standard_cols if c in train.columns]
    robust = RobustScaler(rc).fit(train) if rc else None
    standard = StandardScaler(sc).fit(train) if sc else None
    for s in (robust, standard):
        if s:
            train, test = s.transform(train), s.transform(test)
    return train, test, robust, standard
