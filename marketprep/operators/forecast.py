"""Next-day return forecasts from a linear model that never sees what comes later.

The model is fitted to rows whose next bar is dated on or before a cutoff. Inputs are brought to a common scale by
training quartiles and cut off at a few of these units, so that single wrong quotes do not bend it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.operators import features as feat
from marketprep.operators import series as s
from marketprep.operators.align import last_known
from marketprep.operators.scale import RobustScaler
from marketprep.operators.skew import HOT_SERIES_ROWS, per_series

OWN_INPUTS = ("daily_return", "return_lag_1d", "return_lag_2d", "return_lag_5d", "volatility_7d", "volatility_30d",
              "close_ma_ratio_7", "close_ma_ratio_30", "volume_ratio", "price_range", "gap")
MARKET_INPUTS = ("market_return", "market_spread", "market_rising")
LIMIT = 4.0  # inputs and targets are cut off at so many interquartile ranges from the median
PENALTY = 0.1
DIGITS = 12  # of a forecast; the order in which tasks add up may change later ones


def market_state(indicators: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Per day: the mean return of the indicators with a bar, its deviation, and the share that rose."""
    moves = per_series(indicators, "ticker", s.BAR_ORDER, lambda d, k: d.withColumn("move", s.pct_change("close", s.series_window(k))),
                       hot_rows=hot_rows)
    bounded = F.greatest(F.least("move", F.lit(0.25)), F.lit(-0.25))
    return moves.where("move is not null").groupBy("date").agg(
        F.avg(bounded).alias("market_return"), F.stddev_pop(bounded).alias("market_spread"),
        F.avg((F.col("move") > 0).cast("double")).alias("market_rising"))


def forecast_inputs(bars: DataFrame, indicators: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Every bar with the inputs known on its day, and the date and return of the next bar of its series."""
    def inputs(df: DataFrame, keys: list[str]) -> DataFrame:
        df = feat.return_lags(feat.bar_ratios(feat.bar_returns(df, keys)), keys)
        df = feat.close_moving_averages(feat.return_volatility(feat.volume_features(df, keys), keys), keys)
        w = s.series_window(keys)
        return df.withColumns({"next_date": F.lead("date").over(w), "next_return": F.lead("daily_return").over(w)})

    own = per_series(bars, "ticker", s.BAR_ORDER, inputs, hot_rows=hot_rows, ahead=1)
    days = bars.select("date").distinct()
    one = days.groupBy().agg(F.lit(0).alias("__all"))
    state = last_known(days, one, market_state(indicators, hot_rows)).select("date", *MARKET_INPUTS)
    return own.join(state, "date", "left").select("ticker", "date", "next_date", "next_return", *OWN_INPUTS, *MARKET_INPUTS)


def bounded(scaler: RobustScaler, rows: DataFrame) -> DataFrame:
    """Columns in interquartile ranges from the median, cut off at LIMIT; missing values count as the median."""
    limit = F.lit(LIMIT)
    return scaler.transform(rows).withColumns({
        c: F.coalesce(F.greatest(F.least(F.col(c).cast("double"), limit), -limit), F.lit(0.0)) for c in scaler.cols})


@dataclass
class ReturnForecaster:
    """A penalised linear model of the next return."""

    inputs: Sequence[str] = OWN_INPUTS + MARKET_INPUTS

    def fit(self, rows: DataFrame, cutoff: dt.date) -> ReturnForecaster:
        """Learn from rows whose next bar is dated on or before ``cutoff``. Without any, all forecasts are 0."""
        known = rows.where((F.col("next_date") <= F.lit(cutoff)) & F.col("next_return").isNotNull())
        scaler = RobustScaler([*self.inputs, "next_return"]).fit(known)
        self.scaler = RobustScaler(self.inputs, stats=scaler.stats)
        self.weights, self.shift, self.centre, self.unit = [0.0] * len(self.inputs), 0.0, 0.0, 1.0
        target = scaler.stats["next_return"]
        if target["n"]:
            self.centre, self.unit = target["median"], (target["q3"] - target["q1"]) or 1.0
            table = VectorAssembler(inputCols=[*self.inputs], outputCol="inputs").transform(bounded(scaler, known))
            model = LinearRegression(featuresCol="inputs", labelCol="next_return", regParam=PENALTY, solver="normal").fit(table.select("inputs", "next_return"))
            self.weights, self.shift = model.coefficients.toArray().tolist(), float(model.intercept)
        return self

    def forecast(self) -> Column:
        """The forecast as an expression over scaled inputs."""
        out = F.lit(self.shift)
        for c, weight in zip(self.inputs, self.weights):
            out = out + F.lit(weight) * F.col(c)
        return F.round(F.lit(self.centre) + F.lit(self.unit) * out, DIGITS)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``predicted``, a finite forecast of the next return."""
        return bounded(self.scaler, rows).withColumn("predicted", self.forecast())
