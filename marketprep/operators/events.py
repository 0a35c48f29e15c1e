"""What happens to a series around dated events: returns near headlines, the tone of words, and missing trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.functions.text import TERMS
from marketprep.operators import series as s
from marketprep.operators.align import news_windows, sum_in_windows
from marketprep.operators.skew import HOT_SERIES_ROWS, per_series


def trading_gaps(bars: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Runs of trading days between two bars of a ticker on which it has none, and the return that spans them.

    Trading days are numbered once over all tickers, one row per calendar day. A gap then shows as a jump of that
    number from one bar to the next, so missing days are never spelled out per ticker.
    """
    calendar = Window.orderBy("date")
    days = bars.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("day"), F.lag("date").over(calendar).alias("day_before"), F.lead("date").over(calendar).alias("day_after"))

    def jumps(df: DataFrame, keys: list[str]) -> DataFrame:
        w = s.series_window(keys)
        return df.withColumns({"first_missing": s.prev("day_after", w), "days": (F.col("day") - s.prev("day", w) - 1).cast("bigint"),
                               "spanning_return": s.pct_change("close", w)})

    found = per_series(bars.join(days, "date"), "ticker", s.BAR_ORDER, jumps, hot_rows=hot_rows).where("days > 0")
    return found.select("ticker", "first_missing", F.col("day_before").alias("last_missing"), "days", "spanning_return")


def first_of_date(keys: list[str]):
    """Whether a bar is the first one of its date in its series."""
    return ~F.col("date").eqNullSafe(s.prev("date", s.series_window(keys)))


def event_study(bars: DataFrame, headlines: DataFrame, reach: int = 10, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Mean return, and mean return beyond that of all bars of the date, ``reach`` bars before to after the headlines.

    ``headlines`` counts them by ticker and date. Each weighs on the first bar whose news window holds it. Counts are
    summed per bar first, so a bar with many headlines costs as much as one with a single headline.
    """
    market = per_series(bars, "ticker", s.BAR_ORDER, lambda d, k: d.withColumn("y", s.pct_change("close", s.series_window(k))), hot_rows=hot_rows)
    market = market.groupBy("date").agg(F.avg("y").alias("market"))
    weights = sum_in_windows(news_windows(bars), headlines, ["headlines"], ["ticker"]).drop("since")

    def around(df: DataFrame, keys: list[str]) -> DataFrame:
        w = s.series_window(keys)
        df = df.withColumn("y", s.pct_change("close", w)).withColumn("beyond", F.col("y") - F.col("market"))
        near = [F.struct(F.lit(k).alias("bar_offset"), F.lead("y", k).over(w).alias("y"), F.lead("beyond", k).over(w).alias("beyond")) for k in range(-reach, reach + 1)]
        return df.withColumns({"near": F.array(*near), "event": first_of_date(keys) & (F.col("headlines") > 0)})

    rows = per_series(bars.join(weights, ["ticker", "date"]).join(market, "date"), "ticker", s.BAR_ORDER, around, hot_rows=hot_rows, ahead=reach)
    cells = rows.where("event").select("ticker", "headlines", F.explode("near").alias("c")).select("ticker", "headlines", "c.*")
    n = F.coalesce(F.sum(F.when(F.col("y").isNotNull(), F.col("headlines"))), F.lit(0))
    return cells.groupBy("ticker", "bar_offset").agg(
        n.cast("bigint").alias("n"), *[F.when(n > 0, F.sum(F.col("headlines") * F.col(c)) / n).alias(name) for c, name in (("y", "mean_return"), ("beyond", "mean_abnormal"))])


def reactions(bars: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """For every ticker and day of news: the date of the first bar that knows it, and that bar's return."""
    def returns(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.withColumns({"reaction": s.pct_change("close", s.series_window(keys)), "event": first_of_date(keys)})

    first = per_series(bars, "ticker", s.BAR_ORDER, returns, hot_rows=hot_rows).where("event").select("ticker", "date", "reaction")
    days = news_windows(bars).withColumn("day", F.explode(F.sequence("since", "date")))
    return days.join(first, ["ticker", "date"]).select("ticker", F.col("day").alias("date"), F.col("date").alias("event_date"), "reaction")


def headline_sentiment(headlines: DataFrame, bars: DataFrame) -> DataFrame:
    """``headlines`` with the mean tone of their words, as known on their date, and the number of words that have one.

    The tone of a word is the mean return on the bars that followed earlier headlines with it. Sums are kept per word and
    day, so the running mean of a word reads at most one row per day. Equal headlines of a day are scored once.
    """
    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("headline"), F.lit(TERMS), F.lit(0)))).alias("term")
    counted = headlines.groupBy("ticker", "date", "headline").agg(F.count("*").alias("times"))
    moved = counted.join(reactions(bars).where("reaction is not null"), ["ticker", "date"])
    learnt = moved.select(terms, F.col("event_date").alias("date"), "times", "reaction").groupBy("term", "date").agg(
        F.sum("times").alias("n"), F.sum(F.col("times") * F.col("reaction")).alias("total"))
    asked = headlines.select("date", "headline").distinct().select("date", "headline", terms)
    days = learnt.unionByName(asked.select("term", "date").distinct(), allowMissingColumns=True).groupBy("term", "date").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy("term").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    tones = days.select("term", "date", (F.sum("total").over(before) / F.sum("n").over(before)).alias("tone")).where("tone is not null")
    scores = asked.join(tones, ["term", "date"]).groupBy("date", "headline").agg(F.count("*").alias("known_terms"), F.avg("tone").alias("sentiment"))
    return headlines.join(scores, ["date", "headline"], "left").fillna(0, ["known_terms"])
