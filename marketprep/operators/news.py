"""Deduplication, relevance filtering and report aggregates over article rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketprep.functions.text import (CHART_KEYWORDS, INFRASTRUCTURE_KEYWORDS, TERMS, article_fingerprint, contains_any,
                                       headline_len, whole_word_pattern)

ARRIVAL = ("source_rank", "payload_seq", "entry_pos")
HISTOGRAM_BINS = 20
TIMELINE_PARTS = 32


def first_per_fingerprint(articles: DataFrame, arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep the first article in arrival order per headline-and-link fingerprint.

    A grouped ``min`` over a struct led by the arrival columns: partial
    aggregation keeps one candidate per fingerprint per task before the
    shuffle, so a heavily repeated article costs no more than a rare one, and
    the choice does not depend on partitioning.
    """
    rest = [c for c in articles.columns if c not in arrival and c != "fingerprint"]
    keyed = articles.withColumn("fingerprint", article_fingerprint(F.col("headline"), F.col("url")))
    firsts = keyed.groupBy("fingerprint").agg(
        F.min(F.struct(*[F.col(c) for c in arrival], *[F.col(c).alias(f"__v_{c}") for c in rest])).alias("__r"))
    return firsts.select(
        "fingerprint", *[F.col(f"__r.{c}").alias(c) for c in arrival],
        *[F.col(f"__r.__v_{c}").alias(c) for c in rest])


def mentions_keyword(keywords: Sequence[str] = INFRASTRUCTURE_KEYWORDS,
                     cols: Sequence[str] = ("headline", "summary", "tags")) -> Column:
    """Whether the lower-cased, space-joined text contains any keyword as a substring."""
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))
    return contains_any(text, keywords)


def filter_keywords(articles: DataFrame, keywords: Sequence[str] = INFRASTRUCTURE_KEYWORDS,
                    cols: Sequence[str] = ("headline", "summary", "tags")) -> DataFrame:
    """Rows whose lower-cased, space-joined text contains any keyword as a substring."""
    return articles.where(mentions_keyword(keywords, cols))


def daily_mentions(articles: DataFrame, keywords: Sequence[str] = CHART_KEYWORDS) -> DataFrame:
    """Per observed day, how many articles have each keyword as a whole word in headline or summary.

    Column ``k<i>`` belongs to the keyword at place i.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("headline", F.lit("")), F.coalesce("summary", F.lit(""))))
    return articles.where(F.col("date").isNotNull()).groupBy("date").agg(*[
        F.count_if(text.rlike(whole_word_pattern(k))).alias(f"k{i}") for i, k in enumerate(keywords)])


def headline_tfidf(articles: DataFrame, key: str = "fingerprint", text: str = "headline") -> DataFrame:
    """Term weights of each headline: term frequency times smoothed inverse document frequency, of unit length per row.

    Terms are runs of two or more letters, digits or underscores in lower case. A row without terms, or with a NULL
    headline, gives none. ``key`` is unique. A term's frequency is counted in its own row and its document frequency is
    combined map-side, so a term in every headline costs no more than others.
    """
    rows = articles.select(key, F.regexp_extract_all(F.lower(text), F.lit(TERMS), F.lit(0)).alias("terms"))
    total = rows.count()
    one = F.explode(F.transform(F.array_distinct("terms"), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("terms", lambda other: other == t)).cast("bigint").alias("tf"))))
    terms = rows.select(key, one.alias("t")).select(key, "t.*")
    found = terms.join(terms.groupBy("term").agg(F.count("*").alias("df")), "term")
    weight = F.col("tf") * (F.log((1 + F.lit(total)) / (1 + F.col("df"))) + 1)
    found = found.withColumn("weight", weight)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    return found.select(key, "term", "tf", "df", (F.col("weight") / length).alias("weight"))


def daily_counts(articles: DataFrame) -> DataFrame:
    """Rows per observed (non-null) day."""
    return articles.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("articles"))


def daily_source_counts(articles: DataFrame) -> DataFrame:
    """Exact distinct non-null sources and rows per observed day."""
    return (articles.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("articles")))


def ranked_counts(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Rows per non-null value of ``col``, ranked by count descending then value.

    The ranking window sees one row per distinct value, never the rows themselves.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(col).asc()))
    return counts.withColumn("rank", rank.cast("int"))


def keyword_frequency(articles: DataFrame, keywords: Sequence[str] = CHART_KEYWORDS) -> DataFrame:
    """Whole-word occurrences of each keyword in headline and summary, per article, summed.

    One aggregate computes every keyword's total; keywords never found are omitted.
    """
    text = F.lower(F.concat(F.coalesce(F.col("headline"), F.lit("")), F.lit(" "),
                            F.coalesce(F.col("summary"), F.lit(""))))
    sums = articles.agg(*[
        F.coalesce(F.sum(F.regexp_count(text, F.lit(whole_word_pattern(k)))), F.lit(0)).cast("bigint").alias(f"k{i}")
        for i, k in enumerate(keywords)])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("count")) for i, k in enumerate(keywords)
    ])).alias("kv"))
    return stacked.select("kv.keyword", "kv.count").where(F.col("count") > 0)


def source_timeline(articles: DataFrame) -> DataFrame:
    """Date-by-source counts in long form, 0 where a source published nothing that day.

    Counts are aggregated per (date, source) first. Every date then meets every
    source in one of ``TIMELINE_PARTS`` parts, so the dense table is built in parallel.
    """
    rows = articles.where(F.col("date").isNotNull() & F.col("source").isNotNull())
    counts = rows.groupBy("date", "source").agg(F.count(F.lit(1)).alias("articles"))
    sources = counts.select("source").distinct().withColumn("part", F.pmod(F.hash("source"), F.lit(TIMELINE_PARTS)))
    dates = counts.select("date").distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TIMELINE_PARTS - 1))))
    return dates.join(sources, "part").join(counts, ["date", "source"], "left").select(
        "date", "source", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))


def length_histogram(articles: DataFrame, by: str = "source", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per group, a ``bins``-bin histogram of headline lengths over the group's own range.

    The last bin is closed; a group whose lengths are all equal uses the range
    value +/- 0.5, putting every row in the middle bin. Every bin is listed.
    """
    rows = articles.where(F.col(by).isNotNull()).select(by, headline_len(F.col("headline")).alias("len"))
    rows = rows.where(F.col("len").isNotNull())
    bounds = rows.groupBy(by).agg(F.min("len").alias("lo"), F.max("len").alias("hi"))
    lo = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo").cast("double"))
    hi = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi").cast("double"))
    bounds = bounds.select(by, lo.alias("lo"), hi.alias("hi"))
    b = F.floor(F.lit(bins) * (F.col("len") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    binned = (rows.join(bounds, by).withColumn("bin", F.least(b, F.lit(bins - 1)).cast("int"))
              .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("articles")))
    grid = bounds.select(by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    out = grid.join(binned, [by, "bin"], "left").select(
        by, "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width)
        .alias("bin_end"),
        F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"))
    return out
