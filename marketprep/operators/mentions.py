"""Names of listed companies in the text of articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.functions.text import NO_WORD_AFTER, NO_WORD_BEFORE, WORDS, collapse_ws
from marketprep.sources.tables import bounded_broadcast


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def company_mentions(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """How often the headline and the summary of each article name each company, where one of them does.

    An article meets only the companies whose longest word it holds; the whole name is then counted there, in any case and
    with no letter, digit or underscore at either end. Names of signs alone have no word and meet every article.
    """
    name = F.lower(collapse_ws(F.col("name")))
    longest = F.reduce(words(name), F.lit(""), lambda best, w: F.when(F.length(w) > F.length(best), w).otherwise(best))
    # A quoted pattern ends at \E, so that sequence is quoted on its own.
    quoted = F.concat(F.lit(NO_WORD_BEFORE + r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E" + NO_WORD_AFTER))
    names = companies.where(name != "").select("ticker", longest.alias("word"), quoted.alias("pattern"))
    fields = {c: F.lower(F.coalesce(c, F.lit(""))) for c in ("headline", "summary")}
    held = F.array_distinct(F.concat(F.array(F.lit("")), *[words(c) for c in fields.values()]))
    rows = articles.select("fingerprint", "date", *[c.alias(k) for k, c in fields.items()], F.explode(held).alias("word"))
    found = rows.join(bounded_broadcast(names), "word").select(
        "fingerprint", "ticker", "date", *[F.regexp_count(c, F.col("pattern")).cast("bigint").alias(f"{c}_mentions") for c in fields])
    return found.where("headline_mentions + summary_mentions > 0")
