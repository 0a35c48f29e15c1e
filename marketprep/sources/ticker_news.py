"""The historical ticker-tagged headline corpus, cut down to listed companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.functions.dates import iso_date_prefix
from marketprep.functions.text import strip_ws
from marketprep.sources.tables import bounded_broadcast

CORPUS_START = "2018-01-01"


def normalise_ticker(col):
    """Surrounding white space (Unicode spaces included) removed, then upper-cased."""
    return F.upper(strip_ws(col))


def curate_ticker_news(raw: DataFrame, companies: DataFrame, start: str = CORPUS_START) -> DataFrame:
    """Headlines tagged with a listed company, dated on or after ``start``.

    The tag is trimmed and upper-cased before it is matched against the
    company list (a semi join against the broadcast list, so the hot ticker
    does not concentrate on one task). The date is the ``yyyy-mm-dd`` written
    at the start of the text; other forms are dropped. No deduplication.
    """
    listed = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    rows = raw.select(
        iso_date_prefix(F.col("date")).alias("date"),
        F.col("headline"),
        F.col("publisher").alias("source"),
        normalise_ticker(F.col("stock")).alias("ticker"),
        F.col("url"),
    )
    rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    return rows.join(bounded_broadcast(listed), "ticker", "left_semi").select("date", "headline", "source", "ticker", "url")
