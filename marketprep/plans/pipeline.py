"""The whole rebuild as one application: landed inputs to base, feature and split tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.operators import split as sp
from marketprep.plans import modelling, storage
from marketprep.plans.common import table_location
from marketprep.sources.tables import write_table


def build_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every table from the landed tables in ``root``.

    The company table and the four feature tables (the base rows with their
    features) are stored first; the cutoff comes from the stored stock
    table, and the eight train and test tables are made from the stored
    feature tables, so no feature is computed twice. Returns one row per
    stored table with its row count.
    """
    counts = [("companies", "all", storage.load_companies(spark, root).count())]
    stored = {}
    for name, table in modelling.feature_tables(spark, root).items():
        stored[name] = write_table(table, table_location(spark, name))
        counts.append((name, "all", stored[name].count()))
    cutoff, _ = sp.cutoff_date(stored["stock_prices"].where(F.col("date").isNotNull()))
    splits = modelling.preprocess(spark, stored, cutoff)
    counts += [(r["table_name"], r["split"], r["rows"]) for r in splits.collect()]
    return spark.createDataFrame(counts, "table_name string, split string, rows bigint")
