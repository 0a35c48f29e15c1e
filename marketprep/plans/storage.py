"""Jobs that store, export and reload tables: CSV exports, company loads and table rebuilds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.operators import calendar as cal
from marketprep.operators.encode import OneHot
from marketprep.operators.features import stock_features
from marketprep.operators.merge import insert_missing, require_unique_key
from marketprep.plans.common import export_location, indicator_bars, landed, stock_bars, table_location
from marketprep.sources.csv_io import export_csv, read_csv
from marketprep.sources.tables import with_row_id, write_table

PRICE_CSV = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()), T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()), T.StructField("Volume", T.LongType()),
])


def _bar_csv_schema(label: str) -> T.StructType:
    return T.StructType([*PRICE_CSV.fields, T.StructField(label, T.StringType()), T.StructField("Ticker", T.StringType())])


def _export_bars(spark: SparkSession, bars: DataFrame, label: str, name: str) -> DataFrame:
    out = bars.where(F.col("date").isNotNull()).select(
        F.col("date").alias("Date"), F.col("open").alias("Open"), F.col("high").alias("High"),
        F.col("low").alias("Low"), F.col("close").alias("Close"), F.col("volume").alias("Volume"),
        F.col(label.lower()).alias(label), F.col("ticker").alias("Ticker"))
    path = export_location(spark, name)
    export_csv(out, path, [F.col("Date").asc(), F.col(label).asc()])
    return read_csv(spark, path, _bar_csv_schema(label))


def export_price_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the stock price table as one sorted CSV and return the file read back."""
    return _export_bars(spark, stock_bars(spark, root), "Company", "stock_prices_csv")


def export_indicator_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the market indicator table as one sorted CSV and return the file read back."""
    return _export_bars(spark, indicator_bars(spark, root), "Indicator", "market_indicators_csv")


# Declared schemas of the exported files, in file column order, with table names.
CSV_TABLES = {
    "stock_prices": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
        T.StructField("company", T.StringType()), T.StructField("ticker", T.StringType())]),
    "market_indicators": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
        T.StructField("indicator", T.StringType()), T.StructField("ticker", T.StringType())]),
    "news_articles": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("headline", T.StringType()),
        T.StructField("summary", T.StringType()), T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()), T.StructField("source_categories", T.StringType()),
        T.StructField("tags", T.StringType())]),
    "hf_news": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("headline", T.StringType()),
        T.StructField("source", T.StringType()), T.StructField("ticker", T.StringType()),
        T.StructField("url", T.StringType())]),
}
BAR_TABLES = ("stock_prices", "market_indicators")
# Written in place of a missing value besides the empty field.
NULL_TOKEN = "NA"


def load_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one exported CSV with its declared schema; empty fields and ``NA`` are NULL."""
    schema = CSV_TABLES[name]
    df = read_csv(spark, path, schema, null_token=NULL_TOKEN)
    blanks = {f.name: F.when(F.col(f.name) != F.lit(""), F.col(f.name)) for f in schema.fields
              if isinstance(f.dataType, T.StringType)}
    return df.withColumns(blanks)


def load_exported_csvs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load CSV exports into their tables with a new id per row; rows stored per table.

    ``paths`` maps a table name of ``CSV_TABLES`` to its file or folder. A
    missing file loads no rows; a bar file with a row lacking a date fails.
    """
    counts = []
    for name in CSV_TABLES:
        df = load_csv_table(spark, name, paths[name]) if name in paths else spark.createDataFrame([], CSV_TABLES[name])
        if name in BAR_TABLES and df.where(F.col("date").isNull()).limit(1).count():
            raise ValueError(f"{name}: a row has no date")
        stored = write_table(with_row_id(df), table_location(spark, name))
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    """Store the company list with a surrogate id; a NULL or repeated ticker fails the load."""
    companies = landed(spark, root, "companies").select("ticker", "name", "sector")
    require_unique_key(companies, "ticker", "companies")
    return write_table(with_row_id(companies), table_location(spark, "companies"))


def insert_companies(spark: SparkSession, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming companies whose ticker is absent; existing rows stay as they are."""
    return insert_missing(existing.select("ticker", "name", "sector"),
                          incoming.select("ticker", "name", "sector"), "ticker")


# Flag columns of an older calendar encoding, replaced by the learned one-hot columns.
LEGACY_FLAGS = (
    "is_holiday", "is_monday", "is_tuesday", "is_wednesday", "is_thursday", "is_friday",
    "is_january", "is_february", "is_march", "is_april", "is_may", "is_june",
    "is_july", "is_august", "is_september", "is_october", "is_november", "is_december",
    "is_q1", "is_q2", "is_q3", "is_q4",
)
ONEHOT_SOURCES = ("day_name", "month_name", "quarter")


def rebuild_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Stock feature table with legacy flags dropped and the holiday and learned one-hot columns rebuilt.

    The one-hot levels are learned from the table itself (one small
    aggregate); the stored table is replaced and its rows returned.
    """
    table = stock_features(stock_bars(spark, root))
    learned = OneHot(ONEHOT_SOURCES).fit(table)
    stale = [c for c in (*LEGACY_FLAGS, *learned.output_columns()) if c in table.columns]
    rebuilt = learned.transform(table.drop(*stale).withColumn("is_holiday", cal.holiday_flag("date")))
    return write_table(rebuilt, table_location(spark, "stock_prices"))
