"""Shared inputs of the jobs: landed tables of a folder, and the bar tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketprep.session import work_path
from marketprep.sources import quotes
from marketprep.sources.tables import read_landed


def landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


def stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stock price table's rows, computed from the landed quotes."""
    return quotes.stock_bars(landed(spark, root, "raw_quotes"), landed(spark, root, "symbols"))


def indicator_bars(spark: SparkSession, root: str) -> DataFrame:
    """The market indicator table's rows, computed from the landed quotes."""
    return quotes.indicator_bars(landed(spark, root, "raw_quotes"), landed(spark, root, "symbols"))


def table_location(spark: SparkSession, name: str) -> str:
    """Where a stored table lives below the shared folder."""
    return work_path(spark, "warehouse", name)


def export_location(spark: SparkSession, name: str) -> str:
    return work_path(spark, "exports", name)
