"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from marketprep.session import work_path
from marketprep.sources.tables import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, which cuts its lineage.

    Later steps survive the loss of an executor without computing it again. Each call has a folder of its own.
    """
    return write_table(df, work_path(df.sparkSession, "steps", f"{name}-{uuid4().hex}"))
