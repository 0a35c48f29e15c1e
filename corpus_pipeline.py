"""Prepare a document collection for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is stored and read again as the documents of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketprep.llm import jobs
from marketprep.llm.store import stored

STAGES = [
    ("language", jobs.keep_known_languages),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("benchmarks", jobs.keep_uncontaminated),
    ("personal data", jobs.replace_personal_data),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
