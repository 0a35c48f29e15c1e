"""Reading landed tables and writing stored ones (Parquet)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.schemas import LANDED
from marketprep.session import work_path

# Dimension tables above this many rows are joined by shuffle, not broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Tables with a key that are updated in parts are stored in this many buckets of it. A stored table keeps its number.
BUCKETS = 64
BUCKET = "stored_bucket"
WHOLE = "whole"  # ends the names of versions that hold a whole table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landed input with its declared schema (no inference pass)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _folder(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, fs = _folder(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _next_version(spark: SparkSession, path: str, kind: str) -> str:
    last = max((int(n.split("=")[1].split("-")[0]) for n in _names(spark, path) if n.startswith("version=")), default=0)
    return f"{path}/version={last + 1:010d}-{uuid4().hex[:8]}-{kind}"


def _current_versions(spark: SparkSession, path: str) -> list[str]:
    """The newest complete version that holds the whole table, then the later ones that replace some of its buckets."""
    found = []
    for name in reversed(_names(spark, path)):
        marker, fs = _folder(spark, f"{path}/{name}/_SUCCESS")
        if name.startswith("version=") and fs.exists(marker):
            found.append(name)
            if name.endswith(WHOLE):
                return found[::-1]
    raise FileNotFoundError(f"no stored table at {path}")


def _buckets(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of each bucket; none if the table is stored without buckets."""
    return {bucket: f"{path}/{version}/{bucket}" for version in _current_versions(spark, path)
            for bucket in _names(spark, f"{path}/{version}") if bucket.startswith(f"{BUCKET}=")}


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; those of a bucketed table keep their bucket number, so that a filter on it prunes folders."""
    folders = _buckets(spark, path)
    if not folders:
        return spark.read.parquet(f"{path}/{_current_versions(spark, path)[-1]}")
    return spark.read.option("basePath", path).option("mergeSchema", True).parquet(*folders.values()).drop("version")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table last stored at ``path``. The result stays readable when the table is replaced later."""
    return _scan(spark, path).drop(BUCKET)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return a scan of what was stored.

    Each write goes to a folder of its own, and readers take the newest complete one. So a failed write changes nothing,
    a table can be computed from its own earlier version, and results that still read an earlier version stay valid.
    """
    version = _next_version(df.sparkSession, path, WHOLE)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def in_buckets(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path`` in buckets, so that parts of it can be replaced."""
    try:
        return bool(_buckets(spark, path))
    except FileNotFoundError:
        return False


def replace_buckets(rows: DataFrame, path: str, key: Column, touched: list[int] | None = None) -> None:
    """Store ``rows`` as the whole content of the ``touched`` buckets of ``key``; other buckets keep their files.

    Without ``touched`` the rows become the whole table. A bucket left without rows is stored as an empty folder.
    """
    spark = rows.sparkSession
    version = _next_version(spark, path, WHOLE if touched is None else "part")
    for bucket in range(BUCKETS) if touched is None else touched:
        folder, fs = _folder(spark, f"{version}/{BUCKET}={bucket}")
        fs.mkdirs(folder)
    rows = rows.withColumn(BUCKET, bucket_of(key)).hint("rebalance", F.col(BUCKET))
    rows.write.mode("append").partitionBy(BUCKET).parquet(version)


class StoredSteps:
    """Intermediate tables of a job in the shared folder; each cuts the lineage and is read by column.

    As a context it deletes them at the end, when the results of the job are stored or collected. Otherwise they stay,
    since lazy results may still read them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        self.paths.append(work_path(self.spark, "steps", uuid4().hex))
        df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def __enter__(self) -> StoredSteps:
        return self

    def __exit__(self, *_) -> None:
        for path in self.paths:
            folder, fs = _folder(self.spark, path)
            fs.delete(folder, True)
        self.paths = []


def upsert_table(rows: DataFrame, path: str, key: str) -> None:
    """Store ``rows`` in the table at ``path`` in place of those with their keys, or as a new table.

    Other rows stay. Columns that only the table has are NULL in the stored rows. Only the buckets that hold one of the
    keys are written; a table stored without buckets is written whole once and has them from then on.
    """
    spark = rows.sparkSession
    touched = [r[0] for r in rows.select(bucket_of(F.col(key))).distinct().collect()]
    try:
        held = _scan(spark, path)
    except FileNotFoundError:
        write_table(rows, path)
        return
    if not touched:
        return
    bucketed = BUCKET in held.columns
    if bucketed:
        held = held.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = rows.unionByName(held.join(rows.select(key), key, "left_anti"), allowMissingColumns=True)
    replace_buckets(merged, path, F.col(key), touched if bucketed else None)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows of a dimension table.

    Past ``max_rows`` the table is returned as is, and the planner (with
    adaptive execution) picks a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique bigint surrogate key, without a shuffle."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)
