"""Session helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Bytes of a method beyond which the JVM interprets it instead of compiling it.
JIT_METHOD_BYTES = 8000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, exports and stream checkpoints below it, so that
    every executor and a restarted application see the same files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/marketprep``."""
    return "/".join([shared_dir(spark), "marketprep", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_path(spark, "rdd-checkpoints"))


@contextmanager
def _setting(spark: SparkSession, name: str, value: int, choose: Callable[[int, int], int]) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, str(choose(int(before), value)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def wide_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Spark does not fuse the steps of a stage into a method too long for the JVM to compile.

    Tables with many computed columns give such methods, and interpreting them takes several times as long.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", JIT_METHOD_BYTES, min)


def shuffles_into(spark: SparkSession, parts: int) -> AbstractContextManager[None]:
    """Within it, grouped and joined rows are dealt to at least so many tasks, so that each stays small in a large table."""
    return _setting(spark, "spark.sql.shuffle.partitions", parts, max)
