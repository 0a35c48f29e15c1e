"""Global row positions without a single-partition window.

Rows are range-partitioned on the sort key plus a unique tie-breaker, so
even a value shared by a third of all rows spreads over many partitions.
Each partition is sorted locally and its rows numbered in place; per-partition
counts (one small row per partition) give every partition its global offset.
The numbered rows are checkpointed to the shared checkpoint folder, so the
positions stay fixed if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.operators.skew import ROWS_PER_TASK
from marketprep.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


@dataclass
class Positioned:
    rows: DataFrame          # with __pid and __idx (0-based position inside the partition)
    offsets: dict[int, int]  # first global 0-based position of each non-empty partition
    total: int


def position_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                  rows_per_task: int = ROWS_PER_TASK) -> Positioned:
    """Number ``df``'s rows 0..n-1 in ``order`` (ties broken arbitrarily but consistently).

    Unless ``partitions`` is given, there are enough of them to hold about ``rows_per_task`` rows each.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_task))
    tagged = df.withColumn("__tie", F.monotonically_increasing_id())
    keys = [*order, F.col("__tie").asc()]
    ranged = tagged.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("__mid", mid).select(
        "*", F.shiftright(F.col("__mid"), 33).cast("int").alias("__pid"),
        F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)).alias("__idx")).drop("__mid", "__tie")
    numbered = numbered.checkpoint(eager=True)
    counts = {r["__pid"]: r["n"] for r in numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    return Positioned(numbered, offsets, running)


def global_position(p: Positioned) -> Column:
    """``__pos``: the row's 0-based global position, from a broadcast map of partition offsets."""
    offs = F.create_map(*[x for pid, off in p.offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if p.offsets else F.create_map().cast("map<int,bigint>")
    return (F.element_at(offs, F.col("__pid")) + F.col("__idx")).cast("bigint")
