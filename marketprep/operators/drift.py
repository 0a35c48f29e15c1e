"""Distance between the distributions of a column in two parts of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.session import shuffles_into
from marketprep.sources.tables import StoredSteps

VALUES_PER_TASK = 1_000_000


def distribution_distance(df: DataFrame, columns: Sequence[str], side: str, sides: tuple[str, str],
                          values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """Per column: known values on both ``sides``, and the greatest difference of their cumulative shares.

    Values are counted per column and side, then sorted in ranges over all columns at once. Each range adds up its own
    counts, and the totals of the ranges before it, one row each, complete them. So no column is left to one task.
    There are enough ranges to hold about ``values_per_task`` values each, and every range has a task of its own.
    """
    spark, names = df.sparkSession, ("train_n", "test_n")
    ranges = max(spark.sparkContext.defaultParallelism, -(-df.count() * len(columns) // values_per_task))
    cells = df.select(side, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("c"))
    counts = cells.select(side, "c.*").where("v is not null").groupBy("column_name", "v").agg(
        *[F.count_if(F.col(side) == value).alias(n) for n, value in zip(names, sides)])
    with StoredSteps(spark) as steps, shuffles_into(spark, ranges):
        ranged = steps.store(counts.repartitionByRange(ranges, "column_name", "v").withColumn("part", F.spark_partition_id()))
        parts = ranged.groupBy("column_name", "part").agg(*[F.sum(n).alias(f"{n}_part") for n in names])
        earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy("column_name")
        parts = parts.select("column_name", "part", *[F.coalesce(F.sum(f"{n}_part").over(earlier), F.lit(0)).alias(f"{n}_before") for n in names],
                             *[F.sum(f"{n}_part").over(whole).alias(f"{n}_all") for n in names])
        so_far = Window.partitionBy("column_name", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        share = [(F.sum(n).over(so_far) + F.col(f"{n}_before")) / F.nullif(f"{n}_all", F.lit(0)) for n in names]
        gaps = ranged.join(F.broadcast(parts), ["column_name", "part"]).repartitionById(ranges, F.col("part")).withColumn("gap", F.abs(share[0] - share[1]))
        found = gaps.groupBy("column_name").agg(*[F.max(f"{n}_all").alias(n) for n in names], F.max("gap").alias("distance")).collect()
    known = {r["column_name"]: tuple(r) for r in found}  # one row per column
    return spark.createDataFrame([known.get(c, (c, 0, 0, None)) for c in columns], "column_name string, train_n bigint, test_n bigint, distance double")
