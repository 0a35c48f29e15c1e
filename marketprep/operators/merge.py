"""Keyed writes into stored tables: insert-if-absent and column-wise merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_unique_key(df: DataFrame, key: str, what: str = "table") -> None:
    """Fail when ``key`` is NULL or repeated in ``df`` (one aggregate, map-side combined)."""
    if df.where(F.col(key).isNull()).limit(1).count():
        raise ValueError(f"{what}: NULL {key}")
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"{what}: repeated {key} {[r[key] for r in repeated]}")


def insert_missing(existing: DataFrame, incoming: DataFrame, key: str, origin: str | None = "origin") -> DataFrame:
    """Existing rows unchanged, plus one incoming row per key the existing rows lack.

    Copies of an incoming key collapse to one (map-side, before the shuffle),
    so a key repeated across a large part of the batch never piles up in one
    task of the anti-join. Running it again on its own result adds nothing.
    """
    cols = existing.columns
    fresh = incoming.select(*cols).dropDuplicates([key]).join(existing.select(key), key, "left_anti")
    if origin is None:
        return existing.unionByName(fresh.select(*cols))
    return (existing.withColumn(origin, F.lit("existing"))
            .unionByName(fresh.select(*cols).withColumn(origin, F.lit("inserted"))))


def merge_columns(base: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Merge ``cols`` of ``updates`` into ``base`` by ``keys``.

    The result has exactly the base rows. Columns missing from ``base`` are
    added; where an update row exists a column takes its value unless it is
    NULL, in which case the base value stays. Update keys absent from ``base``
    are ignored, and merging the same updates again changes nothing.
    ``updates`` must hold at most one row per key.
    """
    keys = list(keys)
    u = updates.select(*keys, *[F.col(c).alias(f"__u_{c}") for c in cols])
    joined = base.join(u, keys, "left")
    merged = {c: (F.coalesce(F.col(f"__u_{c}"), F.col(c)) if c in base.columns else F.col(f"__u_{c}"))
              for c in cols}
    out_cols = [*base.columns, *[c for c in cols if c not in base.columns]]
    return joined.withColumns(merged).select(*out_cols)
