"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot. Small summaries of the groups give, for each group of
queries, a score that its k-th best partner reaches in any case. A vector is sent to a group only if it can
reach that score for some query there. Each group is then solved by itself, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.llm.store import stored

PIVOTS = 16
QUERY_ROWS = 4_000  # queries and data rows that are solved together
DATA_ROWS = 40_000
EXACT = 2.0**53
SLACK = 1e-6  # relative room for rounding in the bounds


def stack(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; by floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < EXACT else a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        there = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        there = np.arange(len(scores))
    return there[np.lexsort((ids[there], -scores[there]))][:k]


class Cells:
    """The pivots, and for each query group its radius and the score its k-th partner reaches."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(float)
        self.radius = np.zeros(len(pivots))
        self.floor = np.full(len(pivots), -np.inf)
        self.open = np.ones((len(pivots), len(pivots)), bool)  # by query group and data group

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each row, and its distance from the pivot."""
        square = (self.pivots**2).sum(1) - 2 * rows.astype(float) @ self.pivots.T
        cell = square.argmin(1)
        return cell, np.linalg.norm(rows - self.pivots[cell], axis=1) * (1 + SLACK)

    def range(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and query group, the least and highest score with any query of the group."""
        middle = rows.astype(float) @ self.pivots.T
        norm = np.linalg.norm(rows, axis=1)[:, None]
        reach = norm * self.radius + SLACK * (1 + norm * np.linalg.norm(self.pivots, axis=1))
        return middle - reach, middle + reach

    def close(self, data_radius: np.ndarray) -> None:
        """Rule out data groups whose best possible score stays below a query group's floor."""
        norm = np.linalg.norm(self.pivots, axis=1)
        most = self.pivots @ self.pivots.T + norm[:, None] * data_radius + self.radius[:, None] * (norm + data_radius)
        self.open = most * (1 + SLACK * np.sign(most)) + 1 >= self.floor[:, None]


def top_partners(data: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS, query_rows: int = QUERY_ROWS,
                 data_rows: int = DATA_ROWS) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``data`` with the highest inner products, its own row left out.

    Both tables have ``id`` long and ``vector`` array<long>, neither null; shorter vectors count as filled up with zeros. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores rank by id. A query with fewer than ``k``
    partners gets them all; empty tables give an empty result. Rows are told apart even if their ids are equal: of the
    rows with a query's id and vector one is its own, any others are partners, and each repeated query gets its own ranks.
    """
    spark = data.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    size = data.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    centres = data.orderBy(F.xxhash64("id", "vector")).limit(pivots).select("vector").collect()
    if not centres:
        return empty
    queries = stored(queries.select("id", "vector", F.monotonically_increasing_id().alias("query")), "queries")
    width = max(size["width"], queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    cells = Cells(stack(pa.array([r["vector"] for r in centres], pa.list_(pa.int64())), width))

    def grouped(batches: Iterator[pa.RecordBatch], cells: Cells = cells) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = cells.nearest(stack(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(far)], names=["cell", "far"])

    def radii(df: DataFrame) -> dict[int, tuple[float, int]]:
        found = df.mapInArrow(grouped, "cell long, far double").groupBy("cell").agg(F.max("far"), F.count("*")).collect()
        return {r[0]: (r[1], r[2]) for r in found}

    own = radii(queries)
    if not own:
        return empty
    for cell, (far, _) in own.items():
        cells.radius[cell] = far

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.full((k + 1, len(cells.pivots)), -np.inf)
        for batch in batches:
            least = cells.range(stack(batch.column("vector"), width))[0]
            most = np.sort(np.concatenate([most, least]), axis=0)[-k - 1 :]
        cell = np.tile(np.arange(most.shape[1]), k + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(most.ravel())], names=["cell", "least"])

    order = Window.partitionBy("cell").orderBy(F.desc("least"))
    reached = data.mapInArrow(floors, "cell long, least double").withColumn("n", F.row_number().over(order)).where(F.col("n") == k + 1)
    for r in reached.collect():  # one more than k, since a query's own row is no partner
        cells.floor[r["cell"]] = r["least"]
    data_radius = np.full(len(cells.pivots), 0.0)
    for cell, (far, _) in radii(data).items():
        data_radius[cell] = far
    cells.close(data_radius)

    blocks = np.array([-(-own.get(c, (0, 0))[1] // query_rows) for c in range(len(cells.pivots))])
    parts = -(-size["n"] // data_rows)
    shared = spark.sparkContext.broadcast((cells, blocks))

    def spread(is_query: bool):
        """Send each query to one block of its group in all parts, each vector to all blocks it can matter to in one part."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells, blocks = shared.value
            first = np.cumsum(blocks) - blocks
            for batch in batches:
                rows, ids = stack(batch.column("vector"), width).astype("<i8"), batch.column("id").to_numpy()
                cell = cells.nearest(rows)[0]
                number_of = batch.column("query").to_numpy() if is_query else ids
                salt = (number_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                highest = None if is_query else cells.range(rows)[1]
                for part in range(parts) if is_query else range(len(blocks)):
                    for block in range(1 if is_query else blocks[part]):
                        if is_query:
                            at, number, where = np.arange(len(ids)), first[cell] + salt % np.maximum(blocks[cell], 1), np.full(len(ids), part)
                        else:
                            at = np.flatnonzero((highest[:, part] >= cells.floor[part]) & cells.open[part, cell])
                            number, where = np.full(len(at), first[part] + block), salt[at] % parts
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(number), pa.array(where), pa.array(number_of[at]), pa.array(ids[at]), packed.take(pa.array(at))],
                            names=["block", "part", "query", "id", "packed"])

        return run

    schema = "block long, part long, query long, id long, packed binary"

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        if len(left) and len(right):
            ids = right.column("id").to_numpy()
            rows = np.frombuffer(b"".join(right.column("packed").to_pylist()), "<i8").reshape(len(ids), -1)
            asking, own_id = left.column("query").to_numpy(), left.column("id").to_numpy()
            wanted = np.frombuffer(b"".join(left.column("packed").to_pylist()), "<i8").reshape(len(asking), -1)
            for a in range(0, len(asking), 64):
                for i, scores in enumerate(products(wanted[a : a + 64], rows), a):
                    same = np.flatnonzero(ids == own_id[i])  # rows of one id are all in one part
                    own = same[(rows[same] == wanted[i]).all(1)][:1]
                    others = np.delete(np.arange(len(ids)), own)
                    at = others[best(scores[others], ids[others], k)]
                    out.append((np.full(len(at), asking[i]), np.full(len(at), own_id[i]), ids[at], scores[at]))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query", "query_id", "id", "score"])

    asked = queries.mapInArrow(spread(True), schema).groupBy("block", "part")
    offered = data.mapInArrow(spread(False), schema).groupBy("block", "part")
    found = asked.cogroup(offered).applyInArrow(solve, "query long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with each component x as floor(scale * x); vectors with null or non-finite components are left out."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(x.isNotNull() & F.col(key).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))
