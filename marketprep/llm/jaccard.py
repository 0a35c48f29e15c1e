"""Find all documents whose word shingles agree at a Jaccard similarity, count these links and group them.

Documents with equal shingle sets are one node. Nodes are laid out in tiles by size band: the shingles of a
set are dealt by hash into more parts than two similar sets can differ in, so they agree in a whole part, and
the tile of that part holds both. No similar pair is missed. Within the tiles, hashed bitmaps bound the
overlap of a pair from above by bit counts, and exact intersections of the sorted sets decide.

A large group of near copies shares many tiles, which are joined and compared in blocks. Each pair is decided
in one place only. A count and one link for each set leave it, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import hash_runs, hash_words, mix, slices, split_words
from marketprep.llm.components import connected_components
from marketprep.llm.membership import Membership
from marketprep.llm.store import stored

SHINGLE, PERCENT = 5, 80
BAND = 1.5  # sizes in a band grow by this factor
STRONG = 2  # shingles that a part needs to select a tile by itself
BITMAP = 4096  # bits
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 2_000_000  # sets that are compared with each other in one place


class Bands:
    """Size bands with the number of parts for each."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(int(edges[-1] * BAND), -(-edges[-1] * 100 // percent)) + 1)
        self.edges = np.array(edges)
        self.parts = [self._parts(a, b - 1) for a, b in zip(edges, edges[1:])]

    def differ(self, n: int, largest: int) -> int:
        """The most shingles that are in only one of two similar sets, one of n and one of up to ``largest``."""
        return (100 - self.percent) * (n + min(largest, n * 100 // self.percent)) // (100 + self.percent)

    def _parts(self, low: int, high: int) -> int:
        """The fewest parts of which enough are strong for sets of all sizes in the band, or as nearly as can be."""
        tried = np.unique(np.geomspace(self.differ(high, high) + 1, 2 * high + 2, 60).astype(np.int64))

        def spare(n: int) -> np.ndarray:
            weak = (1 + n / tried) * np.exp(-n / tried)
            return tried * (1 - weak) - self.differ(n, high) - 1 - 2 * np.sqrt(tried * weak)

        least = np.minimum(spare(low), spare(high))
        return int(tried[np.argmax(least >= 0) if (least >= 0).any() else least.argmax()])

    def tiles(self, shingles: np.ndarray) -> np.ndarray:
        """The tiles of a set: those of its own band, and of the next if a similar set can lie there.

        More parts agree than can differ. If more parts than that are strong, one that agrees is strong, and
        the others select no tile; else, in the same way, the parts that have any shingle do.
        """
        n = len(shingles)
        band = int(np.searchsorted(self.edges, n, "right")) - 1
        out = []
        for b in [band, band + 1] if 100 * n >= self.percent * self.edges[band + 1] else [band]:
            k, most = self.parts[b], self.differ(n, int(self.edges[b + 1]) - 1)
            part = (shingles % np.uint64(k)).astype(np.int64)
            count, total = np.bincount(part, minlength=k), np.zeros(k, np.uint64)
            np.add.at(total, part, mix(shingles ^ np.uint64(b)))
            name = mix(total + np.arange(k, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b))
            out.append(next((name[count >= c] for c in (STRONG, 1) if (count >= c).sum() > most), name))
        return np.concatenate(out)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle, without words it has none."""
    return np.unique(hash_runs(hashes, min(length, max(len(hashes), 1))))


def node_of(shingles: np.ndarray) -> int:
    """A hash of the set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _sets(docs: DataFrame, columns: list[str], text: str, length: int, schema: str, make: Callable) -> DataFrame:
    """Rows that a function makes from the other columns, node and set of each text that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text), lower=True)
                hashes, first = hash_words(words), words.first
                sets = [shingle_set(hashes[a:b], length) for a, b in zip(first, first[1:])]
                yield from function([part.column(c) for c in columns], sets)

    return docs.select(*columns, text).mapInArrow(run, schema)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP, bool)
    bits[(shingles >> np.uint64(64 - 12)).astype(np.int64)] = True
    return np.packbits(bits)


class Overlaps:
    """Counts what one of some sets has in common with others; the items are numbered when first needed."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.items = sets, None

    def count(self, i: int, others: np.ndarray) -> np.ndarray:
        if self.items is None:
            names, number = np.unique(np.concatenate(self.sets), return_inverse=True)
            self.items = np.split(number, np.cumsum([len(s) for s in self.sets])[:-1])
            self.mine = np.zeros(len(names), bool)
        self.mine[self.items[i]] = True
        theirs = [self.items[j] for j in others.tolist()]
        total = np.concatenate([[0], np.cumsum(self.mine[np.concatenate(theirs)])])
        self.mine[self.items[i]] = False
        return np.diff(total[np.cumsum([0, *map(len, theirs)])])


def compare_sets(sets: list[np.ndarray], bits: np.ndarray, percent: int, copies: np.ndarray, block: np.ndarray,
                 home: np.ndarray, earlier: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, one that similar pairs connect it with, and how many documents have a similar set.

    A bit that only one bitmap has stands for a shingle that only one set has, so the counts of such bits
    bound the overlap from above. All pairs that pass are intersected, except those that are decided in another
    place: sets of one block away from its home, and sets that also meet in an earlier cell.
    """
    size, root, links = np.array([len(s) for s in sets]), np.arange(len(sets)), np.zeros(len(sets), np.int64)
    shingles, cells, met = Overlaps(sets), Overlaps(earlier), np.array([len(e) > 0 for e in earlier])
    for i in range(len(sets) - 1):
        mine, others = bits[i], bits[i + 1 :]
        overlap = np.minimum(size[i] - np.bitwise_count(mine & ~others).sum(1, dtype=np.int64),
                             size[i + 1 :] - np.bitwise_count(others & ~mine).sum(1, dtype=np.int64))
        likely = np.flatnonzero((100 + percent) * overlap >= percent * (size[i] + size[i + 1 :])) + i + 1
        likely = likely[home[i] | (block[likely] != block[i])]
        if met[i] and met[likely].any():
            likely = likely[cells.count(i, likely) == 0]
        if len(likely):
            similar = likely[(100 + percent) * shingles.count(i, likely) >= percent * (size[i] + size[likely])]
            links[i] += copies[similar].sum()
            links[similar] += copies[i]
            for j in similar[root[similar] != root[i]]:
                root[root == root[j]] = root[i]
    return root, links


def _links(docs: DataFrame, copies: DataFrame, text: str, length: int, percent: int) -> DataFrame:
    """Pairs of nodes ``a`` and ``b`` that connect all that similar pairs connect, and the number of links of ``a``.

    ``copies`` has the number of documents of each node. The numbers of a node add up over its rows.
    """
    bands, spark = Bands(percent), docs.sparkSession

    def tiles(known: object | None) -> DataFrame:
        def make() -> Callable:
            seen: set[int] = set()

            def function(_: list, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
                nodes = [node_of(s) if len(s) else None for s in sets]
                new = [(n, len(s), bands.tiles(s)) for n, s in zip(nodes, sets) if n is not None and not (n in seen or seen.add(n))]
                if known is not None:
                    new = [(n, size, t[known.value.may_have(t)]) for n, size, t in new]
                if new:
                    node, size, tile = zip(*new)
                    times = [len(t) for t in tile]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(tile).astype(np.int64)), pa.array(np.repeat(node, times)), pa.array(np.repeat(size, times))], names=["tile", "node", "n"])

            return function

        return _sets(docs, [], text, length, "tile long, node long, n long", make)

    shared = stored(tiles(None).groupBy("tile").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                    .where("low <> high").select("tile"), "tiles")
    known = spark.sparkContext.broadcast(Membership(shared, "tile", shared.count()))
    members = stored(tiles(known).distinct().join(shared, "tile"), "members")

    wanted = members.groupBy("node").agg(F.count("*").alias("tiles"))
    known_nodes = spark.sparkContext.broadcast(Membership(wanted, "node", wanted.count()))

    def make_sets() -> Callable:
        seen: set[int] = set()

        def function(_: list, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nodes = np.array([node_of(s) if len(s) else 0 for s in sets], np.int64)
            new = [i for i in np.flatnonzero(known_nodes.value.may_have(nodes)) if len(sets[i]) and not (nodes[i] in seen or seen.add(nodes[i]))]
            for at in range(0, len(new), 256):
                some = new[at : at + 256]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array([sets[i].tobytes() for i in some])], names=["node", "set"])

        return function

    # Tiles that share their best connected node are one cell, so a pair meets in few cells. Large cells are
    # cut into blocks, and each two blocks are compared by themselves.
    degree = wanted.select("node", F.struct("tiles", "node").alias("degree"))
    placed = members.join(degree, "node")
    centre = placed.groupBy("tile").agg(F.max("degree").alias("best")).select("tile", F.col("best.node").alias("cell"))
    cells = stored(placed.join(centre, "tile").select("cell", "node", "n").distinct(), "cells")
    sizes = cells.groupBy("cell").agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    packs = (cells.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    own = F.pmod(F.xxhash64("node"), "blocks")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != F.col("own"))))
    dealt = cells.join(sizes, "cell").withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("home", F.col("other") == F.pmod(F.col("own") + 1, "blocks"))  # where a block is compared with itself
    dealt = dealt.withColumn("place", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.withColumn("pack", F.when(F.col("blocks") == 1, F.pmod("place", F.lit(packs))).otherwise(F.col("place")))

    # Sets are large: they are shuffled by node once, and from there straight to where they are compared.
    known_cells = cells.groupBy("node").agg(F.collect_list("cell").alias("cells")).join(copies, "node")
    sets = _sets(docs, [], text, length, "node long, set binary", make_sets).join(known_cells, "node").dropDuplicates(["node"])

    def compare(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by("place")
        place, node, own, home, copies = (pack.column(c).to_numpy() for c in ("place", "node", "own", "home", "copies"))
        rows = [np.frombuffer(v, np.uint64) for v in pack.column("set").to_pylist()]
        earlier = [np.array(v, np.int64) for v in pack.column("earlier").to_pylist()]
        bits = np.stack([bitmap(r) for r in rows]).view(np.uint64)
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(rows)]
        root, links = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for a, b in zip(edges, edges[1:]):
            found, links[a:b] = compare_sets(rows[a:b], bits[a:b], percent, copies[a:b], own[a:b], home[a:b], earlier[a:b])
            root[a:b] = node[a + found]
        return pa.table([pa.array(x[links > 0]) for x in (node, root, links)], names=["a", "b", "links"])

    joined = dealt.join(sets, "node").withColumn("earlier", F.filter("cells", lambda c: c < F.col("cell")))
    return joined.select("pack", "place", "node", "own", "home", "copies", "earlier", "set").groupBy("pack").applyInArrow(
        compare, "a long, b long, links long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` of each document.

    ``component_id`` is the smallest key that links lead to, ``n_links`` the number of other rows that the document is linked with.

    Words are split at white space, A to Z in lower case. Two documents are linked if their sets of distinct
    shingles have a Jaccard similarity of at least ``percent`` hundredths. Null and empty texts have no
    shingles and are linked with nothing. Repeated rows appear as often as they are there; an empty table stays empty.
    """
    def make() -> Callable:
        def function(columns: list[pa.Array], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nodes = pa.array([node_of(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([columns[0], pa.array([len(s) for s in sets], pa.int64()), nodes], names=[key, "n_shingles", "node"])

        return function

    kind = docs.schema[key].dataType.simpleString()
    nodes = stored(_sets(docs, [key], text, shingle, f"`{key}` {kind}, n_shingles long, node long", make), "nodes")
    copies = nodes.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    links = stored(_links(docs, copies, text, shingle, percent), "links")
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    known = copies.join(connected_components(links), "node", "left").join(counts, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    grouped = nodes.join(known, "node", "left")
    least = grouped.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id"))
    return grouped.join(least, "root", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
