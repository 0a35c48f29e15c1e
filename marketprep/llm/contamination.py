"""Find passages of benchmark items in documents by Wu-Manber search over words.

The patterns are all runs of ten consecutive words of an item; an item with fewer words is one pattern.
For each pattern length there is a shift table over blocks of two words. It tells how far the search may
jump when a block ends at the current position, and most positions are never looked at. Where the shift is
zero, the last block selects a bucket of patterns, and those are compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import LETTERS_AND_DIGITS, annotate, hash_runs, hash_words, keep_rows, split_words
from marketprep.session import ensure_checkpoint_dir

WINDOW = 10
LANE = 256  # positions that one search pointer covers
TABLE_BITS = 20
BLOCK_BYTES = 64 << 20  # text of benchmark items that one pass over the documents searches for


class Matcher:
    """Wu-Manber tables of patterns of one length, given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray, owners: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        suffix = hash_runs(patterns[:, -self.block :].ravel(), self.block)[:: self.block]
        order = np.argsort(suffix, kind="stable")
        self.patterns, self.owners, self.suffix = patterns[order], owners[order], suffix[order]
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            keys = hash_runs(patterns[:, end - self.block : end].ravel(), self.block)[:: self.block]
            slots = keys >> np.uint64(64 - TABLE_BITS)
            self.shift[slots] = np.minimum(self.shift[slots], self.length - end)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns begin in the texts, and the owner of each; one text per gap of ``first``."""
        m, b = self.length, self.block
        blocks = hash_runs(hashes, b)
        # A position is the last word of a possible occurrence. Each pointer covers LANE of them.
        begin, stop = first[:-1] + m - 1, first[1:]
        lanes = np.maximum(-((begin - stop) // LANE), 0)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(begin, lanes) + number * LANE
        stop = np.minimum(at + LANE, np.repeat(stop, lanes))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(at):
            key = blocks[at - b + 1]
            step = self.shift[key >> np.uint64(64 - TABLE_BITS)]
            ends = at[step == 0]
            low = np.searchsorted(self.suffix, key[step == 0], "left")
            high = np.searchsorted(self.suffix, key[step == 0], "right")
            while len(ends := ends[low < high]):
                low, high = low[low < high], high[low < high]
                same = (hashes[ends[:, None] + np.arange(1 - m, 1)] == self.patterns[low]).all(1)
                found.append((ends[same] - m + 1, self.owners[low[same]]))
                low = low + 1
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def matchers(texts: list[str | None], window: int = WINDOW) -> list[Matcher]:
    """Search tables for every window of the texts; the owner of a window is its text's number."""
    words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, lower=True)
    hashes, counts = hash_words(words), words.counts
    out = []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        picked = counts == length if length < window else counts >= window
        starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in np.flatnonzero(picked)])
        owner = np.searchsorted(words.first, starts, "right") - 1
        rows = np.unique(np.column_stack([hashes[starts[:, None] + np.arange(length)], owner.astype(np.uint64)]), axis=0)
        out.append(Matcher(np.ascontiguousarray(rows[:, :-1]), rows[:, -1].astype(np.int64)))
    return out


def _finder(ids: list[str | None], tables: list[Matcher]) -> Callable[[pa.Array], dict[str, pa.Array]]:
    names = pa.array(ids, pa.string())

    def find(column: pa.Array) -> dict[str, pa.Array]:
        words = split_words(column, LETTERS_AND_DIGITS, lower=True)
        hashes, first, n = hash_words(words), words.first, len(column)
        edges = np.zeros(len(hashes) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for table in tables:
            starts, owners = table.search(hashes, first)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + table.length, -1)
            pairs.append((np.searchsorted(first, starts, "right") - 1) * len(ids) + owners)
        hit = np.cumsum(edges[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(hit)])
        pair = np.unique(np.concatenate(pairs))
        ends = np.searchsorted(pair, np.arange(n + 1) * max(len(ids), 1)).astype(np.int32)
        items = pa.ListArray.from_arrays(pa.array(ends), names.take(pa.array(pair % max(len(ids), 1))))
        spots = np.flatnonzero(hit)
        places = spots - np.repeat(first[:-1], np.diff(np.searchsorted(spots, first)))
        return {
            "n_words": pa.array(words.counts.astype(np.int64)),
            "n_hit": pa.array((total[first[1:]] - total[first[:-1]]).astype(np.int64)),
            "hit_words": pa.ListArray.from_arrays(pa.array(np.searchsorted(spots, first).astype(np.int32)), pa.array(places.astype(np.int64))),
            "item_ids": items,
        }

    return find


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark what documents share with benchmark items.

    Adds to every row of ``docs``: ``n_words``, ``n_hit`` (words inside any occurrence), ``hit_words``
    (their numbers, from 0) and ``item_ids`` (the items that occur, as strings, each once). Null and
    empty texts have no words and no hits. Items without words match nothing; repeated items count once;
    items without an id mark words but are not listed. Columns of ``docs`` with those names are replaced.

    The items are searched for in blocks of at most ``block_bytes`` of text, which bounds what a task
    holds. Each block is one step over the documents, stored in the checkpoint folder between steps.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    outputs = "n_words long, n_hit long, hit_words array<long>, item_ids array<string>"
    out = docs
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        rows = part.distinct().collect()
        shared = spark.sparkContext.broadcast(([r["id"] for r in rows], matchers([r["text"] for r in rows], window)))
        found = annotate(out, text, outputs, lambda s=shared: _finder(*s.value))
        known = F.filter("item_ids", lambda x: x.isNotNull())
        if k == 0:
            out = found.withColumn("item_ids", F.array_distinct(known))
        else:
            out = (found.withColumn("hit_words", F.array_sort(F.array_union("hit_words", "_hits")))
                   .withColumn("n_hit", F.size("hit_words").cast("long"))
                   .withColumn("item_ids", F.array_union(known, "_items")).drop("_hits", "_items"))
        if k + 1 < blocks:
            ensure_checkpoint_dir(spark)
            out = out.withColumnsRenamed({"hit_words": "_hits", "item_ids": "_items"}).checkpoint()
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many words benchmark items cover, and a digest of those items."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    ids = F.array_sort("item_ids")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with a benchmark item, with their own columns."""
    return keep_rows(docs, "text", lambda held, text: find_benchmark_passages(held, benchmark, text), "n_hit = 0")
