"""Remove passages that occur more than once in a collection, word for word.

A passage is a window of consecutive words. Each window has an anchor, the run of words in it with the least
hash, so equal windows have equal anchors. Anchors are counted first. Stretches of text around anchors that occur once are
done with; the others are dealt by anchor to shards. Each shard builds a compressed word index of its
stretches, streams them through it by backward search, and reports the windows that occur again.

An anchor that is very frequent would overload its shard, so its windows are counted and dealt one by one by their own hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import hash_runs, hash_words, mix, slices, split_words
from marketprep.llm.fm_index import WordIndex
from marketprep.llm.membership import Membership
from marketprep.llm.store import stored

WINDOW = 35
FREQUENT = 20_000  # stretches of one anchor that a shard takes whole
BASE = np.uint64(0xD6E8FEB86659FD93)
SHARD_STRETCHES = 8_000


class Stretches:
    """The windows of some texts in runs with a common anchor."""

    def __init__(self, column: pa.Array, window: int, frequent: Membership | None = None):
        self.words = split_words(column)
        self.hashes = hash_words(self.words)
        first, anchor = self.words.first, max(window // 2, 1)
        runs = hash_runs(self.hashes, anchor)
        starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - window + 1) for a, b in zip(first, first[1:]) if b - a >= window)])
        choices = window - anchor + 1
        least = np.zeros(len(starts), np.int64)
        for at in range(0, len(starts), 1 << 16):
            some = starts[at : at + (1 << 16)]
            least[at : at + (1 << 16)] = some + np.lib.stride_tricks.sliding_window_view(runs, choices)[some].argmin(1)
        key = mix(runs[least]) if len(least) else np.zeros(0, np.uint64)  # least hashes are small; mixed, they are even again
        split = np.zeros(len(starts), bool)
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(least) != 0) | (np.diff(starts) != 1)
        if frequent is not None and len(starts):
            split = frequent.may_have(key)
            key = np.where(split, hash_runs(self.hashes, window)[starts], key)
            new |= split
        at = np.flatnonzero(new)
        self.key = key[at].astype(np.int64)
        self.split = split[at]  # a window by itself, of a frequent anchor
        self.start = starts[at]
        self.stop = starts[np.append(at[1:], len(starts)) - 1] + window if len(at) else self.start
        self.text = np.searchsorted(first, self.start, "right") - 1


    def contents(self) -> np.ndarray:
        """A hash of the words of each stretch, from running sums of all word hashes."""
        powers = np.full(len(self.hashes) + 1, BASE)
        back = np.full(len(self.hashes) + 1, pow(int(BASE), -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * np.cumprod(powers)[:-1], dtype=np.uint64)])
        return mix((sums[self.stop] - sums[self.start]) * np.cumprod(back)[self.start]).astype(np.int64)


def _stretches(docs: DataFrame, text: str, window: int, known: object) -> DataFrame:
    """Where stretches with repeated anchors lie (``node`` is a text), and their words.

    Equal texts of a task are placed once, and the words of equal stretches are sent twice: that tells that they are repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = known.value
        nodes: set[int] = set()
        sent: Counter[int] = Counter()
        for batch in batches:
            for part in slices(batch, text):
                x = Stretches(part.column(text), window, frequent)
                own = part.column("node").to_numpy()
                new = np.array([not (n in nodes or nodes.add(n)) for n in own.tolist()], bool)
                picked = np.flatnonzero(shared.may_have(x.key))
                text_of, content = x.text[picked], x.contents()[picked]
                times = []
                for c in content.tolist():
                    sent[c] = times.append(sent[c]) or sent[c] + 1
                send = np.array(times, np.int64) < 2
                rows = np.flatnonzero(new[text_of] | send)
                if not len(rows):
                    continue
                picked, text_of, send = picked[rows], text_of[rows], send[rows]
                data = memoryview(x.words.data)
                begin, end = x.words.start[x.start[picked]].tolist(), x.words.end[x.stop[picked] - 1].tolist()
                words = [data[a:b].tobytes() if s else None for a, b, s in zip(begin, end, send.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.key[picked]), pa.array(content[rows]), pa.array(own[text_of], mask=~new[text_of]),
                     pa.array(x.start[picked] - x.words.first[text_of]), pa.array(words, pa.binary())],
                    names=["key", "content", "node", "start", "words"])

    return docs.select(F.xxhash64(text).alias("node"), text).mapInArrow(run, "key long, content long, node long, start long, words binary")


def _search(window: int) -> Callable[[pa.Table], pa.Table]:
    """Index the stretches of a shard and report runs of repeated windows in each, from its first word on."""
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        words = split_words(shard.column("words").chunk(0))
        numbers = np.unique(hash_words(words), return_inverse=True)[1] + 1
        first = words.first
        text = np.insert(numbers, first[1:], 0)  # a mark after each stretch
        start = first[:-1] + np.arange(len(first) - 1)
        content, one = np.unique(shard.column("content").to_numpy(), return_index=True)
        found = WordIndex(text, window).repeated(text, start[one], start[one] + words.counts[one])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]])))
        begin, end = edges[::2], edges[1::2]
        order = np.argsort(start[one])
        own = order[np.searchsorted(start[one][order], begin, "right") - 1]
        return pa.table([content[own], begin - start[one][own], end - start[one][own] + window - 1], names=["content", "first", "stop"])

    return run


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``node`` (a text's xxhash64) and ``spans``, the word ranges (``first``, ``stop``) in it that occur elsewhere too."""
    def repeated_keys(split: object | None = None) -> DataFrame:
        """Anchors that occur again or, given the frequent anchors, windows of these that do."""
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    x = Stretches(part.column(text), window, split and split.value)
                    yield pa.RecordBatch.from_arrays([pa.array(x.key[x.split] if split else x.key)], names=["key"])

        return docs.select(text).mapInArrow(keys, "key long").groupBy("key").count().where("count > 1")

    spark = docs.sparkSession
    shared = stored(repeated_keys(), "anchors")
    frequent = shared.where(F.col("count") > FREQUENT)
    often = Membership(frequent, "key", frequent.count())
    if often.table.any():
        shared = shared.union(stored(repeated_keys(spark.sparkContext.broadcast(often)), "windows"))
    known = spark.sparkContext.broadcast((Membership(shared, "key", shared.count()), often))
    found = stored(_stretches(docs, text, window, known), "stretches")
    sent = found.where("words is not null")
    shards = sent.count() // SHARD_STRETCHES + 1
    runs = (sent.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "content", "words")
            .groupBy("shard").applyInArrow(_search(window), "content long, first long, stop long"))
    placed = found.where("node is not null").select("node", "content", "start").join(runs, "content")
    return placed.groupBy("node").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop"))).alias("spans"))


def _without(text: bytes | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The words outside the spans, joined by spaces, and how many there were and went."""
    words = (text or b"").split()
    keep = np.ones(len(words), bool)
    for s in spans or []:
        keep[s["first"] : s["stop"]] = False
    kept = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
    return b" ".join(kept), len(words), len(words) - len(kept)


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of windows that occur again anywhere, in the same text or another.

    Words are split at white space and compared as they are. The text becomes the kept words, joined by one
    space; ``n_words`` and ``n_removed`` count the words before and those removed. All copies of a passage go. Null, empty
    and short texts lose nothing, and null becomes an empty text. Columns with the names of outputs are replaced.
    """
    spans = stored(repeated_spans(docs, text, window), "spans")
    marked = docs.sparkSession.sparkContext.broadcast(Membership(spans, "node", spans.count()))
    names = {"n_words", "n_removed", "_node", "_spans"}
    held = docs.select(*(c for c in docs.columns if c.lower() not in names), F.xxhash64(text).alias("_node"))
    schema = held.drop("_node").schema.add("n_words", "long").add("n_removed", "long")

    def pick(batches: Iterator[pa.RecordBatch], has_spans: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked.value.may_have(batch.column("_node").to_numpy()) == has_spans))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                spans = part.column("_spans").to_pylist() if "_spans" in part.schema.names else [None] * part.num_rows
                texts, words, removed = zip(*map(_without, part.column(text).cast(pa.binary()).to_pylist(), spans))
                new = {text: pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[f] if f in new else part.column(f) for f in schema.names], names=schema.names)

    # Only texts that lose words are shuffled to where their spans are.
    plain = held.mapInArrow(lambda batches: cut(pick(batches, False)), schema)
    touched = held.mapInArrow(lambda batches: pick(batches, True), held.schema)
    touched = touched.join(spans.withColumnsRenamed({"node": "_node", "spans": "_spans"}), "_node", "left")
    return plain.union(touched.mapInArrow(cut, schema))
