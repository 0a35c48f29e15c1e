"""Pack tokenised documents into fixed-length training sequences by fitted length patterns.

Only the histogram of lengths reaches the driver, and it has as many entries as a sequence has tokens. All
patterns of one to three lengths that fill a sequence exactly are enumerated. Non-negative least squares fits how often each is
used to the histogram. The counts are rounded, and the lengths that remain are packed best fit first, again by histogram.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.llm.batches import annotate
from marketprep.llm.tokens import load_encoder

SEQUENCE = 1024
END = 2
TRIPLES_UP_TO = 2048  # longer sequences are filled by one or two documents in a pattern
STEPS = 300
SALTS = 256  # each length is numbered in so many parts


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", sequence: int = SEQUENCE, end: int = END,
                 with_ids: bool = False) -> DataFrame:
    """``docs`` with ``pieces``: each document's tokens and the end id, in pieces of at most one sequence.

    A document that fits is one piece. A longer one is cut into full pieces, of which the first takes what
    is over. Each piece has ``start``, ``length``, the CRC-32 of its ids as little-endian 32-bit numbers,
    and on demand ``ids``. A null text counts as empty: its only token is the end id.
    """
    def make() -> Callable[[pa.Array], dict[str, pa.Array]]:
        encode = load_encoder(tokenizer)

        def cut(column: pa.Array) -> dict[str, pa.Array]:
            out = []
            for value in column.to_pylist():
                ids = np.append(encode(value or ""), end).astype("<u4")
                edges = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)] if len(ids) > sequence else [0, len(ids)]
                out.append([{"start": a, "length": b - a, "ids_crc32": crc32(ids[a:b]), **({"ids": ids[a:b]} if with_ids else {})}
                            for a, b in zip(edges, edges[1:])])
            fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
            return {"pieces": pa.array(out, pa.list_(pa.struct(fields)))}

        return cut

    ids = ", ids: array<int>" if with_ids else ""
    return annotate(docs, text, f"pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint{ids}>>", make)


def _patterns(lengths: np.ndarray, sequence: int) -> np.ndarray:
    """All ways to fill a sequence with one to three of the lengths; unused places are 0."""
    there = np.zeros(sequence + 1, bool)
    there[lengths] = True
    there[0] = True
    rest = np.flatnonzero(there)
    a, b = (x.ravel() for x in np.meshgrid(rest if sequence <= TRIPLES_UP_TO else rest[:1], rest, indexing="ij"))
    c = sequence - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    return np.column_stack([a, b, c])[there[c]]


def _fit(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram, by multiplicative steps."""
    def gather(v: np.ndarray) -> np.ndarray:
        return v[patterns].sum(1)

    wanted = histogram.astype(float)
    wanted[0] = 0
    use, aim = np.ones(len(patterns)), gather(wanted)
    for _ in range(STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(use, 3), len(wanted))
        made[0] = 0
        use *= aim / np.maximum(gather(made), 1e-12)
    return use


def _best_fit(histogram: np.ndarray, sequence: int) -> Counter:
    """Pack lengths from long to short, each into the open sequences with the least room that suffices."""
    room: list[Counter] = [Counter() for _ in range(sequence + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for space in range(length, sequence):
            while left and room[space]:
                pattern, count = room[space].popitem()
                taken = min(count, left)
                if count > taken:
                    room[space][pattern] = count - taken
                room[space - length][(*pattern, length)] += taken
                left -= taken
        each = sequence // length
        if left >= each:
            room[sequence - each * length][(length,) * each] += left // each
        if left % each:
            room[sequence - left % each * length][(length,) * (left % each)] += 1
    return sum(room, Counter())


def plan_sequences(histogram: np.ndarray, sequence: int = SEQUENCE) -> Counter:
    """How often to use which tuple of lengths, so that every length is used as often as it occurs."""
    left, plan = histogram.astype(np.int64), Counter()
    plan[(sequence,)] = int(left[sequence])
    left[sequence] = 0
    patterns = _patterns(np.flatnonzero(left), sequence)
    if len(patterns):
        use = _fit(patterns, left)
        order = np.lexsort((-use, -patterns[:, 2]))  # the longest first: they have the fewest partners
        repeats = np.diff(np.floor(np.cumsum(use[order]) + 0.5), prepend=0).astype(int)  # keeps the total
        for pattern, n in zip(patterns[order[repeats > 0]].tolist(), repeats[repeats > 0].tolist()):
            own = Counter(x for x in pattern if x)
            n = min(n, *(int(left[x]) // k for x, k in own.items()))
            if n:
                plan[tuple(x for x in pattern if x)] += n
                for x, k in own.items():
                    left[x] -= n * k
    return +(plan + _best_fit(left, sequence))


def _places(plan: Counter) -> dict[str, np.ndarray]:
    """For each length, which ranks go to which run of sequences and to what offset in them."""
    taken: Counter = Counter()
    rows, base = [], 0
    for pattern, n in plan.items():
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], base, offset))
            taken[length] += n
            offset += length
        base += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "rank": table[:, 1], "base": table[:, 2], "offset": table[:, 3]}


def pack(pieces: DataFrame, key: list[str], length: str = "length", sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in the packed sequences.

    ``key`` names columns that tell pieces apart; rows equal in them and in length still get places of
    their own. Every length must be from 1 to ``sequence``. ``pieces`` is read twice, so store it first. An empty table stays empty.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy(F.col(length).alias("_length"), "_salt").count()
    before = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", "_salt", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")).collect()
    histogram = np.zeros(sequence + 1, np.int64)
    first = np.zeros((sequence + 1, SALTS), np.int64)
    for r in starts:
        histogram[r["_length"]] += r["count"]
        first[r["_length"], r["_salt"]] = r["_start"]
    shared = spark.sparkContext.broadcast((first, _places(plan_sequences(histogram, sequence))))
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_salt").orderBy(*key)))
    kept = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, places = shared.value
        wide = np.int64(1) << 48
        keys = places["length"] * wide + places["rank"]
        for batch in batches:
            lengths = batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = first[lengths, batch.column("_salt").to_numpy()] + batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(keys, lengths * wide + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(places["base"][at] + rank - places["rank"][at]), pa.array(places["offset"][at])],
                names=schema.names)

    return ranked.mapInArrow(place, schema)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
