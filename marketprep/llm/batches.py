"""Arrow-batch plumbing shared by the document operators, and word splitting with NumPy.

Texts reach Python in Arrow batches. They are worked on in slices of a few megabytes, so the memory of a
task follows the longest text and not the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
ROW_BYTES = 1 << 10  # what a row counts besides its text, so that slices of short texts stay small
LONG_WORD = 256  # bytes; longer words are hashed one by one

SPACES = b"\t\n\v\f\r "
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bytes(separators: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


NOT_SPACE = word_bytes(SPACES)
LETTERS_AND_DIGITS = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes.astype(np.int64) + ROW_BYTES) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def annotate(docs: DataFrame, text: str, outputs: str, make: Callable[[], Callable[[pa.Array], dict[str, pa.Array]]]) -> DataFrame:
    """``docs`` with the columns ``outputs`` (DDL) that a function computes from the text column.

    ``make`` runs once in each task and returns that function. A column of ``docs`` that has the name of
    an output is replaced. No row is dropped, added or moved.
    """
    added = StructType.fromDDL(outputs)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    schema = StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, text):
                new = function(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *(new[f.name] for f in added)], names=schema.names)

    return docs.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, text: str, operator: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for whose ``operator`` outputs a condition holds, with their own columns alone.

    The columns get other names meanwhile, so that none is taken for an output.
    """
    held = docs.toDF(*(f"_{k}" for k in range(len(docs.columns))))
    found = operator(held, f"_{docs.columns.index(text)}")
    return found.where(condition).select(*held.columns).toDF(*docs.columns)


class Words(NamedTuple):
    """The words of some texts: ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray  # where each word begins and ends in them
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # where each text begins and ends in them

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def stops(self) -> np.ndarray:
        """For each word, the number of the first word of the next text."""
        return np.repeat(self.first[1:], self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and ends; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, in_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split texts at the bytes that ``in_word`` leaves out, after lower-casing A to Z if asked."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    starts[offsets[filled]] = inside[offsets[filled]]
    ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    length = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rest = np.arange(len(length))
    for at in range(0, LONG_WORD, 8):
        left = length[rest] - at
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
        out[rest] = mix(out[rest] ^ (eight[words.start[rest] + at] & keep))
        rest = rest[left > 8]
        if not len(rest):
            break
    for i in np.flatnonzero(length > LONG_WORD):
        word = words.data[words.start[i] : words.end[i]].tobytes()
        out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return out


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive word hashes, in their order."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(total + np.uint64(length))
