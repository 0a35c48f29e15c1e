"""Rearrange documents so that a model learns to fill in the middle of a text from what is before and behind it.

Two cuts divide a text into prefix, middle and suffix. They and the order of the parts are drawn from a hash of the
document's id, so they are the same in every run. Null and empty texts, those that hold a marker and a drawn share stay plain.
Rows with equal ids are cut by the same draws; a null id draws like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import SLICE_BYTES, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# The order of the three parts (0 prefix, 1 middle, 2 suffix) in each form, each behind its marker.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKERS = (PREFIX, MIDDLE, SUFFIX)


def draw(key: Column, number: int, seed: int) -> Column:
    """The given one of eight unsigned 32-bit numbers drawn for a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def with_cuts(docs: DataFrame, key: str, text: str, seed: int) -> DataFrame:
    """``docs`` with the number of characters ``n``, the ``form``, and after how many characters the text is ``cut``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    n = F.char_length(whole).cast("long")
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (n == 0) | marked | (draw(F.col(key), 3, seed) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw(F.col(key), 4, seed) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cuts = F.array_sort(F.array(*(draw(F.col(key), k, seed) % (n + 1) for k in (1, 2))))
    return docs.withColumns({"n": n, "form": form, "cut": F.when(~plain, cuts)})


def characters(column: pa.Array) -> pa.ListArray:
    """The characters of each text as a list, without copying the text."""
    data, offsets = text_bytes(column)
    start = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)  # other bytes go on with a character
    units = pa.StringArray.from_buffers(len(start), pa.py_buffer(np.append(start, np.int32(len(data)))), pa.py_buffer(data))
    return pa.ListArray.from_arrays(np.searchsorted(start, offsets).astype(np.int32), units)


def stretches(column: pa.Array, limit: int) -> Iterator[tuple[int, pa.Array]]:
    """Texts in pieces of at most about ``limit`` bytes that end with a character: the number of the text, the piece."""
    for k, text in enumerate(column):
        data, at = memoryview(text.as_buffer()) if text.is_valid else b"", 0
        while at < len(data):
            end = min(at + limit, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            yield k, pa.array([bytes(data[at:end])], pa.binary()).cast(pa.string())
            at = end


def parts(column: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, which is cut after ``first`` and ``second`` of its characters."""
    units = characters(column)
    flat, parent = units.flatten(), pc.list_parent_indices(units).to_numpy()
    begin = units.offsets.to_numpy()[:-1]
    ordinal = np.arange(len(flat)) - begin[parent]
    role = (ordinal >= first[parent]).astype(np.int8) + (ordinal >= second[parent])
    out = []
    for k in range(3):
        mine = pa.array(role == k)
        count = np.bincount(parent[role == k], minlength=len(column))
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), flat.filter(mine))
        out.append(pc.binary_join(lists, ""))
    return out


def long_parts(column: pa.Array, first: int, second: int, limit: int) -> list[pa.Array]:
    """The same of a single text of any length, cut stretch by stretch."""
    found: list[list[str]] = [[], [], []]
    for _, piece in stretches(column, limit):
        for k, part in enumerate(parts(piece, np.array([first]), np.array([second]))):
            found[k] += part.to_pylist()
        n = pc.utf8_length(piece)[0].as_py()
        first, second = first - n, second - n
    return [pc.binary_join(pa.array([part], pa.list_(pa.string())), "") for part in found]


def rearranged(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> pa.Array:
    """The output texts of a batch that has the columns ``form`` and ``cut``. Long texts are worked on alone, in stretches."""
    column = pc.fill_null(batch.column(text), "")
    if len(column) > 1 and column.nbytes > 2 * limit:
        return pa.concat_arrays([rearranged(batch.slice(k, 1), text, limit) for k in range(len(column))])
    cuts = pc.fill_null(batch.column("cut"), [0, 0]).flatten().to_numpy().reshape(-1, 2)
    if len(column) == 1 and column.nbytes > limit:
        three = long_parts(column, *cuts[0].tolist(), limit)
    else:
        three = parts(column, *cuts.T)
    marked = {form: pc.binary_join_element_wise(*(x for k in order for x in (MARKERS[k], three[k])), "") for form, order in ORDERS.items()}
    form = batch.column("form")
    return pc.case_when(pc.make_struct(*(pc.equal(form, name) for name in marked)), *marked.values(), column)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``cut`` and the ``output`` text. Other columns of these names are replaced."""
    cut = with_cuts(docs.drop("output"), key, text, seed)
    schema = cut.withColumn("output", F.col(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, rearranged(part, text)], names=schema.names)

    return cut.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    ordered = {form: F.concat(*(part[1 + order.index(k)] for k in range(3))) for form, order in ORDERS.items()}
    return F.when(form == "psm", ordered["psm"]).when(form == "spm", ordered["spm"]).otherwise(output)
