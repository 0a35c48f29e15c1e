"""How far the word use of each source departs from that of the other sources in its language.

Each task counts the terms of its texts by source, and hands the counts on in packed rows, one for each language and slice
of the terms. Merging a slice tells which terms enough documents have. Smoothed term shares, as integers of a billionth, are
then compared source by source in blocks of terms, so a task holds some thousand terms of one language, whatever the size
of the corpus. All sums are of integers. The texts are split into words once, however many slices there are.

Null texts, languages and sources count as empty ones. Sources without any term and languages without a frequent one keep
their rows. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketprep.llm.batches import Words, hash_words, slices, split_words, text_bytes, word_bytes
from marketprep.llm.store import stored

LETTERS = word_bytes(bytes(b for b in range(128) if not chr(b).isalpha()))
TEXT_BYTES = 8 << 20  # of texts whose terms are counted together
SLICE_TERMS = 1_000_000  # about as many terms are merged at a time
TERM_BYTES = 64  # of text for each different term; real texts have more, so slices rather hold fewer terms
BLOCK_TERMS = 4096
MATRIX_CELLS = 1 << 21  # sources times terms that are compared at a time
GROUP = ("lang", "source")
PACKED = "lang string, slice int, sources array<string>, terms array<string>, width array<int>, at array<int>, count array<int>, docs array<int>"
MERGED = "lang string, sources array<string>, totals array<long>, terms array<string>, width array<int>, at array<int>, count array<long>"
FOUND = "lang string, source string, part string, item string, value long"


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def lists(starts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The values in lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def flat(table: pa.Table, column: str) -> pa.Array:
    return pc.list_flatten(table[column].combine_chunks())


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the different values in the order of their numbers."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def count_terms(part: pa.RecordBatch, n_slices: int) -> pa.RecordBatch | None:
    """How often, and in how many documents, the sources of some texts have each term: runs of letters, A to Z in lower case.

    A row has the terms of one language and slice. Each term has ``width`` counts, which belong to the sources ``at``.
    """
    found = split_words(part["text"], LETTERS, lower=True)
    if not len(found.start):
        return None
    ends = np.append(0, np.cumsum(found.end - found.start)).astype(np.int32)
    word, terms = codes(pa.StringArray.from_buffers(len(found.start), pa.py_buffer(ends), pa.py_buffer(found.data[LETTERS[found.data]])))
    data, offsets = text_bytes(terms)
    slice_of = (hash_words(Words(data, offsets[:-1], offsets[1:], offsets, offsets)) % np.uint64(n_slices)).astype(np.int64)
    order = np.argsort(slice_of, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    (lang, langs), (source, sources) = (codes(part[c]) for c in GROUP)
    by_source = np.argsort(source, kind="stable")
    doc = np.empty_like(by_source)
    doc[by_source] = np.arange(len(by_source))

    # Sorted by language, slice, term, source and document.
    key = (np.repeat(lang * len(terms), found.counts) + place[word]) * len(doc) + np.repeat(doc, found.counts)
    key.sort()
    pair = run_starts(key)  # a term in a document
    term, doc = np.divmod(key[pair], len(doc))
    at = source[by_source][doc]
    cell = run_starts(term * len(sources) + at)  # a term in a source
    count, docs = np.diff(np.append(pair[cell], len(key))), np.diff(np.append(cell, len(pair)))
    term, at = term[cell], at[cell]
    first = run_starts(term)
    lang, term = np.divmod(term[first], len(terms))
    term = order[term]
    row = run_starts(lang * n_slices + slice_of[term])
    cells = np.append(first[row], len(at))
    used, at = np.unique(np.repeat(np.arange(len(row)) * len(sources), np.diff(cells)) + at, return_inverse=True)
    names = np.searchsorted(used, np.arange(len(row)) * len(sources))
    at -= np.repeat(names, np.diff(cells))
    width = np.diff(np.append(first, len(at)))
    return pa.RecordBatch.from_arrays([
        langs.take(pa.array(lang[row])), pa.array(slice_of[term[row]], pa.int32()), lists(names, sources.take(pa.array(used % len(sources)))),
        lists(row, terms.take(pa.array(term))), lists(row, width.astype(np.int32)),
        *(lists(cells[:-1], x.astype(np.int32)) for x in (at, count, docs))], names=["lang", "slice", "sources", "terms", "width", "at", "count", "docs"])


def merge_counts(table: pa.Table, min_docs: int, block_terms: int) -> pa.Table:
    """The counts of the terms of a slice that at least ``min_docs`` documents have, in blocks of terms."""
    term, terms = codes(flat(table, "terms"))
    source, sources = codes(flat(table, "sources"))
    term = np.repeat(term, flat(table, "width").to_numpy())
    size = {c: pc.list_value_length(table[c]).to_numpy() for c in ("sources", "at")}
    source = source[flat(table, "at").to_numpy() + np.repeat(np.cumsum(size["sources"]) - size["sources"], size["at"])]
    frequent = np.bincount(term, flat(table, "docs").to_numpy(), len(terms)) >= min_docs
    kept = frequent[term]
    key = (np.cumsum(frequent) - 1)[term[kept]] * len(sources) + source[kept]
    order = np.argsort(key)
    cell = run_starts(key[order])
    count = np.add.reduceat(flat(table, "count").to_numpy()[kept][order].astype(np.int64), cell) if len(cell) else np.zeros(0, np.int64)
    term, at = np.divmod(key[order][cell], len(sources))
    terms = terms.filter(pa.array(frequent))
    block = np.arange(0, len(terms), block_terms)
    cells = np.searchsorted(term, block)
    totals = np.zeros((len(block), len(sources)), np.int64)
    np.add.at(totals, (term // block_terms, at), count)
    width = np.bincount(term, minlength=len(terms)).astype(np.int32)
    every = np.arange(len(block)) * len(sources)
    return pa.table({
        "lang": pa.array([table["lang"][0].as_py()] * len(block), pa.string()), "sources": lists(every, sources.take(pa.array(np.tile(np.arange(len(sources)), len(block))))),
        "totals": lists(every, totals.ravel()), "terms": lists(block, terms), "width": lists(block, width),
        "at": lists(cells, at.astype(np.int32)), "count": lists(cells, count)})


def term_counts(docs: DataFrame, text: str, min_docs: int, slice_terms: int = SLICE_TERMS) -> DataFrame:
    """How often each source has each term that occurs in at least ``min_docs`` documents of its language, in packed blocks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_slices, block_terms = 1 + size // (TERM_BYTES * slice_terms), BLOCK_TERMS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                counted = count_terms(part, n_slices)
                if counted:
                    yield counted

    packed = docs.select(*GROUP, F.col(text).alias("text")).mapInArrow(count, PACKED)
    return packed.groupBy("lang", "slice").applyInArrow(lambda table: merge_counts(table, min_docs, block_terms), MERGED)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The smoothed share of a term among all, in billionths, as a positive integer. Three digits at a time stay within 64 bits."""
    rest, out = count + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(p: np.ndarray, has: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Divergence of all pairs of sources, summed over some terms.

    Only terms that one of two sources has are worked out one by one; all others have the same value.
    """
    n, terms = p.shape
    value = np.zeros((n, n), np.int64)  # over the terms that the first has, without those that an earlier source has too
    rest = np.full((n, n), terms)
    for k in range(n):
        mine = has[k]
        counted = ~has[:, mine] | (np.arange(n) > k)[:, None]
        value[k] = (divergence(p[k, mine], p[:, mine]) * counted).sum(1)
        rest[k] -= counted.sum(1)
    return value + value.T + (rest + rest.T - terms) * divergence(absent[:, None], absent)


def compare_block(block: dict[str, pa.Scalar], top_terms: int) -> pa.RecordBatch:
    """What a block of terms adds to the divergence of each pair of sources, and the terms of it that each source overuses most."""
    groups = block["groups"].values
    names, total = groups.field("source"), groups.field("total").to_numpy()
    place = pc.index_in(block["sources"].values, names).to_numpy()
    terms, width, at, count = (block[c].values for c in ("terms", "width", "at", "count"))
    term, at, count = np.repeat(np.arange(len(terms)), width.to_numpy()), place[at.to_numpy()], count.to_numpy()
    n, smooth = len(names), 2 * block["n_terms"].as_py()
    absent = share(np.zeros(n, np.int64), total + smooth)
    value, overused = np.zeros((n, n), np.int64), []
    step = max(1, MATRIX_CELLS // n)
    for start in range(0, len(terms), step):
        a, b = np.searchsorted(term, (start, start + step))
        counts = np.zeros((n, min(step, len(terms) - start)), np.int64)
        counts[at[a:b], term[a:b] - start] = count[a:b]
        p, q = share(counts, (total + smooth)[:, None]), share(counts.sum(0), total.sum() + smooth)
        value += compare_sources(p, counts > 0, absent)
        over = np.where((counts > 0) & (p > q), divergence(p, q), -1)
        last = max(over.shape[1] - top_terms, 0)
        source, found = np.nonzero(over >= np.maximum(np.partition(over, last, axis=1)[:, last], 0)[:, None])
        overused.append((source, found + start, over[source, found]))
    first, second = np.nonzero(~np.eye(n, dtype=bool))
    source, found, over = (np.concatenate(x) for x in zip(*overused))
    parts = ["pair"] * len(first) + ["term"] * len(source)
    return pa.RecordBatch.from_arrays([
        pa.array([block["lang"].as_py()] * len(parts), pa.string()), names.take(pa.array(np.append(first, source))), pa.array(parts, pa.string()),
        pa.concat_arrays([names.take(pa.array(second)), terms.take(pa.array(found))]), pa.array(np.append(value[first, second], over))],
        names=["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, text: str = "text", min_docs: int = 10, top_terms: int = 10, slice_terms: int = SLICE_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source, and the terms that it overuses most.

    Rows of part ``pair`` have the other source as ``item``, rows of part ``term`` a term. Both are ranked by value, ties by item.
    """
    docs = docs.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in GROUP})
    counts = stored(term_counts(docs, text, min_docs, slice_terms), "term-counts")
    totals = counts.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("s")).groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.totals").alias("total"))
    groups = stored(docs.select(*GROUP).distinct().join(totals, [*GROUP], "left").fillna(0, ["total"]), "sources")
    langs = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups"))
    sizes = counts.groupBy("lang").agg(F.sum(F.size("terms")).alias("n_terms"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield compare_block({c: batch[c][k] for c in batch.schema.names}, top_terms)

    found = counts.join(langs.join(sizes, "lang"), "lang").mapInArrow(compare, FOUND)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select(*GROUP, F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    sums = found.unionByName(pairs).groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    return sums.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)).select(*GROUP, "part", "item", "value", "rank")
