"""Tokenising, rearranging and auditing documents, compared with plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from marketprep.llm import divergence, fill_in_middle, jobs, transducer
from marketprep.llm.tokens import SPLIT

SCHEMA = "doc_id long, text string, lang string, source string, n string, form string, cut string, output string, token_ids string, decoded string"
ODD = [None, "", " ", "x", "<P>", "a <S> b", "ééé́ 日本語 한국어 🎉🎉", "it's 12 o'clock\r\n\n\t  x", "   y", "z" * 3000, "日本" * 900, " " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of two languages with odd and repeated rows, and columns named like the outputs."""
    draw = random.Random(8)
    words = [a + b for a in "bcdfgkLMÄ" for b in ("a", "e", "io", "ö")]
    rows = [(k, " ".join(draw.choice(words[k % 3 :]) for _ in range(draw.choice([2, 30, 90]))), "en" if k % 4 else "de", f"s{k % 5}") for k in range(80)]
    rows += [(100 + k, text, "en", f"s{k % 2}") for k, text in enumerate(ODD)]
    rows += [(200, "ba be", None, None), (201, None, "xx", "s1"), (202, "ba", "xx", None), rows[0], rows[0], (None, "ba be bio", "en", "s1")]
    return spark.createDataFrame([(*r, *"abcdef") for r in rows], SCHEMA).cache()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_merges(ranks, text):
    parts = [text[k : k + 1] for k in range(len(text))]
    while True:
        pairs = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        k = min(pairs)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


@pytest.mark.parametrize("states", [5, 100_000])
def test_transducer_equals_plain_merges(monkeypatch, states):
    monkeypatch.setattr(transducer, "MOST_STATES", states)
    draw = random.Random(1)
    for _ in range(60):
        tokens = [bytes([b]) for b in range(256)]
        for _ in range(40):
            token = b"".join(draw.choice(tokens[97:100] + tokens[256:]) for _ in range(2))
            if token not in tokens and len(token) < 9:
                tokens.append(token)
        ranks = {token: k for k, token in enumerate(tokens)}
        machine = transducer.Transducer(ranks)
        for _ in range(40):
            text = bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, 40)))
            assert [*machine.encode(text)] == ([ranks[text]] if text in ranks else plain_merges(ranks, text))


def test_pieces_beyond_the_known_states_are_read_without_new_ones(monkeypatch):
    ranks = transducer.read_ranks(transducer.default_ranks())
    machine = transducer.Transducer(ranks)
    machine.encode(b" thestied")
    monkeypatch.setattr(transducer, "MOST_STATES", 0)
    monkeypatch.setattr(transducer.Transducer, "step", None)
    for piece in (" thestieding", " thest", " uecomenté", "zzzzzzzzzzzz", "日本" * 40):  # invented words
        assert [*machine.encode(piece.encode())] == ([ranks[piece.encode()]] if piece.encode() in ranks else plain_merges(ranks, piece.encode()))


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="lacks the bytes"):
        transducer.Transducer({b"a": 0})


def test_texts_are_split_alike_in_stretches():
    pattern = regex.compile(SPLIT)
    for text in filter(None, ODD):
        for stretch in (1, 2, 7, 100):
            assert [piece for pieces in transducer.split_text(text, pattern, stretch) for piece in pieces] == pattern.findall(text)


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(docs):
    ranks = transducer.default_ranks()
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=transducer.read_ranks(ranks), special_tokens={})
    encoded = transducer.encode_texts(docs, ranks)
    rows = encoded.collect()
    assert len(rows) == docs.count() and all(r.token_ids == library.encode_ordinary(r.text or "") for r in rows)
    decoded = transducer.decode_tokens(encoded, ranks)
    assert decoded.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0 and decoded.columns[-1] == "decoded"
    assert transducer.encode_texts(docs.limit(0), ranks).count() == transducer.decode_tokens(encoded.limit(0), ranks).count() == 0


def test_characters_are_decoded_across_lists_of_tokens():
    tokens = {k: bytes([k]) for k in range(256)}
    text = "aé日🎉"
    found = [*transducer.decode_stream(([b] for b in text.encode()), tokens)]
    assert "".join(found) == text and found[1:3] == ["", "é"]
    assert "".join(transducer.decode_stream([[0xE6], [0x41]], tokens)) == "�A" and "".join(transducer.decode_stream([[0xE6]], tokens)) == "�"


def rearranged(doc_id, text):
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    before, middle, after = text[:a], text[a:b], text[b:]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, text
    if h[3] % 100 < 20:
        return len(text), "spm", [a, b], f"<S>{after}<P>{before}<M>{middle}"
    return len(text), "psm", [a, b], f"<P>{before}<S>{after}<M>{middle}"


def test_rearranged_texts_equal_slices_and_can_be_restored(docs):
    made = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    rows = made.collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.cut, r.output) == rearranged(r.doc_id, r.text) and r.back == (r.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1, 5, 40, 1 << 20])
def test_long_texts_are_cut_alike_in_stretches(limit):
    texts = ["añ日🎉" * 9, "", None, "<P>", "plain text"]
    batch = pa.record_batch({"text": texts, "form": ["psm", "plain", "plain", "plain", "spm"], "cut": [[3, 17], None, None, None, [0, 10]]})
    whole = texts[0]
    assert fill_in_middle.rearranged(batch, "text", limit).to_pylist() == [
        f"<P>{whole[:3]}<S>{whole[17:]}<M>{whole[3:17]}", "", "", "<P>", "<S><P><M>plain text"]


def plain_audit(rows, least):
    frequency, counts = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        frequency[r.lang or ""].update(set(words))
        counts[r.lang or "", r.source or ""].update(words)
    out = []
    for lang, found in frequency.items():
        terms = [t for t, n in found.items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {source: shares(count) for (other, source), count in counts.items() if other == lang}
        whole = shares(sum((count for (other, _), count in counts.items() if other == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in terms), other) for other, q in own.items() if other != source]
            top = [(-apart(p[t], whole[t]), t) for t in terms if counts[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", top)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked) if part == "pair" or k < 10]
    return sorted(out)


@pytest.mark.parametrize("slice_terms, block", [(1_000_000, 4096), (9, 5)])
def test_source_audit_equals_plain_counts(docs, monkeypatch, slice_terms, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    found = divergence.audit_sources(docs, slice_terms=slice_terms)
    expected = plain_audit(docs.collect(), 10)
    assert sorted(tuple(r) for r in found.collect()) == expected and {r[0] for r in expected} == {"de", "en", "xx"}


def test_source_audit_reads_texts_once_however_many_slices_the_terms_have(spark, docs):
    tracker, context, jobs_run = spark.sparkContext.statusTracker(), spark.sparkContext, []
    for slice_terms in (1_000_000, 9):
        context.setJobGroup(f"audit-{slice_terms}", "source audit")
        divergence.audit_sources(docs, slice_terms=slice_terms)
        jobs_run.append(len(tracker.getJobIdsForGroup(f"audit-{slice_terms}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run[0] == jobs_run[1] > 0


def test_source_audit_without_frequent_terms_or_rows(docs):
    found = divergence.audit_sources(docs, min_docs=1000).collect()
    assert {(r.part, r.value) for r in found} == {("pair", 0)} and len(found) == 5 * 4 * 2 + 2
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_registered_digests(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in jobs.fill_in_middle_documents(spark, odd).collect():
        n, form, cut, output = rearranged(r.doc_id, texts[r.doc_id])
        before, middle = (cut[0], cut[1] - cut[0]) if cut else (None, None)
        assert tuple(r) == (r.doc_id, n, form, before, middle, sha(output), sha(texts[r.doc_id] or ""))
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=transducer.read_ranks(transducer.default_ranks()), special_tokens={})
    for r in jobs.tokenised_documents(spark, odd).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert tuple(r) == (r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id] or ""))
