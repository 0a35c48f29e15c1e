"""The document operators on small made-up rows: brute-force versions, exact round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketprep.llm import contamination, jaccard, jobs, language, licenses, neighbours, packing, passages, pseudonyms, shards, toxicity

SCHEMA = "doc_id long, text string, n_words string, score string"  # the last two clash with outputs
WORDS = [a + b for a in "bcdfgklm" for b in ("a", "e", "io", "ö")]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, a common passage, repeated rows and odd rows."""
    draw = random.Random(3)

    def text(n):
        return " ".join(draw.choice(WORDS) for _ in range(n))

    shared, rows = text(50), []
    for i in range(60):
        own = text(draw.choice([3, 20, 60, 150]))
        rows.append((i, own if i % 5 else f"{own}\n{shared} {text(9)}"))
        if i % 4 == 0:
            words = own.split()
            words[draw.randrange(len(words))] = "other"
            rows.append((100 + i, " ".join(words)))
        if i % 6 == 0:
            rows.append((200 + i, own.upper() if i % 12 else own))
    odd = [(300, None), (301, ""), (302, " \n\t"), (303, "x"), (304, "y" * 5000), (305, "12 34"), (305, "12 34"), (306, " é")]
    return spark.createDataFrame([(*r, "a", "b") for r in rows + odd], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, size, percent):
    rows = [(r.doc_id, words(lower(r.text))) for r in docs.collect()]
    sets = [{tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set() for _, w in rows]
    root, links = list(range(len(rows))), Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links.update((a, b))
            root = [root[a] if r == root[b] else r for r in root]
    least = defaultdict(lambda: 10**9)
    for k, (i, _) in enumerate(rows):
        least[root[k]] = min(least[root[k]], i)
    expected = sorted((i, len(sets[k]), least[root[k]], links[k]) for k, (i, _) in enumerate(rows))
    assert sorted(tuple(r) for r in jaccard.near_duplicates(docs, shingle=size, percent=percent).collect()) == expected


def test_sets_in_blocks_are_all_compared(docs, monkeypatch):
    whole = sorted(jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 2)
    assert sorted(jaccard.near_duplicates(docs).collect()) == whole


@pytest.mark.parametrize("rows", [3, 1000])
def test_all_links_of_a_group_are_counted(spark, monkeypatch, rows):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", rows)
    base = [f"w{k}" for k in range(200)]
    texts = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 200, 15)]  # some pairs are similar, others are not
    texts += [" ".join(base[:-k]) for k in range(1, 30, 3)] + texts[:3]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    expected = {i: sum(100 * len(a & b) >= 94 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    found = jaccard.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), percent=94)
    assert {r.doc_id: r.n_links for r in found.collect()} == expected and len(set(expected.values())) > 2


def test_benchmark_search_equals_plain_search(spark, docs):
    texts = [r.text for r in docs.collect()]
    items = [(1, texts[0]), (1, texts[0]), (2, texts[3] + " " + texts[4]), (3, "X"), (4, ""), (5, None), (None, "12, 34")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = []
    for r in docs.collect():
        own, hit, found = words(lower(r.text), pattern), set(), set()
        for i, item in items:
            item = words(lower(item), pattern)
            n = min(len(item), 10)
            for a, b in itertools.product(range(len(item) - n + 1) if n else (), range(len(own) - n + 1)):
                if item[a : a + n] == own[b : b + n]:
                    hit |= set(range(b, b + n))
                    found |= {str(i)} - {"None"}
        expected.append((r.doc_id, len(own), len(hit), sorted(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BLOCK_BYTES, 200):
        found = contamination.find_benchmark_passages(docs, benchmark, block_bytes=size).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.hit_words, sorted(r.item_ids)) for r in found) == sorted(expected)


@pytest.mark.parametrize("frequent", [0, 20_000])
def test_repeated_passages_equal_window_counts(docs, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    counts = Counter(tuple(w[k : k + 35]) for _, w in rows for k in range(len(w) - 34))
    expected = []
    for i, w in rows:
        gone = {j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    found = passages.remove_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed")
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_pseudonyms_are_valid_linked_and_leave_the_rest(spark, docs):
    for size in (1, 2, 7, 1000):
        assert sorted(pseudonyms.permute(k, size, b"k", "t") for k in range(size)) == list(range(size))
    text = 'Card 4539578763621486, again 4539-5787-6362-1486, not 4539578763621487. Born 1980-02-29 (29.02.1980), not 1981-02-29. a.b@mail.example.com'
    row = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    cards = re.findall(r"\d{16}|(?:\d{4}-){3}\d{4}", row.text)
    assert cards[0] == cards[1].replace("-", "") != "4539578763621486" and pseudonyms.luhn(cards[0][:-1]) == int(cards[0][-1])
    assert "4539578763621487" in row.text and "1981-02-29" in row.text and "a.b@mail" not in row.text and "1980" not in row.text
    born = re.search(r"Born (\d+)-(\d+)-(\d+) \((\d+)\.(\d+)\.(\d+)\)", row.text).groups()
    assert born[:3] == born[:2:-1]
    assert Counter(r.kind for r in row.replaced) == {"card": 2, "date": 2, "email": 1}
    assert sorted(pseudonyms.pseudonymise(docs, b"key").select("doc_id", F.coalesce("text", F.lit("-"))).collect()) == sorted(docs.select("doc_id", F.coalesce("text", F.lit("-"))).collect())


def replaced(spark, texts):
    rows = pseudonyms.pseudonymise(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), b"key").orderBy("doc_id").collect()
    return [(r.text, [m.kind for m in r.replaced]) for r in rows]


def test_numbers_beside_a_card_or_account_do_not_hide_it(spark):
    # Made-up numbers with valid check digits.
    card, spaced, account = "4539578763621486", "4539 5787 6362 1486", "ES9121000418450200051332"
    texts = [f"{c}{rest}" for c in (card, spaced) for rest in (" 123", " 12/27", " 1234 99")] + [f"7 {card}", f"{spaced} {card}", f"1980-02-29 {card}"]
    for text, (new, kinds) in zip(texts, replaced(spark, texts)):
        assert "card" in kinds and card not in new and spaced not in new, text
    texts = [f"{account} EUR", f"{account} 2024", "DE89 3704 0044 0532 0130 00 EUR", f"{account} {account}", f"{account}."]
    for text, (new, kinds) in zip(texts, replaced(spark, texts)):
        assert kinds == ["iban"] * (2 if text.count(account) == 2 else 1) and account not in new and "3704" not in new, text
    assert replaced(spark, [f"{account}X"])[0][1] == []


def test_secrets_are_found_in_all_spellings(spark):
    value = "Zx81-qLmN4pRt"  # made up
    forms = ['token="{}"', "password='{}'", '{{"api_key": "{}"}}', "api_key: {}", 'SECRET = "{}"', "password={}", "'token' : '{}'", r'{{\"token\": \"{}\"}}']
    for form, (new, kinds) in zip(forms, replaced(spark, [f.format(value) for f in forms])):
        before, after = form.format("|").split("|")
        assert kinds == ["secret"] and value not in new and new.startswith(before) and new.endswith(after) and len(new) == len(before + value + after), form


def test_a_text_larger_than_a_share_keeps_one_shard(spark):
    rows = [(k, "the same words again" if k % 3 == 0 else f"text {k:015d}") for k in range(3000)]
    found = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    same = {r.shard for r in found if r.doc_id % 3 == 0}
    others = Counter(r.shard for r in found if r.doc_id % 3)
    assert len(same) == 1 and not same & set(others)
    assert len(others) == 7 and max(others.values()) - min(others.values()) <= 3


def test_shards_are_even_gapless_and_keep_equal_texts(docs):
    rows = shards.shard_documents(docs, shards=4).collect()
    size, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[r.text].add(r.shard)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.05 * min(size.values()) and all(len(s) == 1 for s in groups.values())


def test_best_fit_equals_a_plain_search():
    draw = random.Random(5)
    sizes = [draw.randrange(1, 60) for _ in range(300)]
    rooms, expected = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [room for room in rooms if room >= sizes[i]]
        expected[i] = rooms.index(min(fits)) if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[expected[i]] -= sizes[i]
    filled = Counter()
    for size, number in zip(sizes, shards.pack_items(sizes, 100)):
        filled[number] += size
    assert sorted(filled.values()) == sorted(100 - room for room in rooms)


def test_packed_sequences_are_gapless_and_few(spark):
    draw = np.random.default_rng(2)
    lengths = [*draw.integers(1, 1025, 30_000).tolist(), 7, 7, 7]
    pieces = spark.createDataFrame([(k // 2, n) for k, n in enumerate(lengths)], "doc_id long, length long")
    filled = defaultdict(list)
    for r in packing.pack(pieces, ["doc_id"]).collect():
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 1024
    assert sum(map(len, filled.values())) == len(lengths) and len(filled) <= 1.02 * sum(lengths) / 1024 + 1


def test_tokens_equal_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    for r in packing.token_pieces(docs, packing.default_tokenizer(), sequence=50, with_ids=True).collect():
        assert [x for p in r.pieces for x in p.ids] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == 50 for p in r.pieces[1:]) and 1 <= r.pieces[0].length <= 50


@pytest.mark.parametrize("rows", [3, 40_000])
def test_vector_search_equals_brute_force(spark, rows):
    draw = np.random.default_rng(4)
    data = [(i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((120, 6)).round(1))]
    data += [(200 + i, data[0][1]) for i in range(8)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6)]
    vectors = neighbours.quantised(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in data[:128]}
    expected = []
    for q in range(0, 128, 10):
        if q in whole:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = neighbours.top_partners(vectors, vectors.where("id % 10 = 0 and id < 128"), 5, query_rows=rows, data_rows=10 * rows)
    assert sorted(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("rows", [3, 40_000])
def test_vector_search_tells_rows_of_one_id_apart(spark, rows):
    draw = np.random.default_rng(6)
    data = [(i, [int(x) for x in v]) for i, v in enumerate(draw.integers(-99, 99, (60, 4)))]
    data += [data[0]] * 7 + [data[10], (10, data[11][1]), (20, [90, 90, 90, 90])]
    expected = []
    for a, (q, v) in enumerate(data):
        if q % 10 == 0:
            best = sorted((-int(np.dot(v, w)), i) for b, (i, w) in enumerate(data) if a != b)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    vectors = spark.createDataFrame(data, "id long, vector array<long>")
    found = neighbours.top_partners(vectors, vectors.where("id % 10 = 0"), 5, query_rows=rows, data_rows=10 * rows)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_license_notices_are_found_in_any_place(spark):
    texts = [f"{'word ' * n}{notice} more of it" for n in range(9) for _, notice in licenses.TEMPLATES]
    found = licenses.find_licenses(spark.createDataFrame([*enumerate(texts), (999, "license under the sea"), (998, None), (997, "")], "doc_id long, text string"))
    got = {(r.doc_id, r.license) for r in found.collect()}
    assert {(k, licenses.TEMPLATES[k % len(licenses.TEMPLATES)][0]) for k in range(len(texts))} == got


def test_related_licenses_are_not_taken_for_each_other(spark):
    cc = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published"
    cases = [(cc.format("NonCommercial"), {"CC-BY-NC-4.0"}), (cc.format("ShareAlike"), {"CC-BY-SA-4.0"}), (cc.format("Other"), set()),
             ("It is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
             ("It is licensed under the GNU General Public License, version 1.", set()),
             ("This program is free software: " + gnu.format("Affero"), {"AGPL"}), ("This program is free software: " + gnu.format("Lesser"), {"LGPL"})]
    found = licenses.find_licenses(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(cases))] == [names for _, names in cases]


def test_languages_and_toxicity_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in rows) >= 0.97 * len(rows)
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in jobs.toxic_documents(spark, sf001).collect() if r.held_out and r.doc_id in toxic]
    pairs = [(a.score > b.score) for a in rows for b in rows if toxic[a.doc_id] > toxic[b.doc_id]]
    assert np.mean(pairs) > 0.85


def test_toxicity_reads_every_character_of_texts_without_spaces():
    net, draw = toxicity.ToxicityNet(), np.random.default_rng(1)
    net.p["run"][:] = draw.standard_normal(net.p["run"].shape) / 8
    text = "".join(chr(0x4E00 + int(k)) for k in draw.integers(0, 5000, 300))  # random characters, made up
    changed = [text[:k] + "\u3042" + text[k + 1 :] for k in range(len(text))]
    scores = net.score(pa.array([text, *changed]))
    assert (scores[1:] != scores[0]).all()


def test_models_and_operators_take_odd_and_empty_tables(spark, docs, empty):
    model, net = language.learn_languages(docs.withColumn("lang", F.lit(None).cast("string"))), toxicity.constant(0)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert found[300] == found[302] == found[305] == "und" and found[303] == "mis"
    assert toxicity.score_toxicity(docs, net).where("score between 0 and 1").count() == docs.count()
    benchmark = empty.select(F.col("doc_id").alias("item_id"), "text")
    assert contamination.find_benchmark_passages(docs, benchmark).where("n_hit = 0").count() == docs.count()
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    for result in (jaccard.near_duplicates(empty), passages.remove_repeated_passages(empty), contamination.find_benchmark_passages(empty, benchmark),
                   pseudonyms.pseudonymise(empty, b"k"), shards.shard_documents(empty), language.identify_languages(empty, model),
                   toxicity.score_toxicity(empty, net), licenses.find_licenses(empty), neighbours.top_partners(vectors, vectors, 5),
                   packing.pack(spark.createDataFrame([], "doc_id long, length long"), ["doc_id"])):
        assert result.count() == 0
