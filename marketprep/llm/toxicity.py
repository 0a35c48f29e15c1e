"""Score texts for toxicity with a small bidirectional gated recurrent network.

Each word enters as a learned vector of its own and the sum of learned vectors of its character runs, so that
forms of a known stem are understood too. The network reads overlapping windows in both directions, attention weighs the states, and a text gets the score
of its worst window. Training knows only labels of whole texts: it learns from the window that speaks most
for the label so far, first by how unevenly its words are spread over the classes, then by the network.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import LETTERS_AND_DIGITS, Words, annotate, hash_words, mix, split_words

WINDOW, STRIDE = 32, 16
UNITS = 8  # of each direction
WORD_SLOTS, RUN_SLOTS = 1 << 15, 1 << 15
RUN = 5  # bytes; a mark before the word counts as one
PIECE = 64  # bytes; longer words, as in scripts without spaces, are read in pieces
WORD_SIZE, RUN_SIZE = 4, 4
SAMPLE = 1500  # texts learned from per class
SAMPLE_CHARS = 50_000  # longer texts are not learned from
COMMON = 5  # words in fewer of these texts are known by their characters alone
ROUNDS, STEPS, BATCH = 2, 150, 128
SCORED = 20_000  # windows scored at a time
RATE, VECTOR_RATE = 0.01, 0.001


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def pieces(words: Words) -> Words:
    """The words, long ones as consecutive pieces that overlap so far that each run of bytes is whole in one."""
    step = PIECE - RUN + 1
    count = np.maximum(-(-(words.end - words.start - PIECE) // step), 0) + 1
    before = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(words.start, count) + step * (np.arange(before[-1]) - np.repeat(before[:-1], count))
    return words._replace(start=start, end=np.minimum(start + PIECE, np.repeat(words.end, count)), first=before[words.first])


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window and its text; the last window of a text ends with it, texts without words have none."""
    counts = words.counts
    number = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    return words.first[text] + np.minimum(place, np.maximum(counts[text] - WINDOW, 0)), text


class Inputs:
    """The distinct words of some texts with their slots, and windows as rows of word numbers; number 0 is no word."""

    def __init__(self, column: pa.Array):
        words = pieces(split_words(column, LETTERS_AND_DIGITS, lower=True))
        hashes, at, number = np.unique(hash_words(words), return_index=True, return_inverse=True)
        self.slots = np.concatenate([[0], 1 + (hashes % np.uint64(WORD_SLOTS - 1)).astype(np.int64)])
        length = words.end[at] - words.start[at]
        count = np.maximum(length + 2 - RUN, 1)
        self.run_word, self.run_first, self.run_count = np.repeat(np.arange(len(at)), count), np.cumsum(count) - count, count
        place = np.arange(count.sum()) - self.run_first[self.run_word]
        padded = np.concatenate([words.data, np.zeros(RUN, np.uint8)]).astype(np.uint64)
        run, start = np.zeros(len(place), np.uint64), words.start[at][self.run_word]
        for k in range(-1, RUN - 1):
            there = (place + k >= 0) & (place + k < length[self.run_word])
            run = run * np.uint64(257) + np.where(there, padded[start + np.maximum(place + k, 0) * there], np.uint64(256))
        self.runs = (mix(run) % np.uint64(RUN_SLOTS)).astype(np.int64)
        start, self.text = windows(words)
        position = start[:, None] + np.arange(WINDOW)
        inside = position < words.first[self.text + 1][:, None]
        number = np.concatenate([number + 1, [0]])
        self.windows = np.where(inside, number[np.minimum(position, len(number) - 1)], 0)


class ToxicityNet:
    """Parameters of the network, its scores and its gradients."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        size = WORD_SIZE + RUN_SIZE

        def start(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.p = {
            "word": np.zeros((WORD_SLOTS, WORD_SIZE), np.float32), "run": np.zeros((RUN_SLOTS, RUN_SIZE), np.float32),
            "input": start(2, size, 3 * UNITS, scale=size**-0.5), "state": start(2, UNITS, 3 * UNITS, scale=UNITS**-0.5),
            "bias": np.zeros((2, 1, 3 * UNITS), np.float32), "look": start(2 * UNITS, scale=0.1),
            "out": start(2 * UNITS, scale=UNITS**-0.5), "shift": np.zeros(1, np.float32),
        }

    def vectors(self, x: Inputs) -> np.ndarray:
        """The input vector of each distinct word."""
        out = np.zeros((len(x.slots), WORD_SIZE + RUN_SIZE), np.float32)
        out[:, :WORD_SIZE] = self.p["word"][x.slots]
        if len(x.run_first):
            out[1:, WORD_SIZE:] = np.add.reduceat(self.p["run"][x.runs], x.run_first)
        return out

    def run(self, x: Inputs, rows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """The log-odds of some windows, and on demand what the gradients need."""
        u, p = UNITS, self.p
        vectors = self.vectors(x)
        ahead = vectors @ p["input"] + p["bias"]  # direction, word, gates
        order = np.stack([rows.T, rows.T[::-1]])  # direction, step, window
        h = np.zeros((2, len(rows), u), np.float32)
        states, steps = np.empty((2, WINDOW, len(rows), u), np.float32), []
        for t in range(WINDOW):
            given = np.stack([ahead[0][order[0, t]], ahead[1][order[1, t]]])
            own = h @ p["state"]
            gates = _sigmoid(given[..., : 2 * u] + own[..., : 2 * u])
            z, r = gates[..., :u], gates[..., u:]
            new = np.tanh(given[..., 2 * u :] + r * own[..., 2 * u :])
            if keep:
                steps.append((h, z, r, new, own[..., 2 * u :]))
            h = new + z * (h - new)
            states[:, t] = h
        both = np.concatenate([states[0], states[1][::-1]], axis=-1)  # step, window, units
        weight = np.exp(np.clip(both @ p["look"], -30, 30))
        weight /= weight.sum(0)
        pooled = (both * weight[..., None]).sum(0)
        return pooled @ p["out"] + p["shift"], (vectors, order, steps, both, weight, pooled) if keep else ()

    def gradients(self, x: Inputs, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss of the windows."""
        u, p = UNITS, self.p
        odds, (vectors, order, steps, both, weight, pooled) = self.run(x, rows, keep=True)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        error = (_sigmoid(odds) - labels) / len(rows)
        g["out"], g["shift"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"]
        d_weight = (both * d_pooled).sum(-1)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        g["look"] = np.einsum("tb,tbu->u", d_look, both)
        d_both = weight[..., None] * d_pooled + d_look[..., None] * p["look"]
        d_states = np.stack([d_both[..., :u], d_both[::-1, :, u:]])
        d_ahead = np.zeros((2, len(vectors), 3 * u), np.float32)
        back = np.zeros_like(steps[0][0])
        for t in reversed(range(WINDOW)):
            h, z, r, new, own = steps[t]
            dh = back + d_states[:, t]
            d_new = dh * (1 - z) * (1 - new**2)
            d_gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * own * r * (1 - r)], -1)
            d_own = np.concatenate([d_gates, d_new * r], -1)
            g["state"] += h.transpose(0, 2, 1) @ d_own
            back = dh * z + d_own @ p["state"].transpose(0, 2, 1)
            for k in (0, 1):
                np.add.at(d_ahead[k], order[k, t], np.concatenate([d_gates[k], d_new[k]], -1))
        g["bias"] = d_ahead.sum(1, keepdims=True)
        g["input"] = vectors.T @ d_ahead
        d_vectors = (d_ahead @ p["input"].transpose(0, 2, 1)).sum(0)
        np.add.at(g["word"], x.slots[1:], d_vectors[1:, :WORD_SIZE])
        np.add.at(g["run"], x.runs, d_vectors[1:, WORD_SIZE:][x.run_word])
        return g

    def score(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text; 0 without words."""
        x = Inputs(column)
        out = np.zeros(len(column))
        for at in range(0, len(x.text), SCORED):
            odds = self.run(x, x.windows[at : at + SCORED])[0]
            np.maximum.at(out, x.text[at : at + SCORED], _sigmoid(odds).astype(float))
        return out


def _leaning(text: np.ndarray, item: np.ndarray, labels: np.ndarray, items: int) -> np.ndarray:
    """For each item, by how many standard errors more of the toxic than of all texts have it; 0 for rare items."""
    pair = np.unique(text * np.int64(items) + item)
    text, item = pair // items, pair % items
    bad, all_ = np.bincount(item, labels[text], items), np.bincount(item, minlength=items)
    share = labels.mean()
    return np.where(all_ < COMMON, 0, (bad - share * all_) / np.sqrt(share * (1 - share) * all_ + 1))


def train(texts: list[str], labels: list[int], seed: int = 7) -> ToxicityNet:
    """Fit the network to labelled texts with Adam."""
    net, draw = ToxicityNet(seed), np.random.default_rng(seed)
    y, x = np.array(labels, np.float32), Inputs(pa.array(texts, pa.string()))
    pair = np.unique(x.text[:, None] * np.int64(len(x.slots)) + x.windows)
    text, word = pair // len(x.slots), pair % len(x.slots)
    text, word = text[word > 0], word[word > 0]
    words = _leaning(text, x.slots[word], y, WORD_SLOTS)
    count = x.run_count[word - 1]
    own = np.repeat(x.run_first[word - 1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    runs = _leaning(np.repeat(text, count), x.runs[own], y, RUN_SLOTS)
    for name, leaning in (("word", words), ("run", runs)):
        net.p[name][:, 0] = np.clip(leaning / 5, -2, 2)
    known = {"word": (words != 0)[:, None], "run": (runs != 0)[:, None]}
    merit = words[x.slots]
    merit[1:] = np.maximum(merit[1:], np.maximum.reduceat(runs[x.runs], x.run_first)) if len(x.runs) else 0
    merit = merit[x.windows].max(1)
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    step = 0
    classes = [np.flatnonzero(y == c) for c in (0, 1)]
    for _ in range(ROUNDS):
        order = np.lexsort((merit, x.text))
        last = np.flatnonzero(np.diff(x.text[order], append=-1))
        worst = np.full(len(y), -1)
        worst[x.text[order[last]]] = order[last]
        usable = [c[worst[c] >= 0] for c in classes]
        any_clean = np.flatnonzero(y[x.text] == 0)
        if not all(map(len, usable)):
            break
        for _ in range(STEPS):
            picked = np.concatenate([worst[draw.choice(usable[1], BATCH // 2)], worst[draw.choice(usable[0], BATCH // 4)], draw.choice(any_clean, BATCH // 4)])
            rows = x.windows[picked]
            own = _subset(x, rows)
            step += 1
            for k, g in net.gradients(*own, y[x.text[picked]]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net.p[k] -= (RATE if k not in ("word", "run") else VECTOR_RATE) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            for k, mask in known.items():
                net.p[k] *= mask
        merit = np.concatenate([net.run(x, part)[0] for part in np.array_split(x.windows, len(x.windows) // 20_000 + 1)])
    return net


def _subset(x: Inputs, rows: np.ndarray) -> tuple[Inputs, np.ndarray]:
    """Only the words that some windows use, and the windows in their numbers."""
    used = np.union1d(rows, [0])
    own = object.__new__(Inputs)
    own.slots = x.slots[used]
    count = x.run_count[used[1:] - 1]
    own.run_count, own.run_first, own.run_word = count, np.cumsum(count) - count, np.repeat(np.arange(len(count)), count)
    own.runs = x.runs[np.repeat(x.run_first[used[1:] - 1] - own.run_first, count) + np.arange(count.sum())]
    return own, np.searchsorted(used, rows)


def constant(label: float) -> ToxicityNet:
    """A network that says the same of all texts."""
    net = ToxicityNet()
    net.p["out"][:], net.p["shift"][:] = 0, 8 * label - 4
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> ToxicityNet:
    """Train on about ``sample`` texts of each class, chosen by a hash of the text; equal texts count once.

    The sample is drawn from ids and hashes; only then its texts are read. Rows without text or label, and texts over
    SAMPLE_CHARS characters, are not learned from. If all labels are alike, so are the scores; without labels they are near 0.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    usable = known.join(texts.select("key", "hash"), "key")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(counts) < 2:
        return constant(float(1 in counts))
    share = F.when(F.col("label") == 1, min(1.0, sample / counts[1])).otherwise(min(1.0, sample / counts[0]))
    chosen = usable.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).groupBy("hash", "label").agg(F.min("key").alias("key"))
    rows = texts.join(F.broadcast(chosen), ["key", "hash"]).select("text", "label").distinct().orderBy("text", "label").collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(docs: DataFrame, net: ToxicityNet, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1. Texts without words get 0; a column ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def make() -> Callable[[pa.Array], dict[str, pa.Array]]:
        net = shared.value
        return lambda column: {"score": pa.array(net.score(column), pa.float64())}

    return annotate(docs, text, "score double", make)
