"""Identify languages in two steps: first the family, then the language within it.

Both steps use linear support vector machines between pairs of classes, over hashed byte trigrams of the
whole text. Closely related languages are only ever compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import LOWER, annotate, text_bytes

FEATURES = 4096
SAMPLE = 1000  # texts learned from per language
SAMPLE_CHARS = 50_000  # longer texts are not learned from
STEPS = 80
ROWS = 256  # texts whose trigrams are counted at once
UNKNOWN = "und"  # no letters
UNLISTED = "mis"  # what all texts with letters get if no language was learned

FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky",
    "semitic": "ar he mt am",
    "indic": "hi bn ur mr pa gu ne",
    "sinitic": "zh yue",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def trigrams(column: pa.Array) -> np.ndarray:
    """A row for each text: square roots of its hashed trigram counts, scaled to length one."""
    out = np.empty((len(column), FEATURES), np.float32)
    for at in range(0, len(column), ROWS):
        out[at : at + ROWS] = _trigrams(column.slice(at, ROWS))
    return out


def _trigrams(column: pa.Array) -> np.ndarray:
    padded = pc.binary_join_element_wise(" ", pc.fill_null(column, ""), " ", "")
    data, offsets = text_bytes(padded)
    low = LOWER[data].astype(np.uint32)
    key = (low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    inside = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][inside] * FEATURES + key[inside], minlength=len(column) * FEATURES)
    out = np.sqrt(counts.reshape(-1, FEATURES), dtype=np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; y is 1 or -1, classes count alike."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32) * cost
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (1 + 2 * cost))
    for k in range(STEPS):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - rate * (ahead - 2 * ((weight * slack * y) @ x))
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    return w


class Duels:
    """One linear machine for each pair of classes; the class that wins most duels is predicted."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = np.unique(labels)
        self.pairs = np.array([*combinations(range(len(self.classes)), 2)], int).reshape(-1, 2)
        machines = []
        for a, b in self.pairs:
            rows = (labels == self.classes[a]) | (labels == self.classes[b])
            machines.append(fit_svm(x[rows], np.where(labels[rows] == self.classes[a], 1, -1).astype(np.float32)))
        self.weights = np.array(machines, np.float32).reshape(-1, x.shape[1])

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each row, and how sure its closest duel was, from 0 to 1."""
        if not len(self.pairs):
            return np.repeat(self.classes, len(x)), np.ones(len(x))
        margin = x @ self.weights.T
        chance = 1 / (1 + np.exp(-4 * margin.astype(float)))
        votes = np.zeros((len(x), len(self.classes)))
        least = np.ones((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += (margin[:, k] > 0) + 0.5 * chance[:, k] / len(self.pairs)
            votes[:, b] += (margin[:, k] <= 0) + 0.5 * (1 - chance[:, k]) / len(self.pairs)
            least[:, a] = np.minimum(least[:, a], chance[:, k])
            least[:, b] = np.minimum(least[:, b], 1 - chance[:, k])
        best = votes.argmax(1)
        return self.classes[best], least[np.arange(len(x)), best]


class LanguageModel:
    """A family machine and, for each family, the machines between its languages."""

    def __init__(self, texts: list[str], langs: list[str]):
        x, langs = trigrams(pa.array(texts, pa.string())), np.array(langs, object)
        families = np.array([FAMILY.get(code.lower().split("-")[0], code) for code in langs], object)
        self.family = Duels(x, families)
        self.within = {f: Duels(x[families == f], langs[families == f]) for f in self.family.classes}

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = trigrams(column)
        families, sure = self.family.predict(x)
        langs = np.full(len(x), UNKNOWN, object)
        for family, duels in self.within.items():
            rows = np.flatnonzero(families == family)
            langs[rows], own = duels.predict(x[rows])
            sure[rows] *= own
        lettered = has_letter(column)
        return np.where(lettered, langs, UNKNOWN), np.where(lettered, sure, 0.0)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, column[i].as_py() or ""))
    return found


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on about ``sample`` texts of each language, chosen by a hash of the text.

    Rows without language or text, and texts over SAMPLE_CHARS characters, are not learned from. Without any
    usable row the model knows one language, ``mis``.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([""], [UNLISTED])
    share = F.create_map(*(F.lit(x) for code, n in counts.items() for x in (code, min(1.0, sample / n))))
    rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).collect()
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null, empty or without a letter get ``und`` and 0. Columns with those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.Array], dict[str, pa.Array]]:
        model = shared.value

        def predict(column: pa.Array) -> dict[str, pa.Array]:
            langs, score = model.predict(column)
            return {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(score, pa.float64())}

        return predict

    return annotate(docs, text, "lang_pred string, score double", make)
