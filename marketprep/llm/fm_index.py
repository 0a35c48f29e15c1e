"""A compressed full-text index over words: wavelet bit rows under a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class Wavelet:
    """Counts how often a symbol occurs before a position, from one packed bit row for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = range(max(int(symbols.max(initial=1)).bit_length(), 1) - 1, -1, -1)
        self.rows, self.before, self.zeros = [], [], []
        for b in self.bits:
            bit = (symbols >> b & 1).astype(bool)
            row = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view("<u8")
            self.rows.append(row)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(row), dtype=np.int64)]).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for b, row, before, zeros in zip(self.bits, self.rows, self.before, self.zeros):
            word = at >> 6
            ones = before[word] + np.bitwise_count(row[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> b & 1, zeros + ones, at - ones)
        return at


class WordIndex:
    """Finds which runs of ``length`` words of the indexed passages occur more than once.

    The suffixes are sorted by their first ``length - 1`` words. That suffices: a backward step from the rows
    of such a context counts the run with one word more, and the result lies in the rows of the next context.
    """

    def __init__(self, text: np.ndarray, length: int):
        """``text``: numbered words from 1; a 0 after each passage."""
        self.length = length
        context = self._contexts(text, length - 1)
        order = np.argsort(context, kind="stable")
        groups = np.bincount(context)
        self.group = context[order]
        self.last = np.cumsum(groups)
        self.first = self.last - groups
        self.wavelet = Wavelet(text[order - 1])
        counts = np.bincount(text)
        numbers = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self.wavelet.follow(numbers, np.zeros(len(numbers), np.int64))
        self.size = len(text)

    @staticmethod
    def _contexts(text: np.ndarray, length: int) -> np.ndarray:
        """The rank of the ``length`` words from each position on, by doubling."""
        def joined(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
            return np.unique(a * (b.max() + 1) + np.roll(b, -distance), return_inverse=True)[1]

        power, width, out, covered = text, 1, np.zeros(len(text), np.int64), 0
        while True:
            if length & width:
                out, covered = joined(out, power, covered), covered + width
            if covered == length:
                return out
            power, width = joined(power, power, width), 2 * width

    def repeated(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each position of ``text``, whether the run that begins there is indexed more than once.

        All passages from ``start`` to ``end`` are read backwards side by side. They must be in the index.
        """
        out = np.zeros(len(text), bool)
        order = np.argsort(start - end, kind="stable")
        start, at = start[order], end[order].copy()
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        for step in range(1, int((at - start).max(initial=0)) + 1):
            live = int(np.searchsorted(start - end[order], -step, "right"))  # the longest come first
            start, at, order, low, high = start[:live], at[:live] - 1, order[:live], low[:live], high[:live]
            word = text[at]
            low, high = (self.wavelet.follow(word, x) + self.shift[word] for x in (low, high))
            if step >= self.length:
                out[at] = high - low > 1
                group = self.group[low]
                low, high = self.first[group], self.last[group]
        return out
