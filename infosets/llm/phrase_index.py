"""A full-text (FM) index over the words of one shard of documents, searched for many phrases at once.

The index holds the Burrows-Wheeler transform of the shard's words in a wavelet matrix.  A phrase is
found from its last word to its first, with two rank queries a word, and its occurrences are located
by stepping back to the next sampled suffix position.  All phrases advance together in numpy arrays.
"""

from __future__ import annotations

import numpy as np

END, BREAK, FIRST_WORD = 0, 1, 2
SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the text's suffixes in lexicographic order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-step or None] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class WaveletMatrix:
    """Rank queries over a sequence of small integers: one row of running bit counts for each bit."""

    def __init__(self, symbols: np.ndarray):
        self.bits = range(int(symbols.max()).bit_length() - 1, -1, -1)
        self.ones, self.zeros = [], []
        for b in self.bits:
            bit = (symbols >> b & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        start = np.zeros_like(end)
        for b, ones, zeros in zip(self.bits, self.ones, self.zeros):
            bit = (symbol >> b & 1).astype(bool)
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start


class PhraseIndex:
    """FM-index of ``words``, numbers from ``FIRST_WORD`` with ``BREAK`` where no phrase may cross."""

    def __init__(self, words: np.ndarray):
        text = np.append(words, END)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1
        self.top = len(self.before) - 2

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of one length: the phrase's row and the position, once each."""
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        alive = np.flatnonzero((phrases <= self.top).all(axis=1))
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[alive, column]
            lo[alive] = self.before[word] + self.tree.rank(word, lo[alive])
            hi[alive] = self.before[word] + self.tree.rank(word, hi[alive])
            alive = alive[lo[alive] < hi[alive]]
        count = (hi - lo)[alive]
        which = np.repeat(alive, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(lo[alive], count)
        return which, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order: step back until a sampled position."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        open_ = np.flatnonzero(~self.sampled[row])
        while len(open_):
            word = self.last[row[open_]]
            row[open_] = self.before[word] + self.tree.rank(word, row[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[row[open_]]]
        return self.samples[self.sample_at[row]] + steps
