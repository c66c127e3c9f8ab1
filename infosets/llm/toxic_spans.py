"""A linear-chain conditional random field over the words of a text, with tags clean (0) and toxic (1).

Nearly all words carry no feature, so their factor is the same everywhere.  A run of m such words is the
m-th power of one 2x2 matrix, taken in closed form; a text of any length then costs as many steps as it has
words with features, and the result is that of the full chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6, 7)
SEGMENT = 32


def word_features(word: str) -> list[str]:
    """The word itself and its first characters, which stems of derived words share."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]


def _logsum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


def _chain(unary: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages and log partition of sequences ``[n, t, 2]``; ``steps`` is
    ``[n, t, 2, 2]``, the log transition into each word."""
    n, t, _ = unary.shape
    forward, backward = np.empty_like(unary), np.zeros_like(unary)
    forward[:, 0] = unary[:, 0]
    for i in range(1, t):
        forward[:, i] = unary[:, i] + _logsum(forward[:, i - 1, :, None] + steps[:, i], 1)
    for i in range(t - 2, -1, -1):
        backward[:, i] = _logsum(steps[:, i + 1] + (unary[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
    return forward, backward, _logsum(forward[:, -1], 1)


class ToxicTagger:
    """Weights: one for each feature, a bias for the toxic tag, and the transitions between tags."""

    def __init__(self, features: Iterable[str]):
        self.weights = dict.fromkeys(features, 0.0)
        self.bias, self.moves = -4.0, np.zeros((2, 2))
        self.grade = np.array([0.0, 1.0, 0.0, 0.0])

    def word_weight(self, word: str) -> float:
        """What the word adds for the toxic tag, the bias apart."""
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def fit(self, texts: list[list[str]], tags: list[list[int]], rounds: int = 150, rate: float = 0.3,
            shrink: float = 1e-3) -> None:
        """Maximum likelihood by Adam over segments of the tagged word lists, the last of each filled up.

        Filling has the tag -1 and no part in the likelihood.
        """
        names = list(self.weights)
        number = {f: i + 1 for i, f in enumerate(names)}
        width = 1 + len(PREFIXES)
        ids, gold = [], []
        for words, tag in zip(texts, tags):
            for i in range(0, len(words), SEGMENT):
                some = [([number.get(f, 0) for f in word_features(w)] + [0] * width)[:width] for w in words[i:i + SEGMENT]]
                ids.append(some + [[0] * width] * (SEGMENT - len(some)))
                gold.append(tag[i:i + SEGMENT] + [-1] * (SEGMENT - len(some)))
        if not ids:
            return
        # Segments without any feature are alike but for their number.
        rows, times = np.unique(np.hstack((np.array(ids).reshape(len(ids), -1), np.array(gold))), axis=0, return_counts=True)
        ids, gold = rows[:, :SEGMENT * width].reshape(-1, SEGMENT, width), rows[:, SEGMENT * width:]
        real = gold >= 0
        linked = times[:, None] * real[:, 1:]
        gold = np.where(real, gold, 0)
        w = np.zeros(len(names) + 6)  # 0: no feature; the last five: bias and transitions
        w[-5] = self.bias
        mean, square = np.zeros_like(w), np.zeros_like(w)
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), linked.ravel())
        for k in range(1, rounds + 1):
            toxic = np.where(real, w[ids].sum(-1) + w[-5], 0.0)
            unary = np.stack((np.zeros_like(toxic), toxic), -1)
            moves = w[-4:].reshape(2, 2)
            steps = np.where(real[..., None, None], moves, -np.log(2))
            forward, backward, total = _chain(unary, steps)
            found = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
            missed = (gold - found) * real * times[:, None]
            grad = np.bincount(ids.ravel(), np.repeat(missed.ravel(), width), len(w))
            grad[-5] = missed.sum()
            both = np.exp(forward[:, :-1, :, None] + moves + (unary + backward)[:, 1:, None, :] - total[:, None, None, None])
            grad[-4:] = (pairs - (both * linked[..., None, None]).sum((0, 1))).ravel()
            grad = (grad - shrink * w) / times.sum()
            grad[0] = 0
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
            w += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
        self.weights = {f: float(x) for f, x in zip(names, w[1:]) if abs(x) > 1e-6}
        self.bias, self.moves = float(w[-5]), w[-4:].reshape(2, 2).copy()

    def _runs(self, length: np.ndarray) -> np.ndarray:
        """Log weight of passing ``length`` words without features and moving on to the next word's tag."""
        values, vectors = np.linalg.eig(np.exp(self.moves + np.array([0.0, self.bias])))
        inverse = np.linalg.inv(vectors)
        big = int(np.argmax(values))
        parts = [np.outer(vectors[:, i], inverse[i]) for i in (big, 1 - big)]
        rest = (values[1 - big] / values[big]) ** length
        power = (parts[0] + rest[:, None, None] * parts[1]) @ np.exp(self.moves)
        return np.log(np.maximum(power, 1e-300)) + (length * np.log(values[big]))[:, None, None]

    def _edges(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log weight of the words before the first and after the last word with features, by its tag."""
        plain = np.array([0.0, self.bias])
        start = _logsum(plain[None, :, None] + self._runs(np.maximum(before - 1, 0)), 1)
        end = _logsum(self._runs(np.maximum(after - 1, 0)) + plain, 2)
        return np.where((before == 0)[:, None], 0.0, start), np.where((after == 0)[:, None], 0.0, end)

    def marginals(self, places: list[np.ndarray], weights: list[np.ndarray], sizes: list[int]) -> list[np.ndarray]:
        """P(toxic) of the words with features, given their positions and weights and the words in each text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(places)
        todo = sorted((i for i, p in enumerate(places) if len(p)), key=lambda i: len(places[i]))
        while todo:
            # Texts with similar numbers of such words advance together, shorter ones padded in front.
            most = len(places[todo[-1]])
            group = [i for i in todo if 2 * len(places[i]) > most]
            todo = todo[:len(todo) - len(group)]
            unary, gaps = np.zeros((len(group), most, 2)), np.zeros((len(group), most))
            pad = np.array([most - len(places[i]) for i in group])
            for row, i in enumerate(group):
                unary[row, pad[row]:, 1] = weights[i] + self.bias
                gaps[row, pad[row]:] = np.diff(places[i], prepend=-1) - 1
            rows = np.arange(len(group))
            start, end = self._edges(gaps[rows, pad], np.array([sizes[i] - 1 - places[i][-1] for i in group]))
            unary[rows, pad] += start
            unary[:, -1] += end
            steps = self._runs(gaps.ravel()).reshape(len(group), most, 2, 2)
            steps[np.arange(most) <= pad[:, None]] = -np.log(2)
            forward, backward, total = _chain(unary, steps)
            p = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
            for row, i in enumerate(group):
                out[i] = np.clip(p[row, pad[row]:], 0.0, 1.0)
        return out

    def document_scores(self, marginals: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        """Probability that each text is toxic, from its words' marginals; 0 if it has no such word."""
        found = np.array([len(m) > 0 for m in marginals], bool)
        return np.where(found, 1 / (1 + np.exp(-np.clip(_summary(marginals, sizes) @ self.grade, -30, 30))), 0.0)

    def fit_documents(self, marginals: list[np.ndarray], sizes: list[int], toxic: list[int], rounds: int = 25) -> None:
        """Logistic regression of the labels on the summaries of texts that have words with features."""
        rows = [i for i, m in enumerate(marginals) if len(m)]
        if len({toxic[i] for i in rows}) < 2:
            return
        x = _summary([marginals[i] for i in rows], [sizes[i] for i in rows])
        y, w = np.array([toxic[i] for i in rows]), np.zeros(x.shape[1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
        self.grade = w


def _summary(marginals: list[np.ndarray], sizes: list[int]) -> np.ndarray:
    """For each text: 1, the log odds of its surest word, the log of the expected toxic words, and that of all words."""
    top = np.clip([m.max() if len(m) else 0.0 for m in marginals], 1e-6, 1 - 1e-6)
    expected = np.array([m.sum() for m in marginals])
    return np.column_stack((np.ones(len(top)), np.log(top / (1 - top)), np.log(expected + 0.01), np.log1p(sizes)))
