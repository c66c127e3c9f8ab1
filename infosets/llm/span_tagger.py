"""A bidirectional LSTM over characters with conditional-random-field tags, trained and run in numpy.

Tags are O, and B and I for each kind of span.  Arrays are laid out as [time, direction, row, unit]; the second
direction reads its rows backwards, so both advance in one loop.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


def encode(text: str) -> np.ndarray:
    """Characters as numbers: ASCII as it is, then one for other letters and one for the rest; 0 is padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, np.maximum(codes, 1), np.where(codes < 0x2000, 128, 129)).astype(np.int64)


class SpanTagger:
    """The network; ``kinds`` name the spans."""

    def __init__(self, kinds: tuple[str, ...], units: int = 16, width: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        tags = 1 + 2 * len(kinds)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape)
        self.kinds, self.units, self.rng = kinds, units, rng
        self.p = {"chars": rng.normal(0, 0.5, (130, width)), "inward": draw(2, width, 4 * units),
                  "within": draw(2, units, 4 * units), "bias": np.zeros((2, 1, 4 * units)),
                  "out": draw(2 * units, tags), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        self.p["bias"][:, :, units:2 * units] = 1.0

    def _read(self, ids: np.ndarray) -> tuple[np.ndarray, dict]:
        """Tag scores [time, row, tag] of windows [row, time], and what the backward pass needs."""
        p, u = self.p, self.units
        x = np.stack((p["chars"][ids.T], p["chars"][ids.T[::-1]]), 1)
        z = x @ p["inward"] + p["bias"]
        steps, rows = ids.shape[1], ids.shape[0]
        h, c = np.zeros((steps + 1, 2, rows, u)), np.zeros((steps + 1, 2, rows, u))
        for t in range(steps):
            z[t] += h[t] @ p["within"]
            z[t, ..., :2 * u] = _sigmoid(z[t, ..., :2 * u])
            z[t, ..., 2 * u:3 * u] = np.tanh(z[t, ..., 2 * u:3 * u])
            z[t, ..., 3 * u:] = _sigmoid(z[t, ..., 3 * u:])
            c[t + 1] = z[t, ..., u:2 * u] * c[t] + z[t, ..., :u] * z[t, ..., 2 * u:3 * u]
            h[t + 1] = z[t, ..., 3 * u:] * np.tanh(c[t + 1])
        both = np.concatenate((h[1:, 0], h[:0:-1, 1]), -1)
        return both @ p["out"] + p["out_bias"], {"x": x, "z": z, "h": h, "c": c, "both": both}

    def _gradients(self, ids: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log likelihood of the gold tags [row, time]."""
        p, u = self.p, self.units
        scores, kept = self._read(ids)
        gold, (steps, rows, tags) = gold.T, scores.shape
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            forward[t] += _logsum(forward[t - 1][:, :, None] + p["moves"], 1)
        for t in range(steps - 2, -1, -1):
            backward[t] = _logsum(p["moves"] + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _logsum(forward[-1], 1)
        grad = np.eye(tags)[gold] - np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + p["moves"] + (scores + backward)[1:, :, None, :] - total[:, None, None])
        moves = -pairs.sum((0, 1))
        np.add.at(moves, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        g = {"moves": moves, "out_bias": grad.sum((0, 1)), "out": np.einsum("trf,trk->fk", kept["both"], grad)}
        back = grad @ p["out"].T
        back = np.stack((back[..., :u], back[::-1, :, u:]), 1)
        z, h, c = kept["z"], kept["h"], kept["c"]
        dz, dh, dc = np.empty_like(z), np.zeros_like(h[0]), np.zeros_like(c[0])
        for t in range(steps - 1, -1, -1):
            i, f, a, o = (z[t, ..., k * u:(k + 1) * u] for k in range(4))
            dh = dh + back[t]
            wave = np.tanh(c[t + 1])
            dc = dc + dh * o * (1 - wave**2)
            dz[t] = np.concatenate((dc * a * i * (1 - i), dc * c[t] * f * (1 - f), dc * i * (1 - a**2),
                                    dh * wave * o * (1 - o)), -1)
            dh, dc = dz[t] @ p["within"].transpose(0, 2, 1), dc * f
        g["bias"] = dz.sum((0, 2))[:, None]
        g["inward"] = np.einsum("tdre,tdrg->deg", kept["x"], dz)
        g["within"] = np.einsum("tdru,tdrg->dug", h[:-1], dz)
        dx = dz @ p["inward"].transpose(0, 2, 1)
        g["chars"] = np.zeros_like(p["chars"])
        np.add.at(g["chars"], ids.T, dx[:, 0] + dx[::-1, 1])
        return {k: v / rows for k, v in g.items()}

    def fit(self, ids: np.ndarray, gold: np.ndarray, epochs: int = 12, rows: int = 64, rate: float = 0.01, steps: int = 600) -> None:
        """Train on windows of characters and their tags, both [row, time], by Adam.

        Few windows are read in more epochs, until there are about ``steps`` updates.
        """
        epochs = max(epochs, -(-steps // -(-len(ids) // rows)))
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        n = 0
        for epoch in range(epochs):
            order = self.rng.permutation(len(ids))
            for i in range(0, len(ids), rows):
                some, n = order[i:i + rows], n + 1
                for k, g in self._gradients(ids[some], gold[some]).items():
                    g = np.clip(g, -5, 5)
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g**2
                    self.p[k] += rate * (1 - 0.9 * epoch / epochs) * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.999**n)) + 1e-8)

    def tag(self, ids: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi), [row, time]."""
        scores = self._read(ids)[0]
        came = np.zeros(scores.shape, np.int64)
        best = scores[0]
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["moves"]
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(len(best)), tags[t]]
        return tags.T

    def spans(self, tags: np.ndarray) -> list[tuple[str, int, int]]:
        """Spans (kind, start, end) of one sequence of tags."""
        out, start, kind = [], None, 0
        for i, t in enumerate([*tags.tolist(), 0]):
            if start is not None and t != 2 * kind + 2:
                out.append((self.kinds[kind], start, i))
                start = None
            if t % 2:
                start, kind = i, t // 2
        return out
