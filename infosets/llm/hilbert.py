"""Order of points along a Hilbert curve, so that near points mostly get near keys."""

from __future__ import annotations

import numpy as np

KEY_BITS = 60


def hilbert_keys(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The place of each point (a row) on the curve through the box from ``low`` to ``high``, as ``int64``.

    Every axis is cut into equal steps, as many as the key's bits allow.
    """
    axes = points.shape[1]
    bits = max(KEY_BITS // max(axes, 1), 1)
    steps = (points - low) / np.maximum(high - low, 1) * ((1 << bits) - 1)
    x = np.clip(steps, 0, (1 << bits) - 1).astype(np.int64).T.copy()
    # From the finest square to the whole: turn and mirror each part of the curve into place.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(axes):
            mirrored = (x[axis] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(mirrored, below, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key
