"""Sets of word shingles as arrays of hashes, for whole shards of texts at once."""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np

WORDS_IN_SHINGLE = 5
BASE = 0x9E3779B97F4A7C15
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, b, np.uint64))).cumprod(dtype=np.uint64)
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct 32-bit hashes of each text's shingles of five words.

    Words are runs of digits, letters and characters beyond ASCII after lower-casing A-Z.  A text of one to four
    words is one shingle; a text without words has none.
    """
    data = b" ".join(t or b"" for t in texts).lower() + b" "
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(WORD_BYTES[codes].view(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers(1 << (len(codes) - 1).bit_length() if len(codes) > 1 else 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power[:len(codes)], dtype=np.uint64)))
    word = mixed((sums[end] - sums[start]) * inverse[start])
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    bound = np.concatenate(([0], np.searchsorted(start, ends)))
    count = np.diff(bound)
    first, size = bound[:-1], np.minimum(count, WORDS_IN_SHINGLE)
    shingles = np.where(count > 0, count - size + 1, 0)
    doc = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[doc]
    value = np.zeros(len(doc), np.uint64)
    for k in range(WORDS_IN_SHINGLE):
        there = k < size[doc]
        value[there] = mixed(value[there] + word[at[there] + k] + np.uint64(k))
    keys = np.unique((doc.astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)))
    cuts = np.searchsorted(keys, np.arange(1, len(texts), dtype=np.uint64) << np.uint64(32))
    return np.split(keys.astype(np.uint32), cuts)


def set_name(values: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def sampled_tokens(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """For each non-empty set, ``samples`` independent choices of a token; equal choices are as likely as the sets
    are similar (Jaccard)."""
    flat = np.concatenate(sets).astype(np.uint64)
    first = np.cumsum([0, *map(len, sets)])[:-1]
    return np.stack([np.minimum.reduceat(mixed(flat + np.uint64((k + 1) * BASE % (1 << 64))), first)
                     for k in range(samples)], 1).view(np.int64)
