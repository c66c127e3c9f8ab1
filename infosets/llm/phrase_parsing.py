"""Prefix-free parsing of text for finding repeated strings of 50 bytes.

The trigger of a string is the place of its smallest rolling hash over 16 bytes, so equal strings have their trigger
at the same offset wherever they occur.  Triggers cut texts into overlapping phrases: all strings with one trigger lie
within 34 bytes before and 50 bytes after it.  Sorting what lies before the triggers (the dictionary's suffixes) and
what follows them (the parse) gives two orders whose common prefixes are known; together they tell for every
string which others are equal, without a suffix array of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from infosets.llm.shingle_sets import mixed

LENGTH, GRAM = 50, 16
BEFORE = LENGTH - GRAM
# Bytes of a phrase's context row.
ROW = BEFORE + LENGTH + 2
NOBODY = np.iinfo(np.int64).max


@dataclass
class Phrases:
    """Phrases of a shard: trigger position, hash of its 16 bytes, the document, and how many bytes before the
    trigger its first and last string start."""

    trigger: np.ndarray
    gram: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Phrases:
        return Phrases(self.trigger[rows], self.gram[rows], self.doc[rows], self.first[rows], self.last[rows])


def parse(data: np.ndarray, ends: np.ndarray) -> Phrases:
    """Phrases of the documents that lie end to end in ``data``; no string crosses a document's end."""
    n = len(data) - GRAM + 1
    if n <= BEFORE:
        return Phrases(*(np.zeros(0, np.int64) for _ in range(5)))
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()
    gram = mixed(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + mixed(eight[8:8 + n]))
    bits = np.uint64(n.bit_length())
    low = (gram >> bits << bits) | np.arange(n, dtype=np.uint64)
    # The minimum over 35 places, from minima over 2, 4, ... 32 of them.
    size = 1
    while 2 * size <= BEFORE + 1:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (BEFORE + 1 - size)], low[BEFORE + 1 - size:])
    place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    del low, eight
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(place)]
    start = np.flatnonzero(np.arange(len(place)) + LENGTH <= ends[doc])
    if not len(start):
        return Phrases(*(np.zeros(0, np.int64) for _ in range(5)))
    place, doc = place[start], doc[start]
    new = np.flatnonzero(np.diff(place, prepend=-1) != 0)
    last = np.append(new[1:], len(place)) - 1
    return Phrases(place[new], gram[place[new]].view(np.int64), doc[new], place[new] - start[new], place[new] - start[last])


def contexts(data: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Each phrase as a row of bytes around its trigger, what none of its strings covers blanked out; two more
    bytes say where its strings start."""
    at = np.arange(-BEFORE, LENGTH)
    place = phrases.trigger[:, None] + at
    inside = (at >= -phrases.first[:, None]) & (at < LENGTH - phrases.last[:, None])
    rows = np.zeros((len(place), ROW), np.uint8)
    rows[:, :-2] = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
    rows[:, -2], rows[:, -1] = phrases.first, phrases.last
    return rows


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and for each row which of them it is."""
    keys = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    kept, which = np.unique(keys, return_inverse=True)
    return kept.view(np.uint8).reshape(-1, rows.shape[1]), which


def _order(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows of bytes, and how many bytes each shares with the row before it."""
    order = np.argsort(np.ascontiguousarray(part).view(f"V{part.shape[1]}").ravel(), kind="stable")
    unequal = part[order][1:] != part[order][:-1]
    same = np.where(unequal.any(1), unequal.argmax(1), part.shape[1])
    return order, np.concatenate(([0], same))


def earliest(rows: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the strings of context rows, the smallest owner of an equal string.

    Returns runs of neighbouring strings with the same answer: the row, the first and last start before the trigger,
    and the owner.
    """
    left, left_same = _order(rows[:, :BEFORE][:, ::-1])
    right, right_same = _order(rows[:, BEFORE:-2])
    best = np.full((len(rows), BEFORE + 3), -1, np.int64)
    for before in range(BEFORE + 1):
        held = np.flatnonzero((rows[:, -2] >= before) & (rows[:, -1] <= before))
        if not len(held):
            continue
        rank = np.empty((2, len(rows)), np.int64)
        rank[0, left] = np.cumsum(left_same < before)
        rank[1, right] = np.cumsum(right_same < LENGTH - before)
        _, string = np.unique(rank[0, held] * (len(rows) + 1) + rank[1, held], return_inverse=True)
        least = np.full(string.max() + 1, NOBODY)
        np.minimum.at(least, string, owner[held])
        best[held, before + 1] = least[string]
    row, edge = np.nonzero(best[:, 1:] != best[:, :-1])
    value = best[row, edge + 1]
    starts = value >= 0
    end = np.append(edge[1:], 0)[starts] - 1
    return row[starts], edge[starts], end, value[starts]
