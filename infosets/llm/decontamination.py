"""Benchmark decontamination: find the passages that documents share with test items.

Each shard of documents gets an index of its words, which is searched for every window of ten words of
every item; overlapping finds merge into removal spans.  Test items travel to the documents in blocks of
bounded size, so the documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.phrase_index import BREAK, FIRST_WORD, PhraseIndex
from infosets.llm.shards import in_shards
from infosets.session import table

# Words are digits, letters and all characters beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
# Characters of test items that one pass over the documents carries to every task.
BLOCK_CHARS = 4 << 20
# Text that one index covers.
SHARD_BYTES = 4 << 20

FOUND = "struct<n_words:int,spans:array<struct<start:int,end:int>>,items:array<string>>"


class Phrases:
    """The windows of a block of test items as numbered words."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + FIRST_WORD) for w in WORD.findall(text.encode().lower())]
            for i in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                windows[tuple(words[i:i + WINDOW])].add(item)
        by_length = defaultdict(list)
        for window in windows:
            by_length[len(window)].append(window)
        self.by_length = {n: np.array(w) for n, w in by_length.items()}
        self.items = {n: [sorted(windows[x]) for x in w] for n, w in by_length.items()}


def search_shard(texts: list[bytes | None], phrases: Phrases) -> tuple[list[int], dict[int, list], dict[int, set]]:
    """Words of each text, and by text the word spans that windows cover and the items they come from."""
    number, counts, runs = phrases.numbers.get, [], []
    for text in texts:
        words = WORD.findall(text.lower()) if text else []
        counts.append(len(words))
        runs.append(np.fromiter((number(w, BREAK) for w in words), np.int64, len(words)))
        runs.append(np.array([BREAK]))
    words = np.concatenate(runs)
    # A window consists of known words, so shorter runs of known words cannot hold one and stay out of the index.
    edge = np.flatnonzero(np.diff(np.concatenate(([False], words != BREAK, [False])).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    long = end - start >= min(phrases.by_length, default=1)
    start, end = start[long], end[long]
    spans, items = defaultdict(list), defaultdict(set)
    if not len(start) or not phrases.by_length:
        return counts, spans, items
    size = end - start + 1  # with the break behind it
    at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
    index = PhraseIndex(words[at])
    first = np.cumsum([0, *counts]) + np.arange(len(counts) + 1)
    for length, windows in phrases.by_length.items():
        which, where = index.find(windows)
        where = at[where]
        doc = np.searchsorted(first, where, "right") - 1
        for w, d, p in zip(which.tolist(), doc.tolist(), (where - first[doc]).tolist()):
            spans[d].append((p, p + length))
            items[d].update(phrases.items[length][w])
    return counts, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def benchmark_passages(items: DataFrame, text: Column) -> Column:
    """``n_words`` of a text, the ``spans`` (of words, end exclusive) that items cover, and these ``items``.

    ``items`` has ``item_id`` and ``text``; items shorter than ten words are one window, and items without words or id
    are ignored.  Null texts have no words.  Items beyond the size of a block are searched for in further passes.
    """
    items = items.select(F.col("item_id").cast("string"), "text").dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        search = _searcher(items.sparkSession.sparkContext.broadcast([tuple(r) for r in part]))
        found = F.arrow_udf(search, FOUND)(text, found)
    return found


def find_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the fields of ``benchmark_passages`` to the documents; existing columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    found = docs.select(F.struct(*own).alias("row"), benchmark_passages(items, F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")


def _searcher(items: Broadcast) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """The search for one block of items, joined with what the blocks before it found."""
    built = []

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not built:
            built.append(Phrases(items.value))
        counts, spans, names = search_shard(texts.cast(pa.binary()).to_pylist(), built[0])
        out = []
        for d, (count, before) in enumerate(zip(counts, earlier.to_pylist())):
            before = before or {"spans": [], "items": []}
            covered = merged([(x["start"], x["end"]) for x in before["spans"]] + spans.get(d, []))
            out.append({"n_words": count, "spans": [{"start": a, "end": b} for a, b in covered],
                        "items": sorted({*before["items"], *names.get(d, ())})})
        return pa.array(out, earlier.type)

    def searched(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return in_shards(search, SHARD_BYTES)(texts, earlier)

    return searched


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
