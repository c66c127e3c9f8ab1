"""Greedy rounds on rows of feature numbers, for feature lists and groups that every task can hold.

Every listed item of a row is replaced by its number once; features are numbered in item order, so the smaller number
is the smaller item.  A round is then one pass in which each task counts its rows' (group, item, pattern) cells with
numpy, and one aggregation that adds the cells up, scores the items and ranks them.  The counts of a group's winner split
its pattern totals, so the next round knows them beforehand.

What an item adds to the entropy can only fall as the prefix grows.  A round therefore counts the items that added most
when all were counted last.  Groups whose winner does not clearly beat what any other item added then are counted again
with all their items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infosets.functions.entropy import xlogx

# Items of each group that a round counts first.
TOP_ITEMS = 200
# Cells that a task gathers before it passes them on.
CELLS_MAX = 1 << 20


def _rounded(x: float) -> Decimal:
    """``x`` to 9 decimals, as Spark rounds."""
    return Decimal(repr(float(x))).quantize(Decimal("1e-9"), ROUND_HALF_UP)


@dataclass
class Group:
    """A group's greedy state.  ``totals`` holds its rows for each pattern of the prefix, ``rest`` what uncounted items add at most."""

    gid: int
    n: int
    k: int
    first: int      # its features have the numbers from first to last - 1
    last: int
    totals: np.ndarray
    prefix: list[int] = field(default_factory=list)
    ents: list[float] = field(default_factory=list)
    top: list[int] | None = None
    rest: float = 0.0

    @property
    def entropy(self) -> float:
        return self.ents[-1] if self.ents else 0.0

    def add(self, item: int, entropy: float, cells: list | None) -> None:
        """Add an item that the rows of ``cells`` (pattern, number of rows) hold."""
        held = np.zeros_like(self.totals)
        for pattern, n in cells or ():
            held[pattern] = n
        self.totals = np.concatenate([self.totals - held, held])
        self.prefix.append(item)
        self.ents.append(entropy)

    def take(self, best: tuple | None) -> None:
        """Add the best item that occurs (``item, entropy, cells``), or the smallest other feature where that adds nothing."""
        unused = next((i for i in range(self.first, self.last) if i not in self.prefix), None)
        if best and (_rounded(best[1]) > _rounded(self.entropy) or unused is None or best[0] <= unused):
            self.add(*best)
        else:
            self.add(unused, self.entropy, None)


def number_items(rows: DataFrame, lists: dict[int, pa.Array], list_of: dict[int, int]) -> DataFrame:
    """``_gid`` and the numbers of each row's listed items.

    ``lists`` holds the sorted features of every list, numbered on from one list to the next; ``list_of`` names each group's list.
    """
    known = rows.sparkSession.sparkContext.broadcast((lists, list_of))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, list_of = known.value
        for batch in batches:
            gids, items = batch.column(0), batch.column(1)
            lengths = pc.fill_null(pc.list_value_length(items), 0).to_numpy(zero_copy_only=False)
            values, row = items.flatten(), np.repeat(np.arange(len(lengths)), lengths)
            key = np.array([list_of.get(g, -1) for g in gids.to_pylist()], dtype=np.int64)[row]
            numbers, start = np.full(len(row), -1, dtype=np.int32), 0
            for name, features in lists.items():
                mine = np.flatnonzero(key == name)
                if len(mine):
                    part = values if len(mine) == len(row) else values.take(pa.array(mine))
                    found = pc.fill_null(pc.index_in(part, value_set=features.cast(part.type)), -1).to_numpy(zero_copy_only=False)
                    numbers[mine] = np.where(found < 0, -1, found + start)
                start += len(features)
            listed = numbers >= 0
            ends = np.cumsum(np.bincount(row[listed], minlength=len(lengths)))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays([gids, pa.ListArray.from_arrays(offsets, pa.array(numbers[listed]))], ["_gid", "numbers"])

    return rows.select("_gid", "items").mapInArrow(number, "_gid long, numbers array<int>")


def _cells(rows: DataFrame, groups: list[Group], n_features: int, only_top: bool) -> DataFrame:
    """Cells ``slot, item, pattern, c, n``: of the ``c`` rows with a pattern, ``n`` hold the item; a cell may come in parts."""
    size = len(groups[0].prefix)
    gids = np.array([g.gid for g in groups])
    prefixes = np.array([g.prefix for g in groups], dtype=np.int64).reshape(len(groups), size)
    totals = np.concatenate([g.totals for g in groups])
    only = np.concatenate([np.array(g.top, dtype=np.int64) + i * n_features for i, g in enumerate(groups)]) if only_top else None
    known = rows.sparkSession.sparkContext.broadcast((gids, prefixes, totals, only))

    def batch_of(cells: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        key, pattern = cells >> size, cells & ((1 << size) - 1)
        slot = key // n_features
        return pa.RecordBatch.from_arrays(
            [pa.array(slot), pa.array(key % n_features), pa.array(pattern), pa.array(totals[(slot << size) + pattern]), pa.array(counts)],
            ["slot", "item", "pattern", "c", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gids, prefixes, totals, only = known.value
        cells, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            gid = batch.column(0).to_numpy(zero_copy_only=False)
            slot = np.minimum(np.searchsorted(gids, gid), len(gids) - 1)
            item = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(len(gid)), batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            pattern, held = np.zeros(len(gid), np.int64), np.zeros(len(item), bool)
            for j in range(size):
                hit = item == prefixes[slot, j][row]
                pattern[row[hit]] |= 1 << j
                held |= hit
            key = slot[row] * n_features + item
            use = ~held & (gids[slot] == gid)[row]
            if only is not None:
                use &= np.isin(key, only)
            new, n = np.unique((key[use] << size) + pattern[row[use]], return_counts=True)
            cells, at = np.unique(np.concatenate([cells, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(cells)).astype(np.int64)
            if len(cells) > CELLS_MAX:
                yield batch_of(cells, counts, totals)
                cells, counts = cells[:0], counts[:0]
        yield batch_of(cells, counts, totals)

    return rows.mapInArrow(count, "slot long, item long, pattern long, c long, n long")


def _best(rows: DataFrame, groups: list[Group], n_features: int, only_top: bool) -> list[list]:
    """For each group its best items as ``item, entropy, cells``, in order: one, or those to count next and one more."""
    # Brought together by item, the cells are added up and scored without being moved again.
    cells = _cells(rows, groups, n_features, only_top).repartition("slot", "item") \
        .groupBy("slot", "item", "pattern", "c").agg(F.sum("n").alias("n"))
    term = xlogx(F.col("c")) - xlogx(F.col("n")) - xlogx(F.col("c") - F.col("n"))
    gains = cells.groupBy("slot", "item").agg(F.sum(term).alias("gain"), F.collect_list(F.struct("pattern", "n")).alias("cells"))
    order, n = [F.round("entropy", 9).desc(), F.col("item")], 1 if only_top else TOP_ITEMS + 1
    entropy = (F.col("h") + F.greatest("gain", F.lit(0.0)) / F.col("rows")).alias("entropy")
    if len(groups) == 1:
        gains = gains.withColumns({"h": F.lit(groups[0].entropy), "rows": F.lit(float(groups[0].n))})
        ranked = gains.select("slot", "item", entropy, "cells").orderBy(*order).limit(n)
    else:
        state = pa.table({"slot": pa.array(range(len(groups)), pa.int64()), "rows": pa.array([float(g.n) for g in groups]),
                          "h": pa.array([g.entropy for g in groups])})
        scored = gains.join(F.broadcast(rows.sparkSession.createDataFrame(state)), "slot").select("slot", "item", entropy, "cells")
        ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("slot").orderBy(*order))).where(F.col("rank") <= n) \
            .select("slot", "item", "entropy", F.when(F.col("rank") == 1, F.col("cells")).alias("cells"))
    found: list[list] = [[] for _ in groups]
    for r in ranked.collect():
        found[r["slot"]].append((r["item"], r["entropy"], r["cells"]))
    return [sorted(best, key=lambda b: (-_rounded(b[1]), b[0])) for best in found]


def mine(rows: DataFrame, groups: list[Group], n_features: int) -> None:
    """Run the greedy rounds of all groups on their numbered rows (``_gid, numbers``)."""
    groups = sorted(groups, key=lambda g: g.gid)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for step in range(max((g.k for g in groups), default=0)):
            waiting = [g for g in groups if g.k > step]
            tried = [g for g in waiting if g.top]
            for g, best in zip(tried, _best(rows, tried, n_features, True) if tried else []):
                if best and _rounded(best[0][1]) > _rounded(g.entropy + g.rest):
                    g.take(best[0])
            waiting = [g for g in waiting if len(g.prefix) == step]
            for g, best in zip(waiting, _best(rows, waiting, n_features, False) if waiting else []):
                g.top = [b[0] for b in best[:TOP_ITEMS]]
                g.rest = best[TOP_ITEMS][1] - g.entropy if len(best) > TOP_ITEMS else 0.0
                g.take(best[0] if best else None)
    finally:
        rows.unpersist()
