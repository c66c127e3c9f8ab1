"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

All rows are written as Parquet blocks in the order of their label and of a Hilbert curve through the components that vary
most, so that a block holds rows that lie close together.  A block's zone map gives the least and the greatest value of
each component and of the label.  Interval arithmetic turns these into bounds on an anchor's scores within the block, and
only blocks whose bounds reach the window that the anchor looks for are read: first for its positives, whose window opens at
the scores found in the anchor's own block, then for the negatives below them.  The bounds never exclude a row that
counts, so the answers are those of a full comparison.

Anchors go to the blocks in groups, and a task compares one group with a few blocks; it returns no more rows for
an anchor than the answer can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infosets.llm.columns import written
from infosets.llm.hilbert import hilbert_keys
from infosets.operators.indexing import ordered_index

# Components that shape the curve.
AXES = 15
BLOCK_ROWS = 1_024
GROUP_ANCHORS = 512
# Blocks, and zone maps, that a task compares with one group of anchors.
BLOCKS_IN_TASK = 16
ZONES_IN_TASK = 4_096

BLOCK = ("block bigint, label_low bigint, label_high bigint, low binary, high binary, ids binary, labels binary, "
         "anchors binary, vectors binary")
# The scores that matter to an anchor lie between ``low`` and ``high``.
ANCHOR = "id bigint, label bigint, vector binary, low double, high double"


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Binary values, each one or more rows of ``width`` numbers, as one matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _usable(rows: DataFrame, anchors: Column, id_col: str, vector_col: str, label_col: str, scale: float) -> DataFrame:
    """``id, label, anchor, vector`` with whole components, without rows that lack a value or have one that is not finite."""
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    wrong = F.exists(F.col(vector_col).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~wrong)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.coalesce(anchors, F.lit(False)).alias("anchor"), vector.alias("vector"))


def write_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows ``id, label, anchor, vector`` as blocks with zone maps, and the length of their vectors (shorter ones end in zeros)."""
    axes = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.coalesce(F.stddev("x"), F.lit(0.0)).alias("spread"))
    # One row for each component.
    axes = sorted(axes.collect(), key=lambda a: (-a["spread"], a["axis"]))
    width, chosen = len(axes), [a["axis"] for a in axes[:AXES]]
    low, high = (np.array([a[end] for a in axes[:AXES]], np.float64) for end in ("low", "high"))

    def key(vectors: pa.Array) -> pa.Array:
        return pa.array(hilbert_keys(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)[:, chosen], low, high))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "label_low": int(labels.min()), "label_high": int(labels.max()),
                    "low": vectors.min(0).tobytes(), "high": vectors.max(0).tobytes(),
                    "ids": ids.tobytes(), "labels": labels.tobytes(),
                    "anchors": part.column("anchor").to_numpy(zero_copy_only=False).tobytes(), "vectors": vectors.tobytes()}])
                number += 1

    if not width:
        return rows.sparkSession.createDataFrame([], BLOCK), 0
    full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = written(rows.withColumn("vector", full).withColumn("key", F.arrow_udf(key, "bigint")(full)))
    ordered = rows.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    return written(ordered.select("id", "label", "anchor", "vector").mapInArrow(pack, BLOCK)), width


def _anchors(blocks: DataFrame, width: int, positives: int) -> DataFrame:
    """``ANCHOR`` rows, each with the ``group`` of near anchors it belongs to.

    ``low`` is a score that each of the anchor's positives reaches, found within its own block.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
                vectors, at = np.frombuffer(block["vectors"], np.float64).reshape(-1, width), np.flatnonzero(np.frombuffer(block["anchors"], bool))
                others = (labels[at, None] == labels) & (ids[at, None] != ids)
                scores = -np.sort(np.where(others, -(vectors[at] @ vectors.T), np.inf), axis=1)
                yield pa.RecordBatch.from_pydict({
                    "id": ids[at], "label": labels[at], "vector": pa.array([v.tobytes() for v in vectors[at]], pa.binary()),
                    "low": scores[:, positives - 1] if len(ids) >= positives else np.full(len(at), -np.inf),
                    "high": np.full(len(at), np.inf), "block": np.full(len(at), block["block"]), "row": at})

    found = blocks.select("block", "ids", "labels", "anchors", "vectors").mapInArrow(read, f"{ANCHOR}, block bigint, row bigint")
    once = found.groupBy("id").agg(F.min(F.struct("block", "row", "label", "vector", "low", "high")).alias("a")).select("id", "a.*")
    placed = ordered_index(once, ["block", "row"], "place")
    return written(placed.withColumn("group", F.floor(F.col("place") / GROUP_ANCHORS)).drop("block", "row", "place"))


def _compared(anchors: DataFrame, blocks: DataFrame, width: int, same_label: bool,
              select: Callable[[dict, np.ndarray, np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """What ``select`` returns for each anchor, the scores and the ids of the rows in its window, best first.

    The rows have the anchor's label, or any other one.  An anchor meets its blocks in several tasks, so it gets
    the best rows of each.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def reach(group: pa.Table, zones: pa.Table) -> pa.Table:
        vectors, label = _matrix(group["vector"], width), group["label"].to_numpy()[:, None]
        low, high = _matrix(zones["zone_low"], width).T, _matrix(zones["zone_high"], width).T
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        first, last = zones["label_low"].to_numpy(), zones["label_high"].to_numpy()
        fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
        fits &= above @ high + below @ low >= group["low"].to_numpy()[:, None]
        fits &= above @ low + below @ high <= group["high"].to_numpy()[:, None]
        return zones.select(["group", "block"]).filter(pa.array(fits.any(0)))

    def compare(group: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if group.num_rows and held.num_rows:
            ids, labels = (np.frombuffer(b"".join(held[c].to_pylist()), np.int64) for c in ("ids", "labels"))
            scores = _matrix(group["vector"], width) @ _matrix(held["vectors"], width).T
            for anchor, score in zip(group.drop(["vector"]).to_pylist(), scores):
                fits = ((labels == anchor["label"]) == same_label) & (ids != anchor["id"])
                at = np.flatnonzero(fits & (score >= anchor["low"]) & (score <= anchor["high"]))
                at = at[np.lexsort((ids[at], -score[at]))]
                out += select(anchor, score[at].astype(np.int64), ids[at])
        return pa.table({n: pa.array([row[i] for row in out], pa.int64()) for i, n in enumerate(names)})

    def tiles(n: int, size: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(-(-n // size) or 1))

    n_blocks, n_groups = blocks.count(), (anchors.agg(F.max("group")).first()[0] or 0) + 1
    zones = blocks.select("block", "label_low", "label_high", F.col("low").alias("zone_low"), F.col("high").alias("zone_high"),
                          tiles(n_blocks, ZONES_IN_TASK).alias("tile"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))).alias("group"))
    everywhere = anchors.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(-(-n_blocks // ZONES_IN_TASK) - 1).cast("long"))))
    needed = written(everywhere.groupBy("group", "tile").cogroup(zones.groupBy("group", "tile"))
                     .applyInArrow(reach, "group bigint, block bigint").withColumn("tile", tiles(n_blocks, BLOCKS_IN_TASK)))
    held = blocks.select("block", "ids", "labels", "vectors").join(needed, "block")
    here = anchors.join(needed.select("group", "tile").distinct(), "group")
    here = here.toDF(*here.columns)  # new columns, since tables that are grouped together may not share any
    return here.groupBy("group", "tile").cogroup(held.groupBy("group", "tile")).applyInArrow(compare, schema)


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key by falling score and rising id, as ``best``: an array of ``lost, id``."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("lost"), "id")))
    return found.groupBy(*keys).agg(F.slice(order, 1, count).alias("best"))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
                   scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``anchors`` holds.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down; it is exact below
    2**53.  An anchor's positives are the ``positives`` best rows of its label, and each gets the ``negatives`` best rows
    of other labels that score from ``least`` to ``most`` per cent of it.  Equal scores go by the smaller id.

    Ids and labels are whole numbers.  Rows without id, label or vector and those with a component that is null or not finite
    take no part.  A shorter vector counts as if it ended in zeros.  Rows that share an id are never compared with each other, and
    one of them is the anchor.  Anchors without positives, and positives without negatives, have no rows.
    """
    blocks, width = write_blocks(_usable(rows, anchors, id_col, vector_col, label_col, scale))
    if not width:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                     "positive_score bigint, negative_score bigint")
    chosen = _anchors(blocks, width, positives)

    def nearest(anchor: dict, scores: np.ndarray, ids: np.ndarray) -> list[tuple]:
        return [(anchor["id"], score, i) for score, i in zip(scores[:positives].tolist(), ids[:positives].tolist())]

    def below(anchor: dict, scores: np.ndarray, ids: np.ndarray) -> list[tuple]:
        out = []
        for positive in anchor["best"]:
            top = -positive["lost"]
            first = int(np.searchsorted(-100 * scores, -most * top))
            out += [(anchor["id"], positive["id"], top, score, i) for score, i in
                    zip(scores[first:first + negatives].tolist(), ids[first:first + negatives].tolist()) if 100 * score >= least * top]
        return out

    near = _compared(chosen, blocks, width, True, nearest, "anchor_id bigint, score bigint, id bigint")
    near = _best(near, ["anchor_id"], positives).withColumnRenamed("anchor_id", "id")
    window = chosen.drop("low", "high").join(near, "id")
    low, high = (F.floor(-end("best.lost") * share / 100) for end, share in ((F.array_max, least), (F.array_min, most)))
    window = written(window.select("*", low.cast("double").alias("low"), (high + 1).cast("double").alias("high")))
    found = _compared(window, blocks, width, False, below,
                      "anchor_id bigint, positive_id bigint, positive_score bigint, score bigint, id bigint")
    best = _best(found, ["anchor_id", "positive_id", "positive_score"], negatives)
    return best.select("*", F.posexplode("best").alias("at", "negative")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.lost")).alias("negative_score"))
