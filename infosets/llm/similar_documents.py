"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

The join follows chosen paths.  In every run each set samples a token; sets that sampled the same one stay
together, and groups that are still large split again on a further token.  Small groups are compared by
brute force.  Similar sets stay together in most runs, others almost never, and runs are repeated
until a similar pair is missed with less than the allowed probability.

Documents with equal sets form a class that takes part once.  A group that will not split because its members
are similar is compared in blocks, as many tasks as it needs.  No pair leaves its task: the results are
the number of links of each class and the edges of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import small_side, written
from infosets.llm.components import connected_components
from infosets.llm.shards import text_shards
from infosets.llm.shingle_sets import sampled_tokens, set_name, shingle_sets
from infosets.session import table

DEPTH = 3
# A group up to this size is compared by brute force; a larger one that does not split, in blocks of it.
SMALL_GROUP = 512
TASK_ROWS = 4_096
# Text that is hashed at once; its arrays of numbers take many times as much memory.
SHARD_BYTES = 256 << 10


def _runs(similarity: float, recall: float) -> int:
    """Runs after which a pair that has to survive all splits is found with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def _text_hash(text_col: str) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    """``id, text_hash, name, tokens`` by document: the name of its set (null if empty), the tokens of every run and depth."""
    texts = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    schema = texts.select("id", "text_hash", F.lit(None).cast("binary").alias("name"), F.lit(None).cast("array<bigint>").alias("tokens")).schema

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches, "text", SHARD_BYTES):
            sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
            full = [s for s in sets if len(s)]
            tokens = iter(sampled_tokens(full, runs * DEPTH) if full else ())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_hash"), pa.array([set_name(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(tokens) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["id", "text_hash", "name", "tokens"])

    return texts.mapInArrow(read, schema)


def _groups(classes: DataFrame, runs: int) -> DataFrame:
    """``name, run, path`` for the sets that are not alone at the end of their path."""
    left = classes.select("name", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).withColumn("path", F.lit(0).cast("long"))
    done = []
    for depth in range(DEPTH):
        token = F.get("tokens", F.col("run") * DEPTH + depth)
        left = written(left.withColumn("path", F.xxhash64("path", "run", token)))
        sizes = written(left.groupBy("run", "path").agg(F.count("*").alias("size")).where("size > 1"))
        # Few groups are large, so these travel to the rows; the others need one join.
        large = small_side(written(sizes.where(F.col("size") > SMALL_GROUP).select("run", "path")))
        final = left if depth == DEPTH - 1 else left.join(large, ["run", "path"], "left_anti")
        done.append(final.join(sizes, ["run", "path"]).select("name", "run", "path", "size"))
        left = left.join(large, ["run", "path"], "left_semi")
    out = done[0]
    for each in done[1:]:
        out = out.unionByName(each)
    return written(out)


def _set_table(docs: DataFrame, text_col: str) -> DataFrame:
    """``name, tokens`` of every distinct set, the tokens as bytes."""
    texts = docs.select(F.col(text_col).alias("text"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches, "text", SHARD_BYTES):
            sets = {set_name(s): s.tobytes() for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist()) if len(s)}
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pa.array(sets.values(), pa.binary())], ["name", "set"])

    return texts.mapInArrow(read, "name binary, set binary").groupBy("name").agg(F.first("set").alias("set"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(token.max(initial=-1)) + 1, 4096):
        part = (token >= first) & (token < first + 4096)
        held = np.zeros((len(sets), 4096 if len(sets) > 8 else int(token.max()) - first + 1), np.float32)
        held[owner[part], token[part] - first] = 1
        out += held @ held.T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component in a small graph."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(linked)).min(1, initial=len(linked))
        new = np.minimum(root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and forest edges within the groups of one task."""
    out = []
    for (run, _, block_a, block_b), g in rows.groupby(["run", "path", "block_a", "block_b"]):
        if len(g) < 2:
            continue
        paths = np.stack(g.paths.to_numpy())[:, :run]
        # A pair belongs to the first run in which it meets.
        fresh = np.ones((len(g), len(g)), bool)
        for p in paths.T:
            fresh &= (p[:, None] != p) | (p == 0)
        np.fill_diagonal(fresh, False)
        if block_a != block_b:
            fresh &= g.block.to_numpy()[:, None] != g.block.to_numpy()
        if not fresh.any():
            continue
        sets = [np.frombuffer(s, np.uint32) for s in g["set"]]
        size, both = np.array([len(s) for s in sets]), _overlaps(sets)
        linked = fresh & (both >= similarity * (size[:, None] + size - both) - 1e-6)
        root, some = _roots(linked), linked.any(1)
        names = g["name"].to_numpy()
        out.append(pd.DataFrame({"name": names[some], "links": (linked @ g.members.to_numpy())[some], "root": names[root[some]]}))
    return pd.concat(out) if out else pd.DataFrame({"name": [], "links": [], "root": []})


def find_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For every row: the id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose sets reach the similarity, copies included.  Rows connected by links,
    directly or through others, share the ``class_id``, the smallest id among them.  A text of fewer than five
    words is one shingle.  Texts without words (null, empty) have no links and are their own class.
    """
    return _classes(docs, similarity, recall, id_col, text_col).drop("text_hash").withColumnRenamed("id", id_col)


def _classes(docs: DataFrame, similarity: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, class_id, n_links`` for every row."""
    runs = _runs(similarity, recall)
    prints = written(_fingerprints(docs, id_col, text_col, runs))
    classes = written(prints.where("name is not null").groupBy("name")
                      .agg(F.count("*").alias("members"), F.min("id").alias("first_id"), F.first("tokens").alias("tokens")))
    groups = _groups(classes, runs)
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "path")))
    paths = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("by_run", r), F.lit(0).cast("long")))
    sizes = F.map_from_entries(F.collect_list(F.struct("run", "size")))
    meets = groups.groupBy("name").agg(by_run.alias("by_run"), sizes.alias("sizes"))
    meets = written(meets.join(classes.select("name", "members"), "name").withColumn("paths", paths).drop("by_run"))
    rows = (meets.join(_set_table(docs, text_col), "name")
            .select("*", F.explode("sizes").alias("run", "size")).withColumn("path", F.get("paths", F.col("run"))))
    # A group of n blocks is compared as n(n+1)/2 pairs of blocks.
    blocks = F.ceil(F.col("size") / SMALL_GROUP)
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("name"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other")))
    # Every set comes once for each block of its group.
    copies = groups.agg(F.sum(F.ceil(F.col("size") / SMALL_GROUP))).first()[0] or 0
    tasks = max(copies // TASK_ROWS, 8)
    compared = written(
        rows.withColumn("task", F.pmod(F.xxhash64("run", "path", "block_a", "block_b"), F.lit(tasks)))
        .select("task", "run", "path", "block", "block_a", "block_b", "name", "members", "paths", "set")
        .groupBy("task").applyInPandas(lambda g: _compare(g, similarity), "name binary, links bigint, root binary"))
    links = compared.groupBy("name").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("name").alias("a"), F.col("root").alias("b")))
    known = written(classes.select("name", "members", "first_id").join(links, "name", "left")
                    .join(roots.withColumnRenamed("node", "name"), "name", "left")
                    .withColumn("root", F.coalesce("root", "name")))
    first = written(known.groupBy("root").agg(F.min("first_id").alias("class_id")))
    known = written(known.join(first, "root").select("name", "class_id", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return prints.select("id", "text_hash", "name").join(known, "name", "left").select(
        "id", "text_hash", F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and the number of its near duplicates."""
    return find_similar(table(spark, folder, "documents"))


def drop_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One document of each class of ``find_similar``: the one with the smallest id.

    Rows with a null id stay, as do all rows of the class that share the id which stays.  The columns stay as they are.
    """
    gone = written(_classes(docs, similarity, recall, id_col, text_col).where("id != class_id")
                   .select(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), _text_hash(text_col).alias("row_hash"))
    kept = rows.join(small_side(gone), (F.col("row_id") == F.col("gone_id")) & (F.col("row_hash") == F.col("gone_hash")), "left_anti")
    return kept.select("row.*")
