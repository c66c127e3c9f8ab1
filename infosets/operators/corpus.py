"""Corpus preparation: raw text to transactions and a feature list.

The cleaning job is scan -> normalize -> keep each text's distinct dictionary
words that are not stop words -> size filter, plus one aggregation for the
vocabulary.  Word lists are bounded inputs and are sent to all tasks, so a
document is cleaned where it is read.  Lists beyond that bound are joined with
the documents' tokens, which then meet again by document.  Documents and
tokens are never collected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infosets.functions.text import DELETED_BYTES, NORMALIZED_BYTES, WHITESPACE, normalize_text_expr
from infosets.operators.indexing import ordered_index

# Word lists up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_WORDS_MAX = 2_000_000
# Words that a task counts before it passes the counts on.
COUNTED_WORDS_MAX = 500_000


def _maybe_broadcast(words: DataFrame, limit: int = BROADCAST_WORDS_MAX) -> DataFrame:
    """Broadcast ``words`` only after checking that it has at most ``limit`` rows."""
    n = words.limit(limit + 1).count()
    return F.broadcast(words) if n <= limit else words


def normalize_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its normalized text (see ``normalize_text_expr``)."""
    return docs.select(F.col(id_col), normalize_text_expr(F.col(text_col)).alias("text"))


def tokenize(normalized: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positioned tokens: split normalized text on single spaces, drop empty pieces.

    ``pos`` is the 0-based index of the piece in the split.  A tab does not
    split, so ``river\\tcity`` is one token.
    """
    return (normalized.select(F.col(id_col), F.posexplode(F.split(F.col(text_col), " ")).alias("pos", "item"))
            .where(F.col("item") != ""))


def keep_dictionary_words(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keep tokens equal to a dictionary entry (column ``item``); exact match."""
    return tokens.join(_maybe_broadcast(dictionary.select("item").distinct()), "item", "left_semi")


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word, even when the dictionary lists it."""
    return tokens.join(_maybe_broadcast(stop_words.select("item").distinct()), "item", "left_anti")


def to_transactions(tokens: DataFrame, id_col: str = "doc_id", tid_col: str = "tid",
                    keep: list[str] | None = None) -> DataFrame:
    """One transaction per document: distinct items ordered by first position.

    A single aggregation by document: the (pos, item) pairs are sorted by
    position and de-duplicated in place, keeping each item's first
    occurrence.  ``keep`` names per-document columns to carry along (they must
    be constant within a document).
    """
    keep = list(keep or [])
    agg = [F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("_pairs")]
    agg += [F.first(c).alias(c) for c in keep]
    grouped = tokens.groupBy(F.col(id_col).alias(tid_col)).agg(*agg)
    return grouped.select(tid_col, F.array_distinct(F.col("_pairs.item")).alias("items"), *keep)


def words_to_keep(dictionary: DataFrame, stop_words: DataFrame, limit: int = BROADCAST_WORDS_MAX) -> frozenset[str] | None:
    """The dictionary's words without the stop words, or None where there are more than ``limit``."""
    kept = dictionary.select("item").join(stop_words.select("item"), "item", "left_anti").limit(limit + 1).toArrow()
    return frozenset(kept["item"].to_pylist()) - {None, ""} if kept.num_rows <= limit else None


def items_of_texts(texts: DataFrame, words: frozenset[str], text_col: str = "text") -> DataFrame:
    """Texts, normalized or not, replaced by ``items``: the distinct ``words`` in each, in first-occurrence order."""
    known = texts.sparkSession.sparkContext.broadcast(words)

    @F.udf("array<string>", useArrow=True)
    def items(text: str | None) -> list[str]:
        words = known.value
        # As normalize_text_expr does, in a fraction of its time; no word is empty, so runs of spaces do not matter.
        normalized = (text or "").encode("ascii", "ignore").translate(NORMALIZED_BYTES, DELETED_BYTES).decode("ascii")
        return [word for word in dict.fromkeys(normalized.strip(WHITESPACE).split(" ")) if word in words]

    # Called nondeterministic, as Spark would otherwise clean a text once more for each condition on its items.
    return texts.withColumn("items", items.asNondeterministic()(F.col(text_col))).drop(text_col)


def filter_min_items(tx: DataFrame, min_items: int = 1) -> DataFrame:
    """Keep rows with at least ``max(1, min_items)`` items; empty rows always go."""
    return tx.where(F.size("items") >= max(1, int(min_items)))


def item_first_appearance(tx: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Each distinct item with the sort key of its first appearance.

    Rows are read in ``order`` (default ``tid``) and items in array order;
    the key is a struct of the row order columns and the array position.
    """
    order = list(order or ["tid"])
    rows = tx.select(*order, "items")
    schema = T.StructType([*rows.schema[:-1], T.StructField("_pos", T.IntegerType()), T.StructField("item", T.StringType())])

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few of a batch's many items are new, and only these need to be compared between batches.
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in order], null_placement="at_start"))
            items, row = batch["items"].flatten(), pc.list_parent_indices(batch["items"]).to_numpy()
            codes = items.dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.unique(codes, return_index=True)[1]
            keys = batch.select(order).take(pa.array(row[first]))
            pos = pa.array(first - np.searchsorted(row, row[first]), pa.int32())
            yield pa.RecordBatch.from_arrays([*keys.columns, pos, items.take(pa.array(first))], names=[*order, "_pos", "item"])

    return rows.mapInArrow(first_places, schema).groupBy("item").agg(F.min(F.struct(*order, "_pos")).alias("first"))


def build_vocabulary(tx: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Number the distinct items of ``tx`` by first appearance, from 0.

    Returns ``item, feature_idx``.  Indices run 0..F-1 without gaps.
    """
    first = item_first_appearance(tx, order)
    return ordered_index(first, [F.col("first")], "feature_idx").select("item", "feature_idx")


def append_vocabulary(features: DataFrame, new_tx: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Extend a feature list with the items of new transactions.

    Known items keep their index; unseen items take the next indices, in order
    of first appearance within ``new_tx``.  Only the new rows are computed
    from the new shard; the old list is unioned unchanged.
    """
    first = item_first_appearance(new_tx, order)
    unseen = first.join(features.select("item"), "item", "left_anti")
    base = features.agg(F.coalesce(F.max("feature_idx") + 1, F.lit(0)).alias("_base")).first()["_base"]
    numbered = ordered_index(unseen, [F.col("first")], "_local")
    new_rows = numbered.select("item", (F.col("_local") + F.lit(int(base))).alias("feature_idx"))
    return features.select("item", "feature_idx").unionByName(new_rows)


def text_frequency(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Number of texts, normalized or not, holding each token: ``item, df``.  Every task counts its texts where they are read."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                normalized = (text or "").encode("ascii", "ignore").translate(NORMALIZED_BYTES, DELETED_BYTES).decode("ascii")
                counts.update(set(normalized.strip(WHITESPACE).split(" ")))
            if len(counts) > COUNTED_WORDS_MAX:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["item", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["item", "n"])

    return texts.select(text_col).mapInArrow(count, "item string, n long").where("item != ''").groupBy("item").agg(F.sum("n").alias("df"))


def document_frequency(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of distinct documents holding each token: ``item, df``."""
    return tokens.select(id_col, "item").distinct().groupBy("item").agg(F.count("*").alias("df"))


def top_ranked_words(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` tokens of the highest document frequency in ``item, df``, ties by token ascending.

    Returns ``item, df, rank`` (rank from 1).  The sort is a bounded top-n
    (each task keeps at most ``n`` rows before the final merge), and the n
    ranked words - bounded by the parameter - come back as a small local
    table that later joins can broadcast without recomputing the ranking.
    """
    top = df.orderBy(F.col("df").desc(), F.col("item").asc()).limit(int(n)).toArrow()
    ranks = pa.array(range(1, top.num_rows + 1), pa.int32())
    return df.sparkSession.createDataFrame(top.append_column("rank", ranks), "item string, df long, rank int")


def encode_multi_hot(tx: DataFrame, features: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """Each transaction as the ascending, distinct indices of its listed items.

    Items missing from the feature list are skipped; a row with none gives an
    empty array.  ``keys`` identify a row; ``by`` names the file columns that
    pick the row's feature list.
    """
    by = list(by or [])
    exploded = tx.select(*by, *keys, F.explode("items").alias("item"))
    hits = exploded.join(features.select(*by, "item", "feature_idx"), by + ["item"])
    idx = hits.groupBy(*by, *keys).agg(F.array_sort(F.collect_set("feature_idx")).alias("idx"))
    empty = F.array().cast("array<bigint>")
    return (tx.select(*by, *keys).join(idx, by + keys, "left")
            .select(*by, *keys, F.coalesce("idx", empty).alias("idx")))


def unknown_items(tx: DataFrame, features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Items that occur in rows but not in the feature list, with how many rows hold each."""
    by = list(by or [])
    exploded = tx.select(*by, F.explode("items").alias("item"))
    missing = exploded.join(features.select(*by, "item"), by + ["item"], "left_anti")
    return missing.groupBy(*by, "item").agg(F.count("*").alias("n"))


def binary_strings(tx: DataFrame, features: DataFrame, keys: list[str]) -> DataFrame:
    """One string of F characters per row: character i is '1' when the row holds feature i.

    F is the feature count.  The row's sorted feature indices are turned into
    the string gap by gap (zeros, then a one) and the tail is padded with
    zeros, so the work per row is linear in F and no dense matrix is built.
    Rows are encoded where they are, in their order, unless the feature list
    is too long for every task to hold it.
    """
    listed = features.select("item", "feature_idx").limit(BROADCAST_WORDS_MAX + 1).toArrow()
    if listed.num_rows <= BROADCAST_WORDS_MAX:
        n_features = listed.num_rows
        known = tx.sparkSession.sparkContext.broadcast(dict(zip(listed["item"].to_pylist(), listed["feature_idx"].to_pylist())))

        @F.udf("array<bigint>", useArrow=True)
        def indices(items: list[str]) -> list[int]:
            index = known.value
            return sorted({index[item] for item in items if item in index})

        # Called nondeterministic, as the string below reads the indices several times.
        coded = tx.select(*keys, indices.asNondeterministic()("items").alias("idx"))
    else:
        n_features = int(features.count())
        coded = encode_multi_hot(tx, features, keys)
    idx = F.col("idx")
    pieces = F.transform(
        idx,
        lambda x, j: F.concat(
            F.repeat(F.lit("0"), (x - F.when(j == 0, F.lit(-1).cast("long")).otherwise(idx[j - 1]) - 1).cast("int")),
            F.lit("1")),
    )
    bits = F.rpad(F.array_join(pieces, ""), n_features, "0") if n_features else F.lit("")
    return coded.select(*keys, bits.alias("bits"))


def dataset_stats(tx: DataFrame, features: DataFrame, by: list[str], split: Column) -> DataFrame:
    """Size figures per dataset: rows, empty rows, features, distinct items, pairs, rows per split."""
    rows = tx.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.size("items") == 0, 1).otherwise(0)).cast("long").alias("n_empty"),
        F.sum(F.size("items")).cast("long").alias("n_pairs"),
        F.sum(F.when(split == 0, 1).otherwise(0)).cast("long").alias("n_split0"),
        F.sum(F.when(split == 1, 1).otherwise(0)).cast("long").alias("n_split1"),
    )
    items = tx.select(*by, F.explode("items").alias("item")).distinct().groupBy(*by) \
        .agg(F.count("*").alias("n_items"))
    feats = features.groupBy(*by).agg(F.count("*").alias("n_features"))
    out = rows.join(items, by, "left").join(feats, by, "left")
    return out.select(*by, "n_rows", "n_empty",
                      F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
                      F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                      "n_pairs", "n_split0", "n_split1")


def clean_corpus(docs: DataFrame, dictionary: DataFrame, stop_words: DataFrame, min_items: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The whole preparation job: (transactions ``tid, items``, features ``item, feature_idx``).

    Normalize, tokenize, keep dictionary words, drop stop words, collapse to
    one transaction per document, drop rows with fewer than
    ``max(1, min_items)`` items, and number the items of the kept rows by
    first appearance (document id order, then position).
    """
    tokens = tokenize(normalize_text(docs, id_col, text_col), id_col)
    kept = drop_stop_words(keep_dictionary_words(tokens, dictionary), stop_words)
    tx = filter_min_items(to_transactions(kept, id_col), min_items)
    return tx, build_vocabulary(tx)
