"""Exact copies of documents, found by comparing recipes of content-defined chunks.

Every text is cut where its own characters say so, which makes equal passages give equal chunks.  A
chunk's identifier is its SHA-256; the dictionary of distinct chunks confirms that no identifier stands
for two texts.  A document is then the ordered list of its identifiers, and only these short lists are
grouped: the text itself crosses the network once, as chunks, however many comparisons follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import lower_ascii, written
from infosets.session import table

# A chunk ends at the first vowel before a blank after 1,024 characters, at 16,384 characters at the latest.
CHUNK = r"(?s).{1024,16383}?[aeiou](?=\s)|.{1,16384}"


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``_id``, ``_row``, ``recipe`` (ordered chunk identifiers), ``text_sha256``.

    Texts are compared after lower-casing A-Z; null counts as the empty text, whose recipe is empty.
    Raises if one identifier stands for two different chunks.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    cut = F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0))
    chunks = texts.select(F.explode(cut).alias("chunk")).select(F.unhex(F.sha2("chunk", 256)).alias("id"), "chunk")
    clashing = chunks.distinct().groupBy("id").count().where("count > 1")
    if not clashing.isEmpty():
        raise ValueError("two different chunks have the same SHA-256")
    return written(texts.select(
        "_id", F.monotonically_increasing_id().alias("_row"),
        F.transform(cut, lambda c: F.unhex(F.sha2(c, 256))).alias("recipe"),
        F.sha2("_text", 256).alias("text_sha256")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays; of rows that also share the id, one.  A null id
    counts as the smallest.  An empty table gives an empty result.
    """
    recipes = chunk_recipes(docs, id_col, text_col)
    groups = written(recipes.groupBy("recipe").agg(F.max(F.struct("_id", "_row")).alias("keep"),
                                                   F.count("*").alias("size")).where("size > 1"))
    # Most texts have no copy and so no row among the groups; a large group is a skewed key of this
    # join, which adaptive execution splits because both sides are plain reads.
    found = recipes.join(groups, "recipe", "left")
    return found.select(
        F.col("_id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("_id")).otherwise(F.col("keep._id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep._row") == F.col("_row"), F.lit(True)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the rows that ``find_copies`` rejects; the columns stay as they are."""
    kept = find_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("id"), "text_sha256").alias("_kept")
    # Longer than any name of the documents, so it is none of them.
    sha = "_" * max(map(len, docs.columns)) + "sha"
    keyed = docs.withColumn(sha, F.sha2(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256)).alias("_docs")
    left = keyed.join(kept, F.col(f"_docs.`{id_col}`").eqNullSafe(F.col("_kept.id"))
                      & (F.col(f"_docs.`{sha}`") == F.col("_kept.text_sha256")), "left_semi")
    # Rows that share both id and text lie together already, so this moves nothing.
    return left.dropDuplicates([id_col, sha]).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return find_copies(table(spark, folder, "documents"))
