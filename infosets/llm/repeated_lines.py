"""Lines that many documents share, such as menus, licences and footers, stay in one document only.

Every line is reduced to a key and the key to 128 bits.  One aggregation counts the distinct documents of each
key; the keys over the threshold go back to the lines and give, for each document, the positions to drop.  Texts meet
these positions once, and the lines that are left are put together again by position.  Short lines never count,
since they repeat in any prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import lower_ascii, small_side, written
from infosets.session import table

BLANKS = "\t\n\x0b\x0c\r "


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def _keyed_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """``id, text_hash, at, key, key2`` for each line that is long enough; ``at`` counts from 0."""
    lines = texts.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    lines = lines.select("id", "text_hash", "at", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    return lines.select("id", "text_hash", "at", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat, and with ``n_lines`` (before) and ``n_dropped``.

    A key of at least ``min_chars`` characters that at least ``min_docs`` documents hold keeps its lines in the document
    with the largest id only, every one of them if it has several.  Rows with the same id are one document, and null is
    an id of its own, the smallest.  A null or empty text is one empty line.  Columns named ``n_lines`` and
    ``n_dropped`` are replaced, all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The hash tells apart rows that share an id.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    lines = _keyed_lines(texts, min_chars)
    # A struct is never null, so a null id counts as a document too.
    held_by = F.struct("id")
    common = written(lines.groupBy("key", "key2").agg(F.count_distinct(held_by).alias("docs"), F.max(held_by).alias("keeper"))
                     .where(F.col("docs") >= min_docs).select("key", "key2", F.col("keeper.id").alias("keeper")))
    # Both sides are plain reads up to their exchange, so a line that many documents share is a skewed
    # key which adaptive execution splits where the keys are too many to be sent to all tasks.
    dropped = (lines.join(small_side(common), ["key", "key2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "text_hash").agg(F.collect_set("at").alias("dropped")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("row_id"),
                       F.xxhash64(text).alias("row_hash"))
    found = rows.join(dropped.hint("shuffle_hash"),
                      F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")

    def rest(split: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
        return F.array_join(F.transform(left, lambda at: F.get(split, at)), "\n")

    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    # The split text is an element here so that it is computed once, not for every line.
    left = F.when(F.col("dropped").isNull(), F.col("row")[text_col]).otherwise(F.transform(F.array(F.split(text, "\n", -1)), rest)[0])
    new = {"n_lines": (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long"),
           "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    own = [(left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in new]
    return found.select(*own, *[column.alias(name) for name, column in new.items()])


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of what is left."""
    left = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
