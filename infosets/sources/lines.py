"""Line-oriented sources and sinks.

Transaction files hold one transaction per line with items separated by a
space; word-list files (dictionary, stop words, feature lists) hold one entry
per line.  The readers accept either a text folder (``spark.read.text``) or a
table that already holds the lines with their line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infosets.functions.text import is_blank_expr, split_items_expr
from infosets.operators.indexing import ordered_index


def parse_basket_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One transaction per line: the line's distinct items in first-occurrence order.

    Keeps every other column (dataset, line number, ...).  Blank lines give an
    empty array and still count as transactions.
    """
    cols = [c for c in lines.columns if c != line_col]
    return lines.select(*cols, split_items_expr(F.col(line_col)).alias("items"))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transaction text folder: one row per line with its item set."""
    return parse_basket_lines(spark.read.text(path), line_col="value")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their 0-based position: ``value, line_no``.

    Several files count as one, in name order.  Lines are numbered by range partitions, so that no task needs a whole file.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"),
                                         F.col("_metadata.file_block_start").alias("_block"),
                                         F.monotonically_increasing_id().alias("_seq"))
    return ordered_index(lines, ["_file", "_block", "_seq"], "line_no").select("value", "line_no")


def word_list(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct entries of a word list: blank or whitespace-only lines dropped.

    Entries are taken exactly as written: no trimming and no case change.
    """
    return lines.where(~is_blank_expr(F.col(word_col))).select(F.col(word_col).alias("item")).distinct()


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word-list text folder into its distinct entries (column ``item``)."""
    return word_list(spark.read.text(path), word_col="value")


def feature_list(lines: DataFrame, by: list[str] | None = None, word_col: str = "item",
                 order_col: str = "line_no") -> DataFrame:
    """Number the entries of feature-list files.

    Blank or whitespace-only lines are dropped and a repeated entry is kept at
    its first line only; ``feature_idx`` is the 0-based position in what is
    left, within each file named by the ``by`` columns.  Feature lists are
    bounded by the vocabulary, so one window per file is cheap.
    """
    by = list(by or [])
    kept = lines.where(~is_blank_expr(F.col(word_col)))
    first = kept.groupBy(*by, F.col(word_col).alias("item")).agg(F.min(order_col).alias("_first"))
    w = Window.partitionBy(*by).orderBy("_first") if by else Window.orderBy("_first")
    return first.select(*by, "item", (F.row_number().over(w) - 1).cast("long").alias("feature_idx"))


def write_transactions(tx: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write transactions as text: one line per row, items joined by single spaces.

    ``mode`` is Spark's save mode; ``append`` adds the rows after what is there.
    """
    tx.select(F.array_join("items", " ").alias("value")).write.mode(mode).text(path)


def write_feature_list(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a feature list: one item per line in ``feature_idx`` order.

    The rows are range-partitioned on the index, so the part files, read in
    name order, list the features in index order.
    """
    (features.repartitionByRange("feature_idx").sortWithinPartitions("feature_idx")
     .select(F.col("item").alias("value")).write.mode(mode).text(path))


def write_binary_matrix(bits: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one line of undelimited 0/1 characters per transaction."""
    bits.select(F.col("bits").alias("value")).write.mode(mode).text(path)
