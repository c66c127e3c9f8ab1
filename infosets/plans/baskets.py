"""Transaction datasets stored as lines: ``basket_lines`` and ``feature_lines``.

``basket_lines`` holds one row per line of every transaction file
(``dataset, line_no, line``); ``feature_lines`` one row per line of every
feature-list file (``dataset, line_no, item``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.sources.lines import feature_list, parse_basket_lines
from infosets.session import spread, table


def basket_transactions(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Parsed lines: ``dataset, line_no, items`` (one dataset, or all)."""
    lines = table(spark, folder, "basket_lines")
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    return parse_basket_lines(spread(lines.select("dataset", "line_no", "line")))


def basket_features(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Numbered feature lists: ``dataset, item, feature_idx``."""
    lines = table(spark, folder, "feature_lines")
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    return feature_list(lines.select("dataset", "line_no", "item"), by=["dataset"])


def dataset_input(spark: SparkSession, folder: str, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(transactions ``tid, line_no, items``, features ``item, feature_idx``) of one dataset."""
    tx = basket_transactions(spark, folder, dataset).select(F.col("line_no").alias("tid"), "line_no", "items")
    feats = basket_features(spark, folder, dataset).select("item", "feature_idx")
    return tx, feats
