"""From raw documents to a training mix, in stages that each work on what the stage before has kept.

Each stage takes (spark, documents, folder of the tables) and returns documents; ``run`` writes every stage's result to
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.columns import written
from infosets.llm.decontamination import benchmark_passages
from infosets.llm.exact_copies import drop_copies
from infosets.llm.similar_documents import drop_similar
from infosets.llm.source_mix import mix_sources
from infosets.llm.toxicity import TOXIC, fit_on_tables, toxicity_of
from infosets.session import table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, judged by a model trained on the labelled ones."""
    tagger = fit_on_tables(docs, table(spark, folder, "labels"))
    return docs.where(toxicity_of(spark, tagger, F.col("text"))["score"] < TOXIC)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_similar(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return docs.where(F.size(benchmark_passages(table(spark, folder, "benchmark"), F.col("text"))["spans"]) == 0)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as many times as the mix reads it."""
    times = F.array_repeat(F.lit(0), F.col("repeats").cast("int"))
    return mix_sources(docs).withColumn("repeats", F.explode(times)).drop("repeats")


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
