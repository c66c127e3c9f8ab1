"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infosets.session import shared_folder

# A side table is broadcast only after it was counted and found to have at most this many rows.
BROADCAST_ROWS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; a text of ASCII characters only takes the quicker built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def small_side(df: DataFrame) -> DataFrame:
    """Mark an already materialized table for broadcast if its counted rows are within the bound."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage: an executor lost later costs a read of the files, not a recomputation.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
