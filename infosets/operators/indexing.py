"""Dense 0-based numbering of a DataFrame by a sort key, without a single-task window."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infosets.session import cut_lineage

# Tables up to this many rows are numbered as one sorted list.
SHORT_LIST_MAX = 50_000


def ordered_index(df: DataFrame, order: list[Column | str], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 0-based rank of each row under ``order``.

    The sort key must be unique.  A short table is sorted as it is.  The rows of others are range-partitioned on the key and
    checkpointed (so the partition of every row is fixed even if an executor
    is lost), each partition is counted, and the running partition offsets
    (one number per partition) are added to a per-partition row number.  No
    step holds more than one range partition in a task.
    """
    spark = df.sparkSession
    if num_partitions is None:
        rows = df.orderBy(*order).limit(SHORT_LIST_MAX + 1).toArrow()
        if rows.num_rows <= SHORT_LIST_MAX:
            schema = T.StructType([*df.schema, T.StructField(name, T.LongType())])
            return spark.createDataFrame(rows.append_column(name, pa.array(range(rows.num_rows), pa.int64())), schema)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, cnt in counts:
        offsets.append((part, running))
        running += cnt
    offs = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order)
    out = ranged.join(F.broadcast(offs), "_part")
    out = out.withColumn(name, (F.row_number().over(w) - 1 + F.col("_offset")).cast("long"))
    return out.drop("_part", "_offset")
