"""Single-feature entropies of a transaction dataset while its lines stream in.

``LineStream`` consumes a streaming DataFrame of basket lines with
``foreachBatch``: every micro-batch appends, for each listed feature, how
many of its lines hold it, plus its line count, and commits.  The current
entropies are computed from the summed counts at any time.  A replayed batch
that was already committed is skipped, so every line counts once however the
stream is cut into batches, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.functions.entropy import binary_entropy
from infosets.sources.commits import CommitLog
from infosets.sources.lines import parse_basket_lines

COUNTS_SCHEMA = "item string, n bigint"
LINES_SCHEMA = "n_lines bigint"


class LineStream:
    """Streaming item counts of one dataset's lines against its fixed feature list (``item``)."""

    def __init__(self, spark: SparkSession, features: DataFrame, out: str):
        self.spark = spark
        self.features = features.select("item").distinct()
        self.log = CommitLog(spark, out)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        unit = f"{batch_id:08d}"
        if self.log.is_committed(unit):
            return
        attempt = self.log.new_attempt(unit)
        tx = parse_basket_lines(batch.select("line_no", "line"))
        tx = tx.persist()
        tx.select(F.explode("items").alias("item")).join(self.features, "item", "left_semi") \
            .groupBy("item").agg(F.count(F.lit(1)).alias("n")).write.parquet(self.log.path("counts", attempt))
        tx.agg(F.count(F.lit(1)).alias("n_lines")).write.parquet(self.log.path("lines", attempt))
        tx.unpersist()
        self.log.commit(unit, attempt)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def item_entropies(self) -> DataFrame:
        """``item, n_with, entropy`` for every listed feature over all committed lines."""
        n = self.log.read("lines", LINES_SCHEMA).agg(F.sum("n_lines")).first()[0] or 0
        counts = self.log.read("counts", COUNTS_SCHEMA).groupBy("item").agg(F.sum("n").alias("n_with"))
        out = self.features.join(counts, "item", "left").withColumn("n_with", F.coalesce("n_with", F.lit(0)).cast("long"))
        ent = binary_entropy(F.col("n_with"), F.lit(n)) + F.lit(0.0) if n else F.lit(0.0)
        return out.select("item", "n_with", ent.alias("entropy"))


def line_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Basket lines landing as parquet files in ``landing``, read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
