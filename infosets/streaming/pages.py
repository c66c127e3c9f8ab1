"""Cleaning dump records as they land, with Structured Streaming.

``PageStream`` consumes a streaming DataFrame of dump records (the
``page_xml`` columns) with ``foreachBatch``.  Every micro-batch:

1. parses the records (declared schema) and writes bad ones to quarantine;
2. explodes revisions and keeps, per revision id, its earliest copy in
   arrival order (ingested_at, shard, byte_offset, revision position);
3. drops revisions already committed by an earlier batch (an anti-join with
   the table of seen revision ids) and records the new ones;
4. cleans the new documents into transactions and appends them;
5. numbers the items not yet in the feature list by first arrival and
   appends them, and appends per-item document counts;
6. optionally re-mines the greedy k-itemset of everything committed so far
   and publishes the trace;
7. commits the batch.

Without a dictionary only steps 1 to 3 and 7 are done: the stream then counts
revisions and keeps nothing else.

All writes go to attempt folders made visible by the commit log
(``infosets.sources.commits``), so a batch that Spark replays after a stop is
skipped when it was committed and redone cleanly when it was not; together
with the query's checkpoint this gives each revision exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.operators import corpus
from infosets.operators.greedy import greedy_itemset
from infosets.operators.indexing import ordered_index
from infosets.plans.wiki import clean_documents
from infosets.sources import xml_dump
from infosets.sources.commits import CommitLog

ARRIVAL = xml_dump.ARRIVAL_ORDER
SEEN_SCHEMA = "rev_id bigint, rev_ts timestamp, ingested_at timestamp, has_text boolean"
TX_SCHEMA = "tid bigint, items array<string>, ingested_at timestamp, shard string, byte_offset bigint, rev_pos int"
VOCAB_SCHEMA = "item string, feature_idx bigint"
DF_SCHEMA = "item string, n bigint"
TRACE_SCHEMA = "step int, item string, entropy double, gain double"


class PageStream:
    """Streaming cleaner of dump records into ``out`` (a folder in the shared storage)."""

    def __init__(self, spark: SparkSession, dictionary: DataFrame | None, stop_words: DataFrame | None, out: str,
                 min_items: int = 1, trace_k: int | None = None):
        self.spark = spark
        self.dictionary = dictionary
        self.stop_words = stop_words
        self.out = out.rstrip("/")
        self.min_items = min_items
        self.trace_k = trace_k
        self.log = CommitLog(spark, self.out)
        self.words = corpus.words_to_keep(dictionary, stop_words) if dictionary is not None else None

    # -- committed results ----------------------------------------------------------------------

    def transactions(self) -> DataFrame:
        return self.log.read("transactions", TX_SCHEMA)

    def vocabulary(self) -> DataFrame:
        return self.log.read("vocabulary", VOCAB_SCHEMA)

    def seen(self) -> DataFrame:
        return self.log.read("seen", SEEN_SCHEMA)

    def item_document_frequency(self) -> DataFrame:
        """Running count of committed documents per item: ``item, df``."""
        return self.log.read("df", DF_SCHEMA).groupBy("item").agg(F.sum("n").cast("long").alias("df"))

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", "shard string, byte_offset bigint, ingested_at timestamp, "
                                           "page_id bigint, reason string")

    def trace(self) -> DataFrame:
        """The trace published by the newest batch that published one."""
        entries = [e for e in self.log.entries() if e.get("published")]
        if not entries:
            return self.spark.createDataFrame([], TRACE_SCHEMA)
        return self.spark.read.schema(TRACE_SCHEMA).parquet(self.log.path("trace", entries[-1]["attempt"]))

    def revisions_per_day(self, late_after_days: int = 7) -> DataFrame:
        """Revisions per UTC day of edit time: ``day, on_time, late`` (late: first arrival > 7 days after)."""
        seen = self.seen()
        late = F.unix_micros("ingested_at") - F.unix_micros("rev_ts") > late_after_days * 86_400_000_000
        day = F.date_from_unix_date(F.floor(F.unix_seconds("rev_ts") / 86_400).cast("int"))
        return seen.where(F.col("rev_ts").isNotNull()).groupBy(day.alias("day")).agg(
            F.sum(F.when(late, 0).otherwise(1)).cast("long").alias("on_time"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"))

    # -- one micro-batch ------------------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        unit = f"{batch_id:08d}"
        if self.log.is_committed(unit):
            return
        spark = self.spark
        attempt = self.log.new_attempt(unit)
        parsed = xml_dump.parsed_once(batch)
        xml_dump.quarantine(parsed).write.parquet(self.log.path("quarantine", attempt))
        revs = xml_dump.first_copies(xml_dump.revisions(parsed), ARRIVAL)
        new = revs.join(self.seen().select("rev_id"), "rev_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        has_text = F.length(F.coalesce(F.col("text"), F.lit(""))) >= 1
        new.select("rev_id", "rev_ts", "ingested_at", has_text.alias("has_text")) \
            .write.parquet(self.log.path("seen", attempt))
        if self.dictionary is None:
            new.unpersist()
            parsed.unpersist()
            self.log.commit(unit, attempt, published=0)
            return
        tx = clean_documents(xml_dump.documents(new), self.dictionary, self.stop_words, self.min_items,
                             keep=["ingested_at", "shard", "byte_offset", "rev_pos"], words=self.words)
        tx.write.parquet(self.log.path("transactions", attempt))
        new.unpersist()
        parsed.unpersist()
        tx = spark.read.parquet(self.log.path("transactions", attempt))
        tx.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")) \
            .write.parquet(self.log.path("df", attempt))
        known = self.vocabulary()
        base = known.count()
        first = corpus.item_first_appearance(tx, ARRIVAL)
        unseen = first.join(known.select("item"), "item", "left_anti")
        ordered_index(unseen, [F.col("first")], "_local") \
            .select("item", (F.col("_local") + F.lit(base)).alias("feature_idx")) \
            .write.parquet(self.log.path("vocabulary", attempt))
        published = 0
        if self.trace_k:
            everything = self.transactions().unionByName(tx)
            feats = self.vocabulary().select("item").unionByName(
                spark.read.parquet(self.log.path("vocabulary", attempt)).select("item"))
            if feats.count() > self.trace_k and everything.take(1):
                greedy_itemset(everything, feats, self.trace_k).write.parquet(self.log.path("trace", attempt))
                published = 1
        self.log.commit(unit, attempt, published=published)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available now, then stop (resumes from ``checkpoint`` next time)."""
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def page_record_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Dump records landing as parquet files in ``landing``, read as a stream in arrival order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))
