"""Cleaning wiki dump records into transactions and an append-only feature list.

A document is a revision of a well-formed record whose text holds at least
one character; its transaction (tid = revision id) is its distinct
dictionary words that are not stop words, in first-occurrence order.
Documents are ordered by shard name, byte offset and revision position, and
the feature list numbers items by first appearance in that order.

Two ways to run it:

- ``clean_wiki_corpus``: one pass over all shards, every step a lazy
  DataFrame (what the queries use);
- ``ShardedCleaner``: the cleaner program's way, shard by shard in name
  order.  Each shard's transactions are appended as text lines, the new
  features are appended to the feature list, and the shard is recorded as
  committed.  Every write goes to a fresh attempt folder that only becomes
  visible through the commit log, so a stopped run resumes at the first
  uncommitted shard without duplicate rows and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infosets.functions.text import normalize_text_expr
from infosets.operators import corpus
from infosets.operators.indexing import ordered_index
from infosets.session import committed_rows, table
from infosets.sources import xml_dump
from infosets.sources.lines import word_list

ORDER = xml_dump.DOCUMENT_ORDER


def clean_documents(docs: DataFrame, dictionary: DataFrame, stop_words: DataFrame, min_items: int = 1,
                    keep: list[str] | None = None, words: frozenset[str] | None = None) -> DataFrame:
    """Transactions of dump documents, one for each revision: ``tid, items`` plus the ``keep`` columns.

    ``words`` may be given by a caller that has ``corpus.words_to_keep`` of the same lists already.
    """
    keep = list(keep if keep is not None else ORDER)
    words = corpus.words_to_keep(dictionary, stop_words) if words is None else words
    if words is not None:
        tx = corpus.items_of_texts(docs.select("rev_id", *keep, "text"), words).select(F.col("rev_id").alias("tid"), "items", *keep)
        return corpus.filter_min_items(tx, min_items)
    norm = docs.select("rev_id", *keep, normalize_text_expr(F.col("text")).alias("text"))
    tokens = norm.select("rev_id", *keep, F.posexplode(F.split("text", " ")).alias("pos", "item")) \
        .where(F.col("item") != "")
    kept = corpus.drop_stop_words(corpus.keep_dictionary_words(tokens, dictionary), stop_words)
    tx = corpus.to_transactions(kept, id_col="rev_id", keep=keep)
    return corpus.filter_min_items(tx, min_items)


def cleaned_once(records: DataFrame, dictionary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``xml_dump.revision_rows`` of the records with ``has_text`` and the text's ``items``, persisted for all that reads them.

    Records are parsed and cleaned in one pass, so that their texts, many times as large as their items, are not kept.
    Only with word lists that are too long for that, ``text`` stays in place of ``items``.
    """
    rows = xml_dump.revision_rows(xml_dump.parse_page_records(records)).withColumn("has_text", F.col("text").isNotNull())
    words = corpus.words_to_keep(dictionary, stop_words)
    return (rows if words is None else corpus.items_of_texts(rows, words)).persist(StorageLevel.MEMORY_AND_DISK)


def _transactions(revs: DataFrame, dictionary: DataFrame, stop_words: DataFrame, min_items: int) -> DataFrame:
    """Transactions, with their order keys, of revisions from ``cleaned_once``."""
    docs = revs.where("has_text")
    if "items" not in revs.columns:
        return clean_documents(docs, dictionary, stop_words, min_items)
    return corpus.filter_min_items(docs.select(F.col("rev_id").alias("tid"), "items", *ORDER), min_items)


@dataclass
class WikiCorpus:
    """Stages of the one-pass cleaning job."""

    parsed: DataFrame
    quarantine: DataFrame
    documents: DataFrame      # rev_id, page_id, ..., shard, byte_offset, rev_pos
    transactions: DataFrame   # tid, items, shard, byte_offset, rev_pos
    dictionary: DataFrame
    stop_words: DataFrame

    def vocabulary(self) -> DataFrame:
        """Feature list: ``item, feature_idx`` by first appearance in document order."""
        return corpus.build_vocabulary(self.transactions, ORDER)


def word_lists(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(dictionary, stop words) from ``dict_lines`` and ``stop_lines``, lines taken as written."""
    return word_list(table(spark, folder, "dict_lines")), word_list(table(spark, folder, "stop_lines"))


def clean_wiki_corpus(records: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                      min_items: int = 1) -> WikiCorpus:
    """Clean all dump records in one pass."""
    parsed = cleaned_once(records, dictionary, stop_words)
    revs = xml_dump.first_copies(xml_dump.good_revisions(parsed), ORDER)
    tx = _transactions(revs, dictionary, stop_words, min_items).persist(StorageLevel.MEMORY_AND_DISK)
    return WikiCorpus(parsed, xml_dump.quarantine(parsed), revs.where("has_text"), tx, dictionary, stop_words)


def wiki_corpus(spark: SparkSession, folder: str, min_items: int = 1) -> WikiCorpus:
    """The one-pass cleaning job over ``page_xml``, ``dict_lines`` and ``stop_lines`` of ``folder``."""
    d, s = word_lists(spark, folder)
    return clean_wiki_corpus(table(spark, folder, "page_xml"), d, s, min_items)


def shard_report(wc: WikiCorpus, records: DataFrame) -> DataFrame:
    """Per shard: documents first met there, documents kept, new features, running feature total."""
    shards = records.select("shard").distinct()
    read = wc.documents.groupBy("shard").agg(F.count(F.lit(1)).alias("docs_read"))
    kept = wc.transactions.groupBy("shard").agg(F.count(F.lit(1)).alias("docs_kept"))
    first = corpus.item_first_appearance(wc.transactions, ORDER)
    new = first.groupBy(F.col("first.shard").alias("shard")).agg(F.count(F.lit(1)).alias("new_features"))
    out = shards.join(read, "shard", "left").join(kept, "shard", "left").join(new, "shard", "left").na.fill(0)
    # One row per shard: the running total needs the shards in name order.
    w = F.sum("new_features").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.select("shard", F.col("docs_read").cast("long"), F.col("docs_kept").cast("long"),
                      F.col("new_features").cast("long"), w.cast("long").alias("total_features"))


def binary_dataset(wc: WikiCorpus) -> DataFrame:
    """``tid, bits``: one string of F characters per transaction, in feature-index order; rows are in ``tid`` order."""
    # Items are sorted before they become strings, which are many times as long.
    return corpus.binary_strings(wc.transactions.select("tid", "items").orderBy("tid"), wc.vocabulary(), ["tid"])


# --------------------------------------------------------------------------------------------
# Shard-by-shard writer
# --------------------------------------------------------------------------------------------


class ShardedCleaner:
    """Clean dump shards in name order into an output folder, append-only and resumable.

    Pending shards are cleaned together in one pass: every output is written
    partitioned by shard into a fresh batch folder, then one row per shard is
    appended to the commit log in shard order.  Readers only see shards named
    in the log, so a run that stops before its commit leaves nothing visible
    and the next run redoes those shards; committed shards are never redone.
    Layout under ``out``::

        commits/                       one row per committed shard: shard, batch, counts
        revisions/<batch>/shard=<s>/   revision ids first met in the shard, with a has-text flag
        docs/<batch>/shard=<s>/        tid, items and order keys of the shard's transactions
        transactions/<batch>/shard=<s>/  text lines, items joined by spaces
        features/<batch>/shard=<s>/    text lines, the shard's new features in index order
        vocabulary/<batch>/shard=<s>/  item, feature_idx of the shard's new features
        quarantine/<batch>/shard=<s>/  bad records of the shard

    A shard's text lines, read part file by part file in name order, follow
    document order (transactions) and index order (features).
    """

    def __init__(self, records: DataFrame, dictionary: DataFrame, stop_words: DataFrame, out: str,
                 min_items: int = 1):
        self.spark = records.sparkSession
        self.records = records
        self.dictionary = dictionary
        self.stop_words = stop_words
        self.out = out.rstrip("/")
        self.min_items = min_items
        self._commits: list[dict] | None = None

    # -- commit log -------------------------------------------------------------------------

    def commits(self) -> list[dict]:
        """Committed shards in commit order (one small row per shard), read once per commit."""
        if self._commits is None:
            self._commits = committed_rows(self.spark, f"{self.out}/commits")
        return self._commits

    def shard_names(self) -> list[str]:
        """All shard names in name order (one row per shard file)."""
        return sorted(r[0] for r in self.records.select("shard").distinct().collect())

    def _read(self, kind: str, schema: str, text: bool = False) -> DataFrame:
        """Committed rows of ``kind``: each batch folder filtered to its committed shards."""
        batches: dict[str, list[str]] = {}
        for c in self.commits():
            batches.setdefault(c["batch"], []).append(c["shard"])
        parts = []
        for batch, shards in batches.items():
            # The schema keeps shard names such as 001 as they are.
            reader = self.spark.read.schema(f"{schema}, shard string")
            path = f"{self.out}/{kind}/{batch}"
            df = reader.text(path) if text else reader.parquet(path)
            parts.append(df.where(F.col("shard").isin(shards)))
        if not parts:
            return self.spark.createDataFrame([], f"{schema}, shard string").limit(0)  # known to be empty when joins are planned
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- views of the committed output ------------------------------------------------------

    def transactions(self) -> DataFrame:
        """Committed transactions: ``tid, items`` and their order keys, ``shard`` among them."""
        return self._read("docs", "tid bigint, items array<string>, byte_offset bigint, rev_pos int")

    def vocabulary(self) -> DataFrame:
        """Committed feature list: ``item, feature_idx``."""
        return self._read("vocabulary", "item string, feature_idx bigint").drop("shard")

    def transaction_lines(self) -> DataFrame:
        """The transaction text file: one line per transaction."""
        return self._read("transactions", "value string", text=True).drop("shard")

    def feature_lines(self) -> DataFrame:
        """The feature list text file: one feature per line."""
        return self._read("features", "value string", text=True).drop("shard")

    def seen_revisions(self) -> DataFrame:
        return self._read("revisions", "rev_id bigint, has_text boolean").select("rev_id")

    # -- work ---------------------------------------------------------------------------------

    def run(self, shards: list[str] | None = None) -> None:
        """Clean the given shards (default: all) that are not committed yet, in name order."""
        done = {c["shard"] for c in self.commits()}
        if shards is None:
            self._process(self.records.where(~F.col("shard").isin(done)) if done else self.records)
        elif set(shards) - done:
            self._process(self.records.where(F.col("shard").isin(set(shards) - done)), set(shards) - done)

    def append_shard(self, shard: str) -> bool:
        """Clean one shard and commit it; returns False when it was already committed."""
        if any(c["shard"] == shard for c in self.commits()):
            return False
        self._process(self.records.where(F.col("shard") == shard), {shard})
        return True

    def _process(self, records: DataFrame, shards: set[str] | None = None) -> None:
        """Clean and commit the records of ``shards``; by default, of all shards that they come from."""
        spark = self.spark
        done = self.commits()
        batch = f"batch={uuid.uuid4().hex[:12]}"
        parsed = cleaned_once(records, self.dictionary, self.stop_words)
        try:
            pending = shards if shards is not None else {r[0] for r in parsed.select("shard").distinct().collect()}
            if not pending:
                return
            revs = xml_dump.first_copies(xml_dump.good_revisions(parsed), ORDER)
            revs = revs.join(self.seen_revisions(), "rev_id", "left_anti")
            # Rows of a shard are brought together first, or every task would write a file for every shard.
            # Short rows get a task for each core, as their files take more time than their bytes.
            cores = spark.sparkContext.defaultParallelism
            revs.select("rev_id", "has_text", "shard").repartitionByRange(cores, "shard", "rev_id") \
                .write.partitionBy("shard").parquet(f"{self.out}/revisions/{batch}")
            xml_dump.quarantine(parsed).repartitionByRange(cores, "shard", "byte_offset") \
                .write.partitionBy("shard").parquet(f"{self.out}/quarantine/{batch}")
            tx = _transactions(revs, self.dictionary, self.stop_words, self.min_items)
            tx.repartitionByRange(*ORDER).write.partitionBy("shard").parquet(f"{self.out}/docs/{batch}")
            tx = spark.read.schema(tx.schema).parquet(f"{self.out}/docs/{batch}")
            lines = tx.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER) \
                .select(F.array_join("items", " ").alias("value"), "shard")
            lines.write.partitionBy("shard").text(f"{self.out}/transactions/{batch}")
            base = sum(int(c["new_features"]) for c in done)
            first = corpus.item_first_appearance(tx, ORDER)
            unseen = first.join(self.vocabulary().select("item"), "item", "left_anti")
            new = ordered_index(unseen, [F.col("first")], "_local") \
                .select("item", (F.col("_local") + F.lit(base)).alias("feature_idx"), F.col("first.shard").alias("shard"))
            new.write.partitionBy("shard").parquet(f"{self.out}/vocabulary/{batch}")
            new.repartitionByRange("feature_idx").sortWithinPartitions("feature_idx") \
                .select(F.col("item").alias("value"), "shard").write.partitionBy("shard").text(f"{self.out}/features/{batch}")
            # Per-shard counts: at most one row per pending shard reaches the driver.
            seen = spark.read.schema("rev_id bigint, has_text boolean, shard string").parquet(f"{self.out}/revisions/{batch}")
            read = {r[0]: r[1] for r in seen.where("has_text").groupBy("shard").count().collect()}
            kept = {r[0]: r[1] for r in tx.groupBy("shard").count().collect()}
            added = {r[0]: r[1] for r in new.groupBy("shard").count().collect()}
            rows = [(len(done) + i, s, batch, int(read.get(s, 0)), int(kept.get(s, 0)), int(added.get(s, 0)))
                    for i, s in enumerate(sorted(pending))]
            spark.createDataFrame(rows, "seq int, shard string, batch string, docs_read long, docs_kept long, "
                                        "new_features long").write.mode("append").parquet(f"{self.out}/commits")
            self._commits = None
        finally:
            parsed.unpersist()
