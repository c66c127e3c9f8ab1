"""Jobs over the shared ``documents`` table: the standard cleaning job, its stages and miners.

Every job takes ``(spark, folder)`` with the tables stored as
``<folder>/<name>.parquet``.  Outputs that the miners read are written under
a fresh folder inside the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.functions.entropy import pattern_mask, xlogx
from infosets.operators import corpus
from infosets.operators.greedy import greedy_itemset, greedy_itemset_by_group, null_safe_join
from infosets.operators.optimal import optimal_itemset
from infosets.operators.partitioned import single_problem
from infosets.plans.standard import build_standard_corpus, corpus_features, standard_corpus, with_lang
from infosets.session import cut_lineage, new_output_folder, table
from infosets.sources.lines import read_transactions, write_feature_list, write_transactions


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's normalized text: ``doc_id, text``."""
    return standard_corpus(spark, folder).normalized


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned tokens of the normalized documents: ``doc_id, pos, item``."""
    return standard_corpus(spark, folder).tokens.select("doc_id", F.col("pos").cast("int"), "item")


def keep_dictionary_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that are among the 10,000 words of highest document frequency."""
    return standard_corpus(spark, folder).dictionary_tokens.select("doc_id", F.col("pos").cast("int"), "item")


def drop_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary tokens that are not among the 20 words of highest document frequency."""
    return standard_corpus(spark, folder).kept_tokens.select("doc_id", F.col("pos").cast("int"), "item")


def to_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction per document with kept tokens: distinct items by first position."""
    return corpus.to_transactions(standard_corpus(spark, folder).kept_tokens)


def filter_min_items(spark: SparkSession, folder: str, min_items: int = 3) -> DataFrame:
    """Transactions with at least ``min_items`` distinct items."""
    return corpus.filter_min_items(to_transactions(spark, folder), min_items)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Feature list of the standard corpus by first appearance: ``item, feature_idx``."""
    return corpus.build_vocabulary(standard_corpus(spark, folder).transactions)


def standard_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job: writes the transaction and feature files, returns ``tid, items``.

    The transactions are written once as parquet (with ids) and once as the
    miners' text format; the feature list is written one item per line in
    index order.
    """
    tx = standard_corpus(spark, folder).transactions
    out = new_output_folder(spark, "standard-corpus")
    tx.write.parquet(f"{out}/transactions.parquet")
    saved = spark.read.parquet(f"{out}/transactions.parquet")
    write_transactions(saved.orderBy("tid"), f"{out}/transactions")
    write_feature_list(corpus.build_vocabulary(saved), f"{out}/features")
    return saved


def greedy_standard_corpus(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Which five words split the documents most informatively: ``step, item, entropy, gain``."""
    tx = standard_corpus(spark, folder).transactions
    return greedy_itemset(tx, corpus_features(tx), k)


def partitioned_standard_corpus(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Partitioned 3-word set with two splits by document id: ``itemset, entropy``."""
    tx = standard_corpus(spark, folder).transactions
    miner = single_problem(tx, corpus_features(tx), k, "tid", 2, 2)
    return miner.result().select("itemset", "entropy")


def optimal_word_set(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The truly most informative three words beside the answers of both miners: ``method, itemset, entropy``."""
    tx = cut_lineage(standard_corpus(spark, folder).transactions)
    words = cut_lineage(corpus_features(tx))
    greedy = greedy_itemset(tx, words, k).agg(F.array_sort(F.collect_list("item")).alias("itemset"), F.max("entropy").alias("entropy"))
    partitioned = single_problem(tx, words, k, "tid", 2, 2).result().select("itemset", "entropy")
    known = cut_lineage(greedy.select(F.lit("greedy").alias("method"), "*")
                        .unionByName(partitioned.select(F.lit("partitioned").alias("method"), "*")))
    best = optimal_itemset(tx, words, k, known.agg(F.max("entropy")).first()[0])
    return best.select(F.lit("optimal").alias("method"), "*").unionByName(known)


def greedy_by_language(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Most informative three words within each document language: ``lang, step, item, entropy, gain``."""
    sc = standard_corpus(spark, folder)
    tx = with_lang(sc)
    return greedy_itemset_by_group(tx, corpus_features(sc.transactions), k, ["lang"])


def partitioned_by_language(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Partitioned mining with a split for each language, beside what each language would choose alone.

    Returns per language: ``itemset, entropy`` (the common answer over all documents), ``lang_entropy`` (of that
    answer within the language), ``greedy_itemset`` and ``greedy_entropy``.  Documents without a language are a split.
    """
    tx = cut_lineage(with_lang(standard_corpus(spark, folder)))
    words = corpus_features(tx)
    split = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    best = single_problem(tx.withColumn("split", split), words, k, "split", None, 2).result().first()
    own = tx.groupBy("lang", pattern_mask(F.col("items"), best["itemset"]).alias("pattern")).agg(F.count("*").alias("n")) \
        .groupBy("lang").agg((F.log(F.sum("n")) - F.sum(xlogx(F.col("n"))) / F.sum("n")).alias("lang_entropy"))
    alone = greedy_itemset_by_group(tx, words, k, ["lang"]).groupBy("lang").agg(
        F.array_sort(F.collect_list("item")).alias("greedy_itemset"), F.max("entropy").alias("greedy_entropy"))
    return null_safe_join(own, alone, ["lang"]).select(
        "lang", F.array(*map(F.lit, best["itemset"])).alias("itemset"), F.lit(best["entropy"]).alias("entropy"),
        F.greatest("lang_entropy", F.lit(0.0)).alias("lang_entropy"), "greedy_itemset", "greedy_entropy")


def greedy_trace_stability(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The greedy trace over the documents in two shuffled orders: ``seed, step, item, entropy, gain``.

    Each seed cleans and mines the documents anew; equal traces show that their order does not matter.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    traces = []
    for seed in (1, 2):
        # Persisted, as Spark leaves out a sort whose order the next steps do not need.
        tx = build_standard_corpus(docs.orderBy(F.xxhash64(F.lit(seed), "doc_id")).persist()).transactions
        traces.append(greedy_itemset(tx, corpus_features(tx), k).select(F.lit(seed).alias("seed"), "*"))
    return traces[0].unionByName(traces[1])


def append_corpus_documents(spark: SparkSession, folder: str, first_shard_end: int = 100) -> DataFrame:
    """Append the documents with tid >= 100 to the corpus of those below, keeping old indices.

    Both shards' transactions are written, the second appended after the
    first; only features the first shard lacks are numbered and appended.
    """
    tx = standard_corpus(spark, folder).transactions
    first = tx.where(F.col("tid") < first_shard_end)
    second = tx.where(F.col("tid") >= first_shard_end)
    out = new_output_folder(spark, "appended-corpus")
    write_transactions(first, f"{out}/transactions")
    vocab = corpus.build_vocabulary(first)
    vocab.write.parquet(f"{out}/vocabulary/shard=0")
    write_transactions(second, f"{out}/transactions", mode="append")
    old = spark.read.parquet(f"{out}/vocabulary/shard=0")
    new_only = corpus.append_vocabulary(old, second).join(old.select("item"), "item", "left_anti")
    new_only.write.parquet(f"{out}/vocabulary/shard=1")
    return spark.read.parquet(f"{out}/vocabulary/shard=0", f"{out}/vocabulary/shard=1").select("item", "feature_idx")


def transactions_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standard transactions as text lines, read them back: ``items`` per line."""
    tx = standard_corpus(spark, folder).transactions
    out = new_output_folder(spark, "roundtrip")
    write_transactions(tx, f"{out}/lines", mode="overwrite")
    return read_transactions(spark, f"{out}/lines").select("items")
