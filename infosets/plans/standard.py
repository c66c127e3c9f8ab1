"""The standard corpus: the shared ``documents`` table cleaned into transactions.

The prose of ``documents`` is invented, so an English dictionary is no use;
the dictionary and the stop list are derived from the corpus itself.  Tokens
are ranked by document frequency (descending, then token ascending); ranks 1
to 10,000 form the dictionary and ranks 1 to 20 the stop words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.operators import corpus
from infosets.session import spread, table

DICTIONARY_SIZE = 10_000
STOP_WORDS = 20


@dataclass
class StandardCorpus:
    """The stages of the standard cleaning job, all lazy DataFrames.

    Normalized texts and transactions are persisted, as feature lists and miners read them several times.
    """

    documents: DataFrame
    normalized: DataFrame
    dictionary: DataFrame
    stop_words: DataFrame
    transactions: DataFrame

    @cached_property
    def tokens(self) -> DataFrame:
        # Texts are brought together by document before they are split, so that their tokens, many times as large, need not be moved.
        texts = self.normalized.repartition("doc_id").persist(StorageLevel.MEMORY_AND_DISK)
        texts.count()  # Spark knows how persisted rows are placed only once they are there.
        return corpus.tokenize(texts)

    @property
    def dictionary_tokens(self) -> DataFrame:
        return corpus.keep_dictionary_words(self.tokens, self.dictionary)

    @property
    def kept_tokens(self) -> DataFrame:
        return corpus.drop_stop_words(self.dictionary_tokens, self.stop_words)


def build_standard_corpus(documents: DataFrame, min_items: int = 1, dictionary_size: int = DICTIONARY_SIZE,
                          stop_words: int = STOP_WORDS) -> StandardCorpus:
    """Run the cleaning job on ``documents`` (``doc_id, text, lang``).  Rows with the same ``doc_id`` are one document."""
    docs = documents.select("doc_id", "text", "lang")
    texts = spread(docs)
    if texts is not docs:
        texts = texts.persist(StorageLevel.MEMORY_AND_DISK)  # a few files' texts, moved once
    normalized = corpus.normalize_text(texts).persist(StorageLevel.MEMORY_AND_DISK)
    whole = not docs.groupBy("doc_id").count().where("count > 1").take(1)
    # Documents in one row each are ranked and cleaned as they are read, and their normalized texts are not kept.
    frequency = corpus.text_frequency(texts) if whole else corpus.document_frequency(corpus.tokenize(normalized))
    ranked = corpus.top_ranked_words(frequency, dictionary_size)
    dictionary = ranked.select("item")
    stop = ranked.where(F.col("rank") <= stop_words).select("item")
    words = corpus.words_to_keep(dictionary, stop) if whole else None
    if words is None:
        tokens = corpus.keep_dictionary_words(corpus.tokenize(normalized), dictionary)
        tx = corpus.to_transactions(corpus.drop_stop_words(tokens, stop))
    else:
        # A document in one row is cleaned where it is, without moving its tokens.
        tx = corpus.items_of_texts(texts.select("doc_id", "text"), words).withColumnRenamed("doc_id", "tid")
    tx = corpus.filter_min_items(tx, min_items).persist(StorageLevel.MEMORY_AND_DISK)
    return StandardCorpus(docs, normalized, dictionary, stop, tx)


def standard_corpus(spark: SparkSession, folder: str, min_items: int = 1) -> StandardCorpus:
    """The standard corpus of ``<folder>/documents.parquet``."""
    return build_standard_corpus(table(spark, folder, "documents"), min_items)


def with_lang(sc: StandardCorpus) -> DataFrame:
    """Standard transactions with their document's language: ``tid, items, lang``."""
    langs = sc.documents.select(F.col("doc_id").alias("tid"), "lang")
    return sc.transactions.join(langs, "tid")


def corpus_features(tx: DataFrame) -> DataFrame:
    """All distinct items of a set of transactions, as a feature list (``item``)."""
    return tx.select(F.explode("items").alias("item")).distinct()
