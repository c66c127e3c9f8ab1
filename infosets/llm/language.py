"""Language identification that goes by words first and by shorter and shorter character n-grams after that.

A known word speaks for a language as often as that language uses it.  An unseen word is judged by its
longest n-grams that are known at all, from five characters down to one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.shards import text_shards, with_columns
from infosets.session import cut_lineage, table

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies by language for words and for n-grams of each length."""

    def __init__(self, langs: list[str], counts: dict[int, dict[str, list[int]]]):
        """``counts``: by n-gram length, 0 for whole words, the occurrences of each in every language."""
        self.langs = langs
        self.tables = {n: self._logs(c) for n, c in counts.items()}

    def _logs(self, counts: dict[str, list[int]]) -> dict[str, tuple[float, ...]]:
        totals = [sum(c) + len(counts) for c in zip(*counts.values())]
        return {w: tuple(math.log((x + 0.1) / t) for x, t in zip(c, totals)) for w, c in counts.items()}

    def word_scores(self, word: str) -> tuple[float, ...]:
        """Log frequency of the word in each language, or the mean over its longest known n-grams."""
        known = self.tables.get(0, {}).get(word)
        if known:
            return known
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            grams = self.tables.get(n, {})
            found = [g for i in range(len(padded) - n + 1) if (g := grams.get(padded[i:i + n]))]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.langs)

    def predict(self, text: str | None, memory: dict[str, tuple[float, ...]]) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = WORD.findall(text.lower()) if text else []
        if not self.langs or not any(any(map(str.isalpha, w)) for w in words):
            return UNKNOWN, 0.0
        scores = []
        for w in words:
            s = memory.get(w)
            if s is None:
                s = memory[w] = self.word_scores(w)
            scores.append(s)
        sums = [math.fsum(x) for x in zip(*scores)]
        best = max(range(len(sums)), key=sums.__getitem__)
        return self.langs[best], 1 / math.fsum(math.exp(x - sums[best]) for x in sums)


def fit_languages(labelled: DataFrame, max_texts: int = 20_000, max_words: int = 200_000,
                  max_grams: int = 50_000, seed: int = 5) -> LanguageModel:
    """Count words and n-grams of ``text`` by ``lang`` over a seeded sample of about ``max_texts`` rows.

    The ``max_words`` commonest words and, of each length, the ``max_grams`` commonest n-grams make the model.
    Rows without text or lang are ignored.
    """
    labelled = labelled.select("lang", "text").dropna()
    share = min(max_texts / max(labelled.count(), 1), 1.0)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < int(share * (1 << 20)) if share < 1 else F.lit(True)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = cut_lineage(labelled.where(drawn).select("lang", words.alias("gram")).groupBy("lang", "gram")
                         .agg(F.count("*").alias("count")))
    langs = sorted(r[0] for r in counts.select("lang").distinct().collect())
    tables = {}
    for n in range(LONGEST + 1):
        grams = counts
        if n:
            padded = F.concat(F.lit(" "), "gram", F.lit(" "))
            cut = F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, F.lit(n)))
            grams = (counts.where(F.length("gram") + 2 >= n).select("lang", F.explode(cut).alias("gram"), "count")
                     .where("gram != ' '").groupBy("lang", "gram").agg(F.sum("count").alias("count")))
        by_lang = [F.coalesce(F.sum(F.when(F.col("lang") == x, F.col("count"))), F.lit(0)) for x in langs]
        top = (grams.groupBy("gram").agg(F.sum("count").alias("n"), F.array(*by_lang).alias("by_lang"))
               .where("n > 1").orderBy(F.desc("n"), "gram").limit(max_grams if n else max_words))
        tables[n] = {r["gram"]: r["by_lang"] for r in top.toLocalIterator()} if langs else {}
    return LanguageModel(langs, {n: t for n, t in tables.items() if t})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, judged by the whole text.

    A text that is null or has no letter gets ``und`` and 0.  Existing columns of the two names are replaced.
    """
    own = docs.drop("lang_pred", "score")
    schema = own.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_shards(batches, text_col):
            memory: dict[str, tuple[float, ...]] = {}
            found = [shared.value.predict(t, memory) for t in batch.column(text_col).to_pylist()]
            yield with_columns(batch, {"lang_pred": pa.array([x[0] for x in found], pa.string()),
                                       "score": pa.array([x[1] for x in found], pa.float64())})

    return own.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those with a known one."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
