"""Toxicity of documents: toxic words are tagged in context, and a document's score sums up its words.

Documents are labelled as a whole.  Words and word beginnings that occur in toxic documents far more often
than chance allows label the words of those documents; a conditional random field is trained on them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.llm.shards import in_shards
from infosets.llm.toxic_spans import PREFIXES, WORD, ToxicTagger, word_features
from infosets.session import cut_lineage, table

SPANS = "array<struct<start:int,end:int,score:double>>"
TOXIC = 0.3
# Text whose words are held as Python strings at once.
SHARD_BYTES = 1 << 20


def toxic_features(sample: DataFrame, limit: int) -> list[str]:
    """Words and word beginnings that mark toxic documents (``toxic`` 1 or 0), the surest first.

    Kept are those ten times commoner in toxic documents whose log-likelihood ratio chance would reach
    for less than a tenth of a feature.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    starts = F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.array(*map(F.lit, PREFIXES)), lambda n: n <= F.length(w)),
        lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("-")))))
    counts = cut_lineage(sample.select("toxic", F.explode(F.array_distinct(F.concat(words, starts))).alias("feature"))
                         .groupBy("feature").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
                         .where("bad > 2"))
    docs = sample.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    bad, good = docs["bad"] or 0, docs["good"] or 0
    if not bad or not good:
        return []
    share, n = bad / (bad + good), F.col("bad") + F.col("good")
    ratio = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") / (n * share))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0.0))
    least = 2 * math.log(10 * max(counts.count(), 1))
    top = counts.where((ratio > 10) & (surprise > least)).orderBy(surprise.desc(), "feature").limit(limit)
    return [r["feature"] for r in top.collect()]


def fit_toxicity(labelled: DataFrame, max_texts: int = 20_000, max_features: int = 20_000, max_tagged: int = 3_000,
                 seed: int = 3) -> ToxicTagger:
    """Train on ``text`` and ``toxic`` (1 or 0).

    Features come from a seeded sample of about ``max_texts`` rows and the chain from ``max_tagged`` of these, half of
    them toxic, of at most 20,000 characters, one of each group of copies.  Rows without text or label are ignored; without
    examples of both kinds nothing is toxic.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna().where("toxic in (0, 1)")
    share = max_texts / max(labelled.count(), 1)
    order = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30))
    sample = labelled.withColumn("order", order).where(F.col("order") < int(min(share, 1.0) * (1 << 30)))
    # Copies of one toxic text would make all its words look toxic; they share their longest word.
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w), w)))
    sample = cut_lineage(sample.withColumn("longest", longest).dropDuplicates(["longest", "toxic"]).drop("longest"))
    features = toxic_features(sample, max_features)
    tagger, known = ToxicTagger(features), set(features)
    texts, tags, toxics = [], [], []
    for toxic in (0, 1) if features else ():
        some = sample.where((F.col("toxic") == toxic) & (F.length("text") <= 20_000)).orderBy("order").limit(max_tagged // 2)
        for row in some.select("text").toLocalIterator():
            words = [w.lower() for w in WORD.findall(row["text"])]
            texts.append(words)
            toxics.append(toxic)
            tags.append([int(bool(toxic) and not known.isdisjoint(word_features(w))) for w in words])
    tagger.fit(texts, tags)
    places, weights, sizes = _word_weights(texts, tagger, {})
    tagger.fit_documents(tagger.marginals(places, weights, sizes), sizes, toxics)
    return tagger


def _word_weights(texts: list[list[str]], tagger: ToxicTagger, memory: dict[str, float]) -> tuple[list, list, list]:
    """Positions and weights of the words with features, and the number of words, of each text."""
    places, weights = [], []
    for words in texts:
        for w in set(words).difference(memory):
            memory[w] = tagger.word_weight(w)
        found = np.fromiter(map(memory.__getitem__, words), np.float64, len(words))
        places.append(np.flatnonzero(found))
        weights.append(found[places[-1]])
    return places, weights, [len(w) for w in texts]


def toxicity_of(spark: SparkSession, tagger: ToxicTagger, text: Column) -> Column:
    """``score`` (0 to 1) and ``toxic_spans`` of a text; only the text goes to Python and only these come back.

    The score weighs the surest toxic word, the number of toxic words to expect and the length; the spans (start, end in code
    points, end exclusive, and score) are the words of a marginal probability above 0.3, neighbours joined.  Null texts count
    as empty and score 0.
    """
    shared = spark.sparkContext.broadcast(tagger)

    def score(column: pa.Array) -> pa.Array:
        model, texts = shared.value, column.to_pylist()
        words = [[w.lower() for w in WORD.findall(t)] if t else [] for t in texts]
        places, weights, sizes = _word_weights(words, model, {})
        marginals = model.marginals(places, weights, sizes)
        spans = [_spans(t, p[m > TOXIC], m[m > TOXIC]) for t, p, m in zip(texts, places, marginals)]
        return pa.StructArray.from_arrays([
            pa.array(model.document_scores(marginals, sizes), pa.float64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
            ["score", "toxic_spans"])

    def scored(column: pa.Array) -> pa.Array:
        return in_shards(score, SHARD_BYTES)(column)

    return F.arrow_udf(scored, f"struct<score:double,toxic_spans:{SPANS}>")(text)


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, text_col: str = "text") -> DataFrame:
    """Add the fields of ``toxicity_of`` to the documents; existing columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("score", "toxic_spans")]
    found = docs.select(F.struct(*own).alias("row"), toxicity_of(docs.sparkSession, tagger, F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")


def _spans(text: str | None, places: np.ndarray, scores: np.ndarray) -> list[dict]:
    """Where the words at these positions stand in the text, neighbours joined."""
    if not len(places):
        return []
    wanted, out, before = dict(zip(places.tolist(), scores.tolist())), [], -2
    for i, m in enumerate(WORD.finditer(text)):
        if i in wanted:
            if i == before + 1:
                out[-1] |= {"end": m.end(), "score": max(out[-1]["score"], wanted[i])}
            else:
                out.append({"start": m.start(), "end": m.end(), "score": wanted[i]})
            before = i
    return out


def fit_on_tables(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> ToxicTagger:
    """Train on documents labelled in ``labels`` (``doc_id, toxic``), about ``max_rows`` of them.

    The drawn labels are few enough to travel to the documents.  Ids that are repeated or null are ignored.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    share = min(max_rows / max(labels.count(), 1), 1.0)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = drawn.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    return fit_toxicity(cut_lineage(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    tagger = fit_on_tables(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), tagger)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                         "toxic_spans")
