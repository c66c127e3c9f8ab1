"""Mixing of sources to target weights, with a limit on how often a text may be repeated.

Targets follow the weights until a source would be read more than ``max_epochs`` times.  Such a source is
held at that limit and its excess goes to the others by weight, until no source is above its limit.
A target of 1.7 epochs then means every text once and a seeded choice of texts with 0.7 of the words twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infosets.llm.columns import small_side
from infosets.operators.indexing import ordered_index
from infosets.session import cut_lineage, table

WORDS = r"[^\x20\x09-\x0D]+"
# Texts are ordered by a seeded hash of 63 bits; its first 12 bits name a slice of a source.
REST_BITS = 51


def source_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a materialized table of ``source_size`` and ``weight`` (water-filling).

    A source's target is ``level * weight``, at most ``max_epochs * source_size``.  Every pass over the
    table computes the level again without the sources held at their limit; it only rises, so each
    pass holds more sources or ends the search.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, held = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        now = sources.agg(F.count(F.when(full, 1)).alias("held"), F.sum(F.when(full, limit)).alias("fixed"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now["held"] == held or not now["weight"]:
            break
        held, level = now["held"], (total - (now["fixed"] or 0.0)) / now["weight"]
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)) if now["weight"] else limit)


def mix_plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """How each source is read: ``source_size``, ``target``, ``whole`` repetitions and the hash ``cut``.

    ``sized`` has ``source``, ``size`` and ``pick`` (a seeded hash of the document).  Documents with
    ``pick <= cut`` are read once more than ``whole`` times; their words come as near to the rest of the
    target as whole documents can.
    """
    slices = cut_lineage(sized.groupBy("source", F.shiftright("pick", REST_BITS).alias("slice"))
                         .agg(F.sum("size").alias("slice_size")))
    sums = slices.groupBy("source").agg(F.sum("slice_size").cast("long").alias("source_size"))
    ranked = ordered_index(sums, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.withColumn("weight", weight))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    plan = source_targets(ranked, share * total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = cut_lineage(plan.withColumn("whole", F.floor(epochs))
                       .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    # A source has at most 4,096 slices; the rest of its target ends within one of them.
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    p, s = small_side(plan).alias("p"), slices.withColumn("before", before).alias("s")
    last = (s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") >= F.col("rest")))
            .select("s.source", "slice", "before", "rest"))
    last = small_side(cut_lineage(last)).alias("l")
    inside = (sized.alias("d").join(last, F.col("d.source").eqNullSafe(F.col("l.source"))
                                    & (F.shiftright("pick", REST_BITS) == F.col("slice")))
              .select("d.source", "pick", "size", "slice", "before", "rest"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("pick"))
    # The hash that ends the choice: the last text of which at least half lies within the target,
    # or the end of the slice before.
    cuts = (inside.withColumn("reached", reached)
            .groupBy("source", "slice")
            .agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("rest"), F.col("pick"))).alias("cut"))
            .select("source", F.coalesce("cut", F.shiftleft("slice", REST_BITS) - 1).alias("cut")))
    c = cuts.alias("c")
    p = plan.alias("p")
    return cut_lineage(p.join(c, F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                       .select("p.source", "source_size", "target", "whole", "cut"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Add ``repeats`` (how often the mix reads the document), ``source_size`` and ``target`` to ``docs``.

    ``weights`` go to the sources in the order of their names (code points, null last), starting again
    when they run out; the targets sum to ``share`` times all words.  Only a document's id decides whether
    it is read once more, so reruns agree and rows with the same id are treated alike.  Documents without
    words are read as often as their neighbours and add nothing.  Existing columns of these names are replaced.
    """
    pick = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    sized = cut_lineage(docs.select(F.col(source_col).alias("source"), pick.alias("pick"), text_size(text_col)))
    plan = small_side(mix_plan(sized, weights, share, max_epochs)).alias("_plan")
    own = [F.col(f"_docs.`{c}`") for c in docs.columns if c.lower() not in ("repeats", "source_size", "target")]
    pick = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"_docs.`{id_col}`")), 1)
    once_more = F.coalesce((pick <= F.col("_plan.cut")).cast("long"), F.lit(0))
    return (docs.alias("_docs").join(plan, F.col(f"_docs.`{source_col}`").eqNullSafe(F.col("_plan.source")))
            .select(*own, (F.col("_plan.whole") + once_more).alias("repeats"), "_plan.source_size", "_plan.target"))


def text_size(text_col: str) -> Column:
    """Number of words: runs of characters other than blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long").alias("size")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 1.5 times the corpus takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs.select("*", text_size("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
