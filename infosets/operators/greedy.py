"""Greedy forward selection over many groups of rows at once.

Every group (the whole table, a split, a language, a dataset, one problem of
a batch) has its own rows and row count N, its own feature list and its own
k.  All groups advance in the same Spark jobs.  One round is:

1. find the pattern of every row on its group's prefix, from a small table of
   the prefixes, and count the rows of each pattern;
2. explode the items and count (group, pattern, item) with map-side partial
   aggregation;
3. join these counts with the pattern totals and sum
   g(c) - g(c1) - g(c - c1) by (group, item): the entropy gain of adding the
   item, with g(x) = x ln x (see ``infosets.operators.entropy``);
4. keep listed features only and pick each group's winner with a
   min-aggregate over (-rounded entropy, item).

A feature that never meets the group's rows has gain 0 and is still
selectable: the group's smallest unused feature competes at the current
entropy.  Ties go to the higher entropy rounded to 9 decimals, then the
smaller item.  The per-group state (prefix, entropies) is the only thing
carried between rounds; it is small and its lineage is cut every round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infosets.functions.entropy import WORD_BITS
from infosets.operators import numbered
from infosets.operators.entropy import gains_of
from infosets.operators.indexing import ordered_index
from infosets.session import cut_lineage, local_table, materialize_small

# Per-group state is broadcast and carried through the driver while there are at most this many groups.
GROUPS_BROADCAST_MAX = 100_000
# Feature tables up to this many rows are broadcast into the semi join that keeps listed items.
FEATURES_BROADCAST_MAX = 2_000_000
# Pattern totals are broadcast while groups x 2^step stays under this bound.
TOTALS_BROADCAST_MAX = 1 << 20

TRACE_COLUMNS = ["step", "item", "entropy", "gain"]


def rounded(col: Column | str) -> Column:
    """Entropy rounded to 9 decimals: the tie-breaking key."""
    return F.round(F.col(col) if isinstance(col, str) else col, 9)


def check_k(k: int | None, n_features: int) -> int:
    """Validate k: 1 <= k < F."""
    if k is None or int(k) < 1 or int(k) >= n_features:
        raise ValueError(f"k must satisfy 1 <= k < F (F = {n_features}), got {k}")
    return int(k)


def null_safe_join(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join on ``by`` treating nulls as equal (a null key is a group of its own)."""
    if not by:
        raise ValueError("null_safe_join needs at least one key column")
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`")) for c in by]
    extra = [F.col(f"_r.`{c}`") for c in right.columns if c not in by]
    return lt.join(rt, cond, how).select("_l.*", *extra)


def small(df: DataFrame, n_rows: int, limit: int = GROUPS_BROADCAST_MAX) -> DataFrame:
    """Broadcast ``df`` when its known row count is within ``limit``."""
    return F.broadcast(df) if n_rows <= limit else df


@dataclass
class GreedyInput:
    """Prepared input of the round engine.

    rows:   ``_gid, items`` (persisted by the engine)
    groups: ``_gid, _n, _k, _fkey`` one row per group; ``_k`` may be 0
    feats:  ``_fkey, item`` the feature list of every feature key
    """

    rows: DataFrame
    groups: DataFrame
    feats: DataFrame
    n_groups: int


def _carry(state: DataFrame, n_groups: int) -> DataFrame:
    """Cut the state's lineage: through the driver while small and checked, else a checkpoint."""
    if n_groups <= GROUPS_BROADCAST_MAX:
        return local_table(state, state.toArrow())
    return cut_lineage(state)


def _pattern(size: int) -> Column:
    """The number of a row's pattern on its group's ``prefix`` of ``size`` items; an array where that exceeds a long.

    Each item is looked up on its own, so the expression is compiled as a whole.
    """
    words = []
    for start in range(0, max(size, 1), WORD_BITS):
        held = [F.when(F.array_contains("items", F.get("prefix", F.lit(i))), F.lit(1 << i - start).cast("long")).otherwise(F.lit(0).cast("long"))
                for i in range(start, min(start + WORD_BITS, size))]
        words.append(sum(held, F.lit(0).cast("long")))
    return words[0] if len(words) == 1 else F.array(*words)


def _gains(rows: DataFrame, state: DataFrame, size: int, broadcast_totals: bool, only: DataFrame | None = None) -> DataFrame:
    """(_gid, item, gsum) of every item that occurs, or of those in ``only`` (``_gid, item``), beside the prefixes of ``size`` items."""
    rows = rows.join(state.select("_gid", "prefix"), "_gid").select("_gid", _pattern(size).alias("pattern"), "items")
    totals = rows.groupBy("_gid", "pattern").agg(F.count(F.lit(1)).alias("c"))
    items = rows.select("_gid", "pattern", F.explode("items").alias("item"))
    if only is not None:
        items = items.join(only, ["_gid", "item"], "left_semi")
    counts = items.groupBy("_gid", "pattern", "item").agg(F.count(F.lit(1)).alias("n"))
    return gains_of(counts, totals, ["_gid"], broadcast_totals)


ACTIVE = "size(prefix) < _k"


def _advanced(state: DataFrame, cand: DataFrame) -> DataFrame:
    """The state after each active group took the best of its candidates ``_gid, item, ent``.

    ``sure`` tells whether the winner also beats all items that were not among the candidates.
    """
    best = cand.groupBy("_gid").agg(F.min(F.struct((-rounded("ent")).alias("r"), "item", "ent")).alias("b")) \
        .select("_gid", F.col("b.item").alias("b_item"), F.col("b.ent").alias("b_ent"))
    fallback = F.get(F.filter(F.col("smallest"), lambda x: ~F.array_contains(F.col("prefix"), x)), F.lit(0))
    nxt = state.join(best, "_gid", "left").withColumn("f_item", fallback)
    take_best = F.col("b_item").isNotNull() & (
        (rounded("b_ent") > rounded("h"))
        | ((rounded("b_ent") == rounded("h"))
           & (F.col("f_item").isNull() | (F.col("b_item") < F.col("f_item")))))
    item = F.when(take_best, F.col("b_item")).otherwise(F.col("f_item"))
    ent = F.when(take_best, F.col("b_ent")).otherwise(F.col("h"))
    sure = F.coalesce(rounded("b_ent") > rounded(F.col("h") + F.col("rest")), F.lit(False))
    active = F.expr(ACTIVE)
    return nxt.select("_gid", "_fkey", "_n", "_k", "smallest",
                      F.when(active, F.concat("prefix", F.array(item))).otherwise(F.col("prefix")).alias("prefix"),
                      F.when(active, F.concat("ents", F.array(ent))).otherwise(F.col("ents")).alias("ents"),
                      F.when(active, ent).otherwise(F.col("h")).alias("h"), "rest", (~active | sure).alias("sure"))


def run_rounds(inp: GreedyInput) -> DataFrame:
    """Run every group's greedy rounds; returns ``_gid, prefix, ents``.

    Rows are numbered first (see ``infosets.operators.numbered``) unless there are too many groups, patterns or features
    for every task to hold them.
    """
    if inp.n_groups <= GROUPS_BROADCAST_MAX:
        groups = inp.groups.select("_gid", "_n", "_k", "_fkey").collect()
        if len(groups) << min(max((g["_k"] for g in groups), default=0), WORD_BITS) <= TOTALS_BROADCAST_MAX:
            feats = inp.feats.select("_fkey", "item").limit(FEATURES_BROADCAST_MAX + 1).toArrow()
            if feats.num_rows <= FEATURES_BROADCAST_MAX:
                return _numbered_rounds(inp, groups, feats)
    return _joined_rounds(inp)


def _numbered_rounds(inp: GreedyInput, table: list[Row], feats: pa.Table) -> DataFrame:
    """``run_rounds`` on numbered rows, with the groups' table and the features at hand."""
    feats = feats.filter(feats["item"].is_valid()).group_by(["_fkey", "item"]).aggregate([]).sort_by([("_fkey", "ascending"), ("item", "ascending")])
    keys = feats["_fkey"].to_numpy()
    bounds = {int(key): (int(np.searchsorted(keys, key)), int(np.searchsorted(keys, key, "right"))) for key in np.unique(keys)}
    items = feats["item"].combine_chunks()
    groups = [numbered.Group(r["_gid"], r["_n"], r["_k"], *bounds.get(r["_fkey"], (0, 0)), np.array([r["_n"]])) for r in table]
    lists = {key: items[first:last] for key, (first, last) in bounds.items()}
    list_of = {r["_gid"]: r["_fkey"] for r in table}
    numbered.mine(numbered.number_items(inp.rows, lists, list_of), groups, max(1, len(items)))
    state = [(g.gid, [items[i].as_py() for i in g.prefix], g.ents) for g in groups]
    return inp.rows.sparkSession.createDataFrame(pa.table(list(zip(*state)) or [[], [], []], schema=pa.schema(
        [("_gid", pa.int64()), ("prefix", pa.list_(pa.string())), ("ents", pa.list_(pa.float64()))])))


def _joined_rounds(inp: GreedyInput) -> DataFrame:
    """``run_rounds`` on rows as they are, with tables for all that grows with groups, patterns or features.

    What an item adds to the entropy can only fall as the prefix grows.  A round therefore counts the items that
    added most when all were counted last.  If a group's winner does not clearly beat what any other item added
    then, all items are counted again.
    """
    feats = inp.feats.select("_fkey", "item").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    rows = inp.rows.select("_gid", "items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        k_max = inp.groups.agg(F.max("_k")).first()[0] or 0
        listed = small(feats, feats.count(), FEATURES_BROADCAST_MAX)
        # The k_max + 1 smallest features of each list: the fallback when no occurring feature gains.
        w = Window.partitionBy("_fkey").orderBy("item")
        smallest = feats.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k_max + 1) \
            .groupBy("_fkey").agg(F.array_sort(F.collect_list("item")).alias("smallest"))
        state = inp.groups.join(smallest, "_fkey", "left").select(
            "_gid", "_fkey", "_n", "_k", F.coalesce("smallest", F.array().cast("array<string>")).alias("smallest"),
            F.array().cast("array<string>").alias("prefix"), F.array().cast("array<double>").alias("ents"),
            F.lit(0.0).alias("h"), F.lit(0.0).alias("rest"), F.lit(True).alias("sure"))
        state = _carry(state, inp.n_groups)
        top = None
        for step in range(k_max):
            st = small(state.where(ACTIVE), inp.n_groups)

            def candidates(only: DataFrame | None) -> DataFrame:
                gains = _gains(rows, st, step, inp.n_groups << step <= TOTALS_BROADCAST_MAX, only)
                gains = gains.join(st.select("_gid", "_fkey", "_n", "h", "prefix"), "_gid").where(~F.array_contains("prefix", F.col("item")))
                gains = gains if only is not None else gains.join(listed, ["_fkey", "item"], "left_semi")
                return gains.select("_gid", "item", (F.col("h") + F.col("gsum") / F.col("_n")).alias("ent"))

            nxt = None
            if top is not None:
                nxt = _carry(_advanced(state, candidates(top)), inp.n_groups)
            if nxt is None or nxt.where(~F.col("sure")).take(1):
                everything = candidates(None).persist(StorageLevel.MEMORY_AND_DISK)
                nxt = _carry(_advanced(state, everything), inp.n_groups)
                if step + 1 < k_max:
                    order = Window.partitionBy("_gid").orderBy(F.desc("ent"), "item")
                    best = cut_lineage(everything.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= numbered.TOP_ITEMS + 1))
                    top = small(best.where(F.col("_r") <= numbered.TOP_ITEMS).select("_gid", "item"), inp.n_groups * numbered.TOP_ITEMS, FEATURES_BROADCAST_MAX)
                    others = best.where(F.col("_r") > numbered.TOP_ITEMS).join(st.select("_gid", "h"), "_gid") \
                        .select("_gid", (F.col("ent") - F.col("h")).alias("_rest"))
                    nxt = _carry(nxt.join(others, "_gid", "left").withColumn("rest", F.coalesce("_rest", F.lit(0.0))).drop("_rest"), inp.n_groups)
                everything.unpersist()
            state = nxt
        return state.select("_gid", "prefix", "ents")
    finally:
        rows.unpersist()
        feats.unpersist()


def trace_rows(state: DataFrame) -> DataFrame:
    """``_gid, step, item, entropy, gain`` from the final state."""
    z = state.select("_gid", "ents", F.posexplode(F.arrays_zip("prefix", "ents")).alias("pos", "z"))
    prev = F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("ents")[F.col("pos") - 1])
    return z.select("_gid", (F.col("pos") + 1).cast("int").alias("step"), F.col("z.prefix").alias("item"),
                    F.col("z.ents").alias("entropy"), (F.col("z.ents") - prev).alias("gain"))


def greedy_itemset(tx: DataFrame, features: DataFrame, k: int) -> DataFrame:
    """Greedy forward selection over the whole table: ``step, item, entropy, gain``.

    Step s adds the feature not yet chosen that maximizes H(X with f); the
    entropy column is H after the step and gain its increase.  Requires
    1 <= k < F; empty input raises ``ValueError``.
    """
    spark = tx.sparkSession
    rows = tx.select(F.lit(0).cast("long").alias("_gid"), "items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        if n == 0:
            raise ValueError("no transactions")
        feats = materialize_small(features.select(F.lit(0).cast("long").alias("_fkey"), "item").distinct(), FEATURES_BROADCAST_MAX)
        check_k(k, feats.count())
        groups = spark.createDataFrame(pa.table({"_gid": [0], "_n": [n], "_k": pa.array([int(k)], pa.int32()), "_fkey": [0]}))
        return trace_rows(run_rounds(GreedyInput(rows, groups, feats, 1))).drop("_gid").orderBy("step")
    finally:
        rows.unpersist()


def prepare_groups(tx: DataFrame, features: DataFrame, k: int | DataFrame, by: list[str],
                   feature_by: list[str] | None = None, on_invalid: str = "raise") -> tuple[GreedyInput, DataFrame]:
    """Build the round engine's input for groups ``by`` of ``tx``.

    ``features`` holds ``item`` and, when ``feature_by`` is given, the columns
    (a subset of ``by``) that pick each group's own feature list.  ``k`` is an
    int or a DataFrame with the ``by`` columns and ``k``.  Groups whose k is
    outside 1..F-1 raise ``ValueError`` (``on_invalid='raise'``) or are left
    out (``'skip'``).  Returns the input and the group table (``_gid, by...``).
    """
    feature_by = list(feature_by or [])
    sizes = tx.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    if isinstance(k, DataFrame):
        sizes = null_safe_join(sizes, k.select(*by, F.col("k").cast("int").alias("_k")), by)
    else:
        sizes = sizes.withColumn("_k", F.lit(int(k)))
    if feature_by:
        fk = ordered_index(features.select(*feature_by).distinct(), [F.col(c).asc_nulls_first() for c in feature_by], "_fkey")
        feats = null_safe_join(features.select(*feature_by, "item"), fk, feature_by).select("_fkey", "item").distinct()
        sizes = null_safe_join(sizes, fk, feature_by, "left")
    else:
        feats = features.select(F.lit(0).cast("long").alias("_fkey"), "item").distinct()
        sizes = sizes.withColumn("_fkey", F.lit(0).cast("long"))
    nf = feats.groupBy("_fkey").agg(F.count(F.lit(1)).alias("_f"))
    sizes = sizes.join(nf, "_fkey", "left").withColumn("_f", F.coalesce("_f", F.lit(0)))
    valid = (F.col("_k") >= 1) & (F.col("_k") < F.col("_f"))
    if on_invalid == "raise":
        bad = sizes.where(~valid).limit(1).collect()
        if bad:
            raise ValueError(f"k must satisfy 1 <= k < F for every group; got k={bad[0]['_k']} with F={bad[0]['_f']}")
    else:
        sizes = sizes.where(valid)
    groups = cut_lineage(ordered_index(sizes, [F.col(c).asc_nulls_first() for c in by], "_gid"))
    n_groups = groups.count()
    g = small(groups.select(*by, "_gid"), n_groups)
    rows = null_safe_join(tx.select(*by, "items"), g, by).select("_gid", "items")
    if n_groups > GROUPS_BROADCAST_MAX:
        rows = rows.repartition("_gid")
    inp = GreedyInput(rows, groups.select("_gid", "_n", "_k", "_fkey"), feats, n_groups)
    return inp, groups.select("_gid", *by)


def greedy_itemset_by_group(tx: DataFrame, features: DataFrame, k: int | DataFrame, by: list[str] | str,
                            feature_by: list[str] | None = None, on_invalid: str = "raise") -> DataFrame:
    """Independent greedy selection inside every group of rows.

    Each group uses its own rows and row count, and the full feature list
    (or its own, with ``feature_by``).  Returns ``by..., step, item, entropy,
    gain``; a null group key is a group of its own.
    """
    by = [by] if isinstance(by, str) else list(by)
    if not by:
        return greedy_itemset(tx, features, int(k))
    inp, groups = prepare_groups(tx, features, k, by, feature_by, on_invalid)
    if inp.n_groups == 0:
        schema = ", ".join(f"`{c}` {t}" for c, t in tx.select(*by).dtypes)
        return tx.sparkSession.createDataFrame([], f"{schema}, step int, item string, entropy double, gain double")
    state = run_rounds(inp)
    return trace_rows(state).join(small(groups, inp.n_groups), "_gid").select(*by, *TRACE_COLUMNS)
