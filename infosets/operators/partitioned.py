"""The partitioned two-phase miner, for any number of mining problems at once.

A problem is a set of rows (a dataset), its feature list, k, the number of
splits and the shortlist ratio.  For every problem:

1. every split runs k-1 greedy steps on its own rows and row count (all
   splits of all problems advance together, see ``infosets.operators.greedy``);
2. every split proposes P with f for every feature f outside its prefix P,
   with that split's non-zero pattern counts; equal sets from different
   prefixes merge;
3. a candidate is complete when its counts cover all N rows; its partial
   score is -sum (n/N) ln(n/N) over its counted cells with the global N;
4. the ``ratio * k`` incomplete candidates with the highest partial score
   (ties: rounded score, then sorted itemset) and the best complete one are
   shortlisted (``ratio`` null keeps every incomplete candidate);
5. the shortlisted incomplete candidates are recounted exactly over all rows;
   the answer is their best unless the complete one is strictly higher.

Splits with equal prefixes are merged first.  A candidate proposed by one
prefix is scored from sparse counts (its cells are never materialized); a
candidate proposed by several different prefixes - at most (#prefixes)^2
per problem - gets an explicit histogram over its proposers' rows.  The
recount is one scan in which every row is counted once per prefix that has
shortlisted extensions.  Splits are ordinary column values, so the answer
never depends on physical partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infosets.functions.entropy import mask_to_items, pattern_mask, xlogx
from infosets.operators.entropy import extension_gains, gains_of, pattern_counts, pattern_totals
from infosets.operators.greedy import GreedyInput, null_safe_join, rounded, run_rounds, small
from infosets.operators.indexing import ordered_index
from infosets.session import cut_lineage, materialize_small

# Problems and splits are small parameter tables; their sizes are checked before they are broadcast.
PROBLEMS_MAX = 100_000
# First-level buckets of the per-problem top-m shortlist, so no task sorts a whole feature list.
SHORTLIST_BUCKETS = 16
# Split groups and prefixes (problems x splits) carried through the driver up to this many rows.
GROUPS_MAX = 100_000
# Shortlists and their recounts carried through the driver up to this many rows; larger ones are checkpointed.
SHORTLIST_LOCAL_MAX = 100_000


class PartitionedMiner:
    """Stages of the partitioned miner over a table of problems.

    ``tx`` holds the ``by`` columns (which pick a problem's rows), the
    ``split_source`` column and ``items``.  ``features`` holds ``item`` and
    the ``feature_by`` columns.  ``problems`` holds the ``keys`` columns
    (unique per problem), the ``by`` columns, ``k``, ``ratio`` (null: recount
    every incomplete candidate) and ``splits``: a line's split is
    ``split_source mod splits``, or ``split_source`` itself when splits is
    null.  k must already satisfy 1 <= k < F for every problem.
    """

    def __init__(self, tx: DataFrame, features: DataFrame, problems: DataFrame, split_source: str,
                 by: list[str] | None = None, feature_by: list[str] | None = None,
                 keys: list[str] | None = None):
        self.spark = tx.sparkSession
        self.by = list(by or [])
        self.feature_by = list(feature_by or [])
        self.keys = list(keys or ["problem"])
        n_problems = problems.count()
        if n_problems > PROBLEMS_MAX:
            raise ValueError(f"at most {PROBLEMS_MAX} problems per batch")
        if problems.where("k < 1").limit(1).count():
            raise ValueError("k must be at least 1")
        probs = ordered_index(problems, [F.col(c).asc_nulls_first() for c in self.keys], "_pid")
        if self.feature_by:
            fk = ordered_index(features.select(*self.feature_by).distinct(),
                               [F.col(c).asc_nulls_first() for c in self.feature_by], "_fkey")
            self.feats = null_safe_join(features.select(*self.feature_by, "item"), fk, self.feature_by) \
                .select("_fkey", "item").distinct()
            probs = null_safe_join(probs, fk, self.feature_by, "left")
        else:
            self.feats = features.select(F.lit(0).cast("long").alias("_fkey"), "item").distinct()
            probs = probs.withColumn("_fkey", F.lit(0).cast("long"))
        self.feats = self.feats.persist(StorageLevel.MEMORY_AND_DISK)
        probs = materialize_small(probs, PROBLEMS_MAX)
        # Problems on the same rows and splits share one copy of the rows, under the first of them.
        probs = probs.withColumn("_rep", F.min("_pid").over(Window.partitionBy(*self.by, "splits")))
        first = probs.where("_pid = _rep")
        split = F.when(F.col("splits").isNull(), F.col(split_source).cast("string")) \
            .otherwise(F.pmod(F.col(split_source).try_cast("bigint"), F.col("splits")).cast("string"))
        if self.by:
            pb = small(first.select(*self.by, "_rep", "splits"), n_problems, PROBLEMS_MAX)
            rows = null_safe_join(tx.select(*self.by, split_source, "items"), pb, self.by)
        else:
            # Every row belongs to every problem: one copy for each way to split them.
            plist = [(r["_rep"], r["splits"]) for r in first.select("_rep", "splits").collect()]
            expand = F.array(*[F.struct(F.lit(p).cast("long").alias("_rep"), F.lit(sp).cast("int").alias("splits"))
                               for p, sp in plist])
            rows = tx.select(split_source, "items", F.explode(expand).alias("_p")) \
                .select(split_source, "items", "_p._rep", "_p.splits")
        self.rows = rows.select("_rep", split.alias("_split"), "items").persist(StorageLevel.MEMORY_AND_DISK)
        sizes = self.rows.groupBy("_rep").agg(F.count(F.lit(1)).alias("_N"))
        self.problems = materialize_small(
            probs.join(sizes, "_rep", "left").withColumn("_N", F.coalesce("_N", F.lit(0))), PROBLEMS_MAX)
        self.n_problems = n_problems
        self._cache: dict[str, object] = {}

    def _rows_of(self, side: DataFrame, *on: str) -> DataFrame:
        """The rows of every problem in the small table ``side`` (``_pid`` and more), matched by the columns ``on`` too."""
        side = side.join(F.broadcast(self.problems.select("_pid", "_rep")), "_pid")
        return self.rows.join(F.broadcast(side), ["_rep", *on])

    # ----------------------------------------------------------------------------------------
    # stage 1: local greedy prefixes
    # ----------------------------------------------------------------------------------------

    def _families(self) -> tuple[dict[int, int], dict[int, int]]:
        """Problems on the same rows and splits share their split-local greedy rounds.

        Greedy prefixes are nested, so the first k-1 steps of a run to the
        family's largest k-1 are each member's prefix.  Returns (problem ->
        representative problem, representative -> largest k); one row per
        problem of the checked, small problem table.
        """
        if "families" not in self._cache:
            rep, kmax = {}, {}
            for r in self.problems.select("_pid", "_rep", "k").collect():
                rep[r["_pid"]] = r["_rep"]
                kmax[r["_rep"]] = max(int(r["k"]), kmax.get(r["_rep"], 0))
            self._cache["families"] = (rep, kmax)
        return self._cache["families"]

    def _split_groups(self) -> DataFrame:
        if "split_groups" not in self._cache:
            _, kmax = self._families()
            reps = self.spark.createDataFrame([(p, k - 1) for p, k in kmax.items()], "_pid long, _k int")
            sizes = self.rows.groupBy(F.col("_rep").alias("_pid"), "_split").agg(F.count(F.lit(1)).alias("_n"))
            g = ordered_index(sizes, [F.col("_pid"), F.col("_split")], "_gid")
            g = g.join(F.broadcast(reps), "_pid").join(self.problems.select("_pid", "_fkey"), "_pid")
            self._cache["split_groups"] = materialize_small(g, GROUPS_MAX)
        return self._cache["split_groups"]

    def _prefix_state(self) -> DataFrame:
        """``_pid, _split, prefix, ents`` for every problem and split."""
        if "prefix_state" not in self._cache:
            groups = self._split_groups()
            n_groups = groups.count()
            rows = self.rows.join(small(groups.select(F.col("_pid").alias("_rep"), "_split", "_gid"), n_groups), ["_rep", "_split"]) \
                .select("_gid", "items")
            state = run_rounds(GreedyInput(rows, groups.select("_gid", "_n", "_k", "_fkey"), self.feats, n_groups))
            state = state.join(groups.select("_gid", F.col("_pid").alias("_rep"), "_split"), "_gid")
            rep, _ = self._families()
            k_of = {r["_pid"]: int(r["k"]) for r in self.problems.select("_pid", "k").collect()}
            members = self.spark.createDataFrame([(p, r, k_of[p] - 1) for p, r in rep.items()],
                                                 "_pid long, _rep long, _len int")
            out = state.join(F.broadcast(members), "_rep").select(
                "_pid", "_split", F.slice("prefix", 1, F.col("_len")).alias("prefix"),
                F.slice("ents", 1, F.col("_len")).alias("ents"))
            self._cache["prefix_state"] = materialize_small(out, GROUPS_MAX)
        return self._cache["prefix_state"]

    def prefixes(self) -> DataFrame:
        """``keys..., split_id, step, item, entropy, gain``: each split's k-1 greedy steps."""
        st = self._prefix_state()
        z = st.select("_pid", "_split", "ents", F.posexplode(F.arrays_zip("prefix", "ents")).alias("pos", "z"))
        prev = F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("ents")[F.col("pos") - 1])
        tr = z.select("_pid", "_split", (F.col("pos") + 1).cast("int").alias("step"), F.col("z.prefix").alias("item"),
                      F.col("z.ents").alias("entropy"), (F.col("z.ents") - prev).alias("gain"))
        return self._with_keys(tr).select(*self.keys, F.col("_split").alias("split_id"),
                                          "step", "item", "entropy", "gain")

    def _with_keys(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.problems.select("_pid", *self.keys)), "_pid")

    # ----------------------------------------------------------------------------------------
    # prefix groups, decided on the driver from the (small) prefix table
    # ----------------------------------------------------------------------------------------

    def _plan(self) -> dict:
        if "plan" in self._cache:
            return self._cache["plan"]
        k_of = {r["_pid"]: int(r["k"]) for r in self.problems.select("_pid", "k").collect()}
        per_pid: dict[int, dict[str, list[str]]] = {}
        # One row per (problem, split) with at most k-1 items.
        for r in self._prefix_state().select("_pid", "_split", "prefix").collect():
            per_pid.setdefault(r["_pid"], {})[r["_split"]] = list(r["prefix"])
        qrows, smap, shared, shared_rows = [], [], [], []
        qid = 0
        sid = 0
        for pid in sorted(per_pid):
            keys: dict[tuple, int] = {}
            qsets: list[tuple[int, frozenset]] = []
            for split in sorted(per_pid[pid]):
                prefix = per_pid[pid][split]
                key = tuple(sorted(prefix))
                if key not in keys:
                    keys[key] = qid
                    qrows.append((qid, pid, prefix))
                    qsets.append((qid, frozenset(prefix)))
                    qid += 1
                smap.append((pid, split, keys[key]))
            k = k_of[pid]
            seen: set = set()
            for i in range(len(qsets)):
                for j in range(i + 1, len(qsets)):
                    union = qsets[i][1] | qsets[j][1]
                    if len(union) != k or union in seen:
                        continue
                    seen.add(union)
                    proposers = [q for q, s in qsets if s <= union and len(union - s) == 1]
                    owner = proposers[0]
                    owner_set = dict(qsets)[owner]
                    cset = sorted(union)
                    shared.append((pid, cset, sid, owner, sorted(union - owner_set)[0]))
                    for split, q in ((s, q) for (p, s, q) in smap if p == pid):
                        if q in proposers:
                            shared_rows.append((pid, split, sid, cset))
                    sid += 1
        spark = self.spark
        plan = {
            "qtab": spark.createDataFrame(qrows, "_qid int, _pid long, _q array<string>"),
            "splitmap": spark.createDataFrame(smap, "_pid long, _split string, _qid int"),
            "shared": spark.createDataFrame(shared, "_pid long, itemset array<string>, _sid int, _oqid int, _oitem string"),
            "shared_rows": spark.createDataFrame(shared_rows, "_pid long, _split string, _sid int, _cset array<string>"),
            "n_q": len(qrows),
            "n_shared": len(shared),
        }
        self._cache["plan"] = plan
        return plan

    def _local_counts(self) -> DataFrame:
        if "local_counts" not in self._cache:
            plan = self._plan()
            rows = self._rows_of(plan["splitmap"], "_split") \
                .join(F.broadcast(plan["qtab"].select("_qid", "_q")), "_qid")
            counts = pattern_counts(rows, ["_qid"], "_q")
            self._cache["local_counts"] = counts.persist(StorageLevel.MEMORY_AND_DISK)
        return self._cache["local_counts"]

    def _candidates(self) -> DataFrame:
        """``_pid, _qid, _q, item, itemset`` for every single-proposer candidate."""
        plan = self._plan()
        q = plan["qtab"].join(self.problems.select("_pid", "_fkey"), "_pid")
        cand = self.feats.join(F.broadcast(q), "_fkey").where(~F.array_contains(F.col("_q"), F.col("item")))
        cand = cand.select("_pid", "_qid", "_q", "item", F.array_sort(F.concat("_q", F.array("item"))).alias("itemset"))
        if plan["n_shared"]:
            cand = cand.join(F.broadcast(plan["shared"].select("_pid", "itemset")), ["_pid", "itemset"], "left_anti")
        return cand

    def _shared_histogram(self) -> DataFrame:
        """``_pid, _sid, itemset, pattern, n`` of the candidates several prefixes propose."""
        plan = self._plan()
        rows = self._rows_of(plan["shared_rows"], "_split")
        counted = rows.select("_pid", "_sid", "_cset", pattern_mask(F.col("items"), F.col("_cset")).alias("mask")) \
            .groupBy("_pid", "_sid", "_cset", "mask").agg(F.count(F.lit(1)).alias("n"))
        return counted.select("_pid", "_sid", F.col("_cset").alias("itemset"),
                              mask_to_items(F.col("mask"), F.col("_cset")).alias("pattern"),
                              F.col("n").cast("long").alias("n"))

    # ----------------------------------------------------------------------------------------
    # stage 2: the merged histogram, only when asked for
    # ----------------------------------------------------------------------------------------

    def merged_histogram(self) -> DataFrame:
        """``keys..., itemset, pattern, n``: extensions' non-zero cells summed across splits."""
        counts = self._local_counts()
        tot = pattern_totals(counts, ["_qid"])
        c1 = counts.where(F.col("item").isNotNull()).select("_qid", "pattern", "item", F.col("n").alias("c1"))
        # Each candidate meets the (at most 2^(k-1)) patterns of its own prefix: an equi-join on the prefix id.
        dense = self._candidates().join(tot, "_qid").join(c1, ["_qid", "pattern", "item"], "left") \
            .withColumn("c1", F.coalesce("c1", F.lit(0)).cast("long"))
        base = mask_to_items(F.col("pattern"), F.col("_q"))
        with_f = dense.select("_pid", "itemset", F.array_sort(F.concat(base, F.array("item"))).alias("pattern"),
                              F.col("c1").alias("n"))
        without_f = dense.select("_pid", "itemset", F.array_sort(base).alias("pattern"),
                                 (F.col("c") - F.col("c1")).alias("n"))
        out = with_f.unionByName(without_f).where(F.col("n") > 0)
        if self._plan()["n_shared"]:
            out = out.unionByName(self._shared_histogram().select("_pid", "itemset", "pattern", "n"))
        return self._with_keys(out).select(*self.keys, "itemset", "pattern", "n")

    # ----------------------------------------------------------------------------------------
    # stage 3: coverage and partial scores
    # ----------------------------------------------------------------------------------------

    def _scored(self) -> DataFrame:
        if "scored" in self._cache:
            return self._cache["scored"]
        plan = self._plan()
        counts = self._local_counts()
        stats = pattern_totals(counts, ["_qid"]).groupBy("_qid") \
            .agg(F.sum("c").alias("_nq"), F.sum(xlogx(F.col("c"))).alias("_gq"))
        gains = extension_gains(counts, ["_qid"])
        n = F.col("_N").cast("double")
        cand = self._candidates().join(gains, ["_qid", "item"], "left") \
            .join(small(stats, plan["n_q"]), "_qid") \
            .join(small(self.problems.select("_pid", "_N"), self.n_problems), "_pid")
        sum_g = F.col("_gq") - F.coalesce(F.col("gsum"), F.lit(0.0))
        score = (F.col("_nq").cast("double") * F.log(n) - sum_g) / n
        scored = cand.select("_pid", "_qid", "item", "itemset", F.col("_nq").alias("covered"), score.alias("score"), "_N")
        if plan["n_shared"]:
            sh = self._shared_histogram().groupBy("_pid", "_sid").agg(
                F.sum("n").alias("covered"), F.sum(xlogx(F.col("n"))).alias("_g"))
            sh = sh.join(F.broadcast(plan["shared"]), ["_pid", "_sid"]) \
                .join(small(self.problems.select("_pid", "_N"), self.n_problems), "_pid")
            sh = sh.select("_pid", F.col("_oqid").alias("_qid"), F.col("_oitem").alias("item"), "itemset", "covered",
                           ((F.col("covered").cast("double") * F.log(n) - F.col("_g")) / n).alias("score"), "_N")
            scored = scored.unionByName(sh)
        scored = scored.withColumn("complete", F.col("covered") == F.col("_N")) \
            .withColumn("score", F.greatest(F.col("score"), F.lit(0.0))) \
            .withColumn("covered", F.col("covered").cast("long"))
        self._cache["scored"] = scored
        return scored

    def coverage(self) -> DataFrame:
        """``keys..., itemset, covered, complete, score`` for every merged candidate."""
        return self._with_keys(self._scored()).select(*self.keys, "itemset", "covered", "complete", "score")

    # ----------------------------------------------------------------------------------------
    # stage 4: shortlist
    # ----------------------------------------------------------------------------------------

    def _shortlist(self) -> DataFrame:
        if "shortlist" in self._cache:
            return self._cache["shortlist"]
        scored = self._scored()
        probs = small(self.problems.select("_pid", (F.col("ratio") * F.col("k")).alias("_m")), self.n_problems)
        inc = scored.where(~F.col("complete")).join(probs, "_pid")
        order = [rounded("score").desc(), F.col("itemset").asc()]
        # Top m per problem in two levels: per (prefix, hash bucket), then per problem over the survivors.
        bucket = F.pmod(F.xxhash64("item"), F.lit(SHORTLIST_BUCKETS))
        w1 = Window.partitionBy("_pid", "_qid", bucket).orderBy(*order)
        lvl1 = inc.withColumn("_r1", F.row_number().over(w1)) \
            .where(F.col("_m").isNull() | (F.col("_r1") <= F.col("_m")))
        capped = lvl1.where(F.col("_m").isNotNull())
        w2 = Window.partitionBy("_pid").orderBy(*order)
        top = capped.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= F.col("_m"))
        everything = lvl1.where(F.col("_m").isNull()).withColumn("rank", F.lit(None).cast("int"))
        cols = ["_pid", "_qid", "item", "itemset", "complete", "score", "rank"]
        incomplete = top.select(*cols).unionByName(everything.select(*cols))
        best = scored.where(F.col("complete")).groupBy("_pid").agg(
            F.min(F.struct((-rounded("score")).alias("r"), F.col("itemset"), F.col("score"), F.col("_qid"),
                           F.col("item"))).alias("b"))
        complete = best.select("_pid", "b._qid", "b.item", "b.itemset", F.lit(True).alias("complete"),
                               "b.score", F.lit(1).alias("rank"))
        out = incomplete.unionByName(complete).withColumn("rank", F.col("rank").cast("int"))
        # With a ratio the shortlist holds at most ratio * k + 1 rows per problem.
        out = materialize_small(out, SHORTLIST_LOCAL_MAX)
        self._cache["shortlist"] = out
        return out

    def shortlist(self) -> DataFrame:
        """``keys..., itemset, complete, score, rank`` (rank within its own group)."""
        return self._with_keys(self._shortlist()).select(*self.keys, "itemset", "complete", "score", "rank")

    # ----------------------------------------------------------------------------------------
    # stage 5: exact recount and the answer
    # ----------------------------------------------------------------------------------------

    def _verified(self) -> DataFrame:
        if "verified" in self._cache:
            return self._cache["verified"]
        sl = self._shortlist()
        plan = self._plan()
        inc = sl.where(~F.col("complete"))
        needed = inc.select("_pid", "_qid").distinct().join(F.broadcast(plan["qtab"].select("_qid", "_q")), "_qid")
        needed = materialize_small(needed, GROUPS_MAX)
        n_needed = needed.count()  # at most the number of prefixes
        rows = self._rows_of(needed).select("_qid", pattern_mask(F.col("items"), F.col("_q")).alias("pattern"), "items")
        totals = rows.groupBy("_qid", "pattern").agg(F.count(F.lit(1)).alias("c"))
        g_all = totals.groupBy("_qid").agg(F.sum(xlogx(F.col("c"))).alias("_g"))
        # Only shortlisted items are counted; the others leave before the aggregation.
        listed = small(inc.select("_qid", "item").distinct(), inc.count(), SHORTLIST_LOCAL_MAX)
        counts = rows.select("_qid", "pattern", F.explode("items").alias("item")).join(listed, ["_qid", "item"], "left_semi") \
            .groupBy("_qid", "pattern", "item").agg(F.count(F.lit(1)).alias("n"))
        gains = gains_of(counts, totals, ["_qid"])
        n = F.col("_N").cast("double")
        exact = inc.join(gains, ["_qid", "item"], "left").join(small(g_all, n_needed, PROBLEMS_MAX), "_qid") \
            .join(small(self.problems.select("_pid", "_N"), self.n_problems), "_pid")
        ent = F.log(n) - F.col("_g") / n + F.coalesce(F.col("gsum"), F.lit(0.0)) / n
        recount = exact.select("_pid", "itemset", F.lit(False).alias("complete"), F.greatest(ent, F.lit(0.0)).alias("entropy"))
        comp = sl.where(F.col("complete")).select("_pid", "itemset", "complete", F.col("score").alias("entropy"))
        both = recount.unionByName(comp)
        pick = both.groupBy("_pid").agg(
            F.min(F.when(~F.col("complete"), F.struct((-rounded("entropy")).alias("r"), F.col("itemset"),
                                                      F.col("entropy")))).alias("bi"),
            F.max(F.when(F.col("complete"), F.struct(rounded("entropy").alias("r"), F.col("itemset")))).alias("bc"))
        use_inc = F.col("bi").isNotNull() & (F.col("bc").isNull() | ~(F.col("bc.r") > -F.col("bi.r")))
        pick = pick.select("_pid", F.when(use_inc, F.col("bi.itemset")).otherwise(F.col("bc.itemset")).alias("_chosen"),
                           use_inc.alias("_recounted"))
        out = both.join(small(pick, self.n_problems), "_pid") \
            .withColumn("chosen", F.col("itemset") == F.col("_chosen"))
        out = materialize_small(out, SHORTLIST_LOCAL_MAX)
        self._cache["verified"] = out
        return out

    def verified(self) -> DataFrame:
        """``keys..., itemset, complete, entropy, chosen`` for every shortlisted candidate."""
        return self._with_keys(self._verified()).select(*self.keys, "itemset", "complete", "entropy", "chosen")

    def result(self) -> DataFrame:
        """One row per problem: ``keys..., itemset, entropy, recounted``."""
        v = self._verified().where("chosen")
        return self._with_keys(v).select(*self.keys, "itemset", "entropy", F.col("_recounted").alias("recounted"))

    def close(self) -> None:
        """Release persisted frames."""
        self.rows.unpersist()
        self.feats.unpersist()
        lc = self._cache.get("local_counts")
        if isinstance(lc, DataFrame):
            lc.unpersist()


def single_problem(tx: DataFrame, features: DataFrame, k: int, split_source: str, splits: int | None = 2,
                   ratio: int | None = 2) -> PartitionedMiner:
    """A miner for one problem over all of ``tx``; k is checked against the feature count."""
    from infosets.operators.greedy import check_k

    check_k(k, features.select("item").distinct().count())
    if tx.limit(1).count() == 0:
        raise ValueError("no transactions")
    if ratio is not None and int(ratio) < 1:
        raise ValueError("ratio must be at least 1 or None")
    if splits is not None and int(splits) < 1:
        raise ValueError("splits must be at least 1")
    spark = tx.sparkSession
    problems = spark.createDataFrame([(0, int(k), ratio, splits)], "problem int, k int, ratio int, splits int")
    return PartitionedMiner(tx, features, problems, split_source)


def partitioned_itemset(tx: DataFrame, features: DataFrame, k: int, split_source: str = "split_id",
                        splits: int | None = None, ratio: int | None = 2) -> DataFrame:
    """The partitioned miner's answer on one table: ``itemset, entropy, recounted``."""
    miner = single_problem(tx, features, k, split_source, splits, ratio)
    return cut_lineage(miner.result().select("itemset", "entropy", "recounted"))
