"""Miner launch requests: validation and a batched runner.

A request names an algorithm (1 greedy, 2 partitioned), a dataset, k and,
for the partitioned miner, the number of splits (null means 2) and the
shortlist ratio (null means recount every incomplete candidate).  All
requests are validated before any mining.  Valid requests are answered in
batches: greedy requests of one dataset share one greedy run up to their
largest k (step k of that trace is the k-itemset), and all partitioned
requests run as one batch of problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.functions.text import is_blank_expr
from infosets.operators.greedy import greedy_itemset_by_group
from infosets.operators.partitioned import PartitionedMiner
from infosets.plans.baskets import basket_features, basket_transactions
from infosets.session import new_output_folder, table
from infosets.sources.versioned import VersionedTable


def request_checks(requests: DataFrame, basket_lines: DataFrame, feature_lines: DataFrame) -> DataFrame:
    """Every request with ``reason``: the first rule it breaks, or null when valid."""
    datasets = basket_lines.select("dataset").distinct().withColumn("_has_lines", F.lit(True))
    f = feature_lines.where(~is_blank_expr(F.col("item"))).groupBy("dataset") \
        .agg(F.countDistinct("item").alias("_f"))
    r = requests.join(datasets, "dataset", "left").join(f, "dataset", "left") \
        .withColumn("_f", F.coalesce("_f", F.lit(0)))
    alg2 = F.col("algorithm") == 2
    reason = (F.when(F.col("algorithm").isNull() | ~F.col("algorithm").isin(1, 2), F.lit("bad_algorithm"))
              .when(F.col("_has_lines").isNull(), F.lit("unknown_dataset"))
              .when(F.col("k").isNull(), F.lit("missing_k"))
              .when((F.col("k") < 1) | (F.col("k") >= F.col("_f")), F.lit("k_out_of_range"))
              .when(alg2 & F.col("splits").isNotNull() & (F.col("splits") < 1), F.lit("bad_splits"))
              .when(alg2 & F.col("ratio").isNotNull() & (F.col("ratio") < 1), F.lit("bad_ratio")))
    return r.withColumn("reason", reason).drop("_has_lines", "_f")


def validate_mining_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the miners must reject: ``request_id, reason``."""
    checked = request_checks(table(spark, folder, "mining_requests"), table(spark, folder, "basket_lines"),
                             table(spark, folder, "feature_lines"))
    return checked.where(F.col("reason").isNotNull()).select("request_id", "reason")


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``request_id, status, itemset, entropy`` for every request."""
    checked = request_checks(table(spark, folder, "mining_requests"), table(spark, folder, "basket_lines"),
                             table(spark, folder, "feature_lines"))
    checked = checked.persist()
    valid = checked.where(F.col("reason").isNull())
    tx = basket_transactions(spark, folder)
    feats = basket_features(spark, folder)
    parts = []

    greedy_req = valid.where(F.col("algorithm") == 1).select("request_id", "dataset", "k")
    kmax = greedy_req.groupBy("dataset").agg(F.max("k").alias("k"))
    if kmax.limit(1).count():
        gtx = tx.join(F.broadcast(kmax.select("dataset")), "dataset")
        trace = greedy_itemset_by_group(gtx, feats, kmax, ["dataset"], feature_by=["dataset"])
        steps = trace.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("step", "item", "entropy"))).alias("_s"))
        g = greedy_req.join(steps, "dataset").select(
            "request_id", F.array_sort(F.slice(F.col("_s.item"), 1, F.col("k"))).alias("itemset"),
            F.element_at(F.col("_s.entropy"), F.col("k")).alias("entropy"))
        parts.append(g)

    part_req = valid.where(F.col("algorithm") == 2) \
        .select("request_id", "dataset", "k", "ratio", F.coalesce("splits", F.lit(2)).alias("splits"))
    problems = part_req.select("dataset", "k", "ratio", "splits").distinct() \
        .select(F.col("dataset").alias("p_dataset"), F.col("k").alias("p_k"), F.col("ratio").alias("p_ratio"),
                F.col("splits").alias("p_splits"), "dataset", "k", "ratio", "splits")
    if problems.limit(1).count():
        names = [r[0] for r in problems.select("dataset").distinct().collect()]  # a handful of datasets
        miner = PartitionedMiner(tx.where(F.col("dataset").isin(names)), feats, problems, "line_no",
                                 by=["dataset"], feature_by=["dataset"],
                                 keys=["p_dataset", "p_k", "p_ratio", "p_splits"])
        res = miner.result()
        cond = [part_req["dataset"] == res["p_dataset"], part_req["k"] == res["p_k"],
                part_req["ratio"].eqNullSafe(res["p_ratio"]), part_req["splits"] == res["p_splits"]]
        parts.append(part_req.join(res, cond).select("request_id", "itemset", "entropy"))

    answered = None
    for p in parts:
        answered = p if answered is None else answered.unionByName(p)
    out = checked.select("request_id", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))
    if answered is not None:
        out = out.join(answered, "request_id", "left")
    else:
        out = out.withColumn("itemset", F.lit(None).cast("array<string>")).withColumn("entropy", F.lit(None).cast("double"))
    return out.select("request_id", "status", "itemset", "entropy")


def run_mining_requests(spark: SparkSession, folder: str, results_path: str | None = None) -> DataFrame:
    """Validate and run every launch request, upserting one result per request id.

    ``results_path`` is the results table; a fresh one in the shared folder
    when not given.  Returns the results of this run.
    """
    answers = answer_requests(spark, folder)
    results = VersionedTable(spark, results_path or new_output_folder(spark, "mining-results"), ["request_id"])
    return results.upsert(answers)
