"""Brand baskets: transactions built from orders, one row per order with its parts' brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infosets.operators.greedy import greedy_itemset, greedy_itemset_by_group
from infosets.operators.partitioned import single_problem
from infosets.session import table


def build_brand_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``tid, items``: each order's distinct brands, sorted; orders without a brand give ``[]``.

    Lines whose part is missing or has a null brand add nothing, and repeated
    lines change nothing.  The join on part key and the aggregation by order
    are ordinary shuffles; the brand sets are small per order.
    """
    lines = lineitem.select(F.col("l_orderkey").alias("tid"), F.col("l_partkey").alias("p_partkey"))
    brands = lines.join(part.select("p_partkey", "p_brand"), "p_partkey", "left")
    return brands.groupBy("tid").agg(F.array_sort(F.collect_set("p_brand")).alias("items"))


def brand_features(part: DataFrame) -> DataFrame:
    """Every distinct non-null brand, as a feature list (``item``)."""
    return part.where(F.col("p_brand").isNotNull()).select(F.col("p_brand").alias("item")).distinct()


def brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction per order: ``tid, items`` (its distinct brands)."""
    return build_brand_baskets(table(spark, folder, "lineitem"), table(spark, folder, "part"))


def brand_basket_greedy(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Which five brands best tell orders apart: ``step, item, entropy, gain``."""
    part = table(spark, folder, "part")
    return greedy_itemset(brand_baskets(spark, folder), brand_features(part), k)


def brand_greedy_by_nation(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Within each customer nation, the three brands that best tell its orders apart.

    An order whose customer or nation is missing falls in the null group.
    """
    tx = brand_baskets(spark, folder)
    orders = table(spark, folder, "orders").select(F.col("o_orderkey").alias("tid"), "o_custkey")
    cust = table(spark, folder, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    nation = table(spark, folder, "nation").select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    link = orders.join(cust, "o_custkey").join(F.broadcast(nation), "c_nationkey").select("tid", "nation")
    grouped = tx.join(link.dropDuplicates(["tid"]), "tid", "left")
    part = table(spark, folder, "part")
    return greedy_itemset_by_group(grouped, brand_features(part), k, ["nation"])


def partitioned_brand_baskets(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Partitioned 3-brand set with two splits by order key: ``itemset, entropy``."""
    part = table(spark, folder, "part")
    miner = single_problem(brand_baskets(spark, folder), brand_features(part), k, "tid", 2, 2)
    return miner.result().select("itemset", "entropy")
