"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infosets.llm.columns import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the component's smallest node.

    Every round joins each node's neighbours to the smallest of them, first the larger neighbours and then the
    others, until nothing changes; a component of any shape becomes a star within a logarithmic number of rounds.
    """
    edges = written(_ordered(edges))
    before = None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_ordered(_joined(ways).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))))
        down = edges.unionByName(edges.select("a", F.col("a").alias("b")))
        edges = written(_ordered(_joined(down).select(F.col("b").alias("a"), F.col("least").alias("b"))))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _joined(ways: DataFrame) -> DataFrame:
    """Each way out of node ``a`` with the least of ``a`` and its neighbours."""
    ways = written(ways)
    least = written(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    return ways.join(least, "a")
