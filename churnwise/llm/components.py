"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")


def _attached(links: DataFrame, keep_nodes: bool) -> DataFrame:
    """Attach the neighbours b of each node a to the least of a and them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_nodes:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: node, component.

    links: pairs a, b of numbers, in any order; pairs with a null and links of a node with itself say nothing.
    Nodes without links are not returned. Every round attaches the larger and then the smaller neighbours of each
    node to the least one, until only stars are left; the rounds grow with the logarithm of the number of nodes.
    """
    links = links.select("a", "b").where("a != b").distinct()
    before = None
    while True:
        larger = _attached(_both_ways(links), keep_nodes=False)
        links = stored(_attached(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), keep_nodes=True))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
