"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.common import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of comparable ids, each linked node and its smallest reachable node.

    Returns ``(node, component)``. Rounds of two steps turn every component into a star
    around its smallest node: first each node hangs its larger neighbours on the smallest
    one it knows, then its smaller neighbours. Distances shrink by a constant factor in each
    round. Only aggregated minima meet per node, so a node with very many links is no
    bottleneck; the links of a round are written, so a lost executor repeats one round.
    Links to a node itself and links with a null end are ignored.
    """
    edges = written(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        hung = _hang(both, larger=True)
        hung = _hang(hung, larger=False)
        edges = written(spark, hung, "links")
        now = _state(edges)
        if now == state:
            break
        state = now
    stars = edges.select(F.col("v").alias("node"), F.col("m").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest id at that node."""
    least = edges.groupBy("v").agg(F.min("m").alias("least")).select(
        F.col("v").alias("at"), F.least("least", "v").alias("least"))
    met = edges.join(least, F.col("v") == F.col("at"))
    if larger:
        moved = met.where("m > v").select(F.col("m").alias("v"), F.col("least").alias("m"))
    else:
        moved = met.select(F.explode(F.array("v", "m")).alias("v"), F.col("least").alias("m"))
    return moved.where("v <> m").distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the links, to see when they stop changing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first())
