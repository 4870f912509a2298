"""Connected components of a large, sparse graph, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve import runtime


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root``: the smallest node reachable from each node that has an edge.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number
    of rounds grows with the logarithm of the graph's size.  A node with very
    many neighbours is reduced by a partial minimum before the shuffle.  Nodes
    without an edge to another node are not returned; null ends are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = runtime.pin(
        edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = None
    while before != (now := _signature(links)):
        before = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = runtime.pin(
            small.union(least.select("u", F.col("m").alias("v"))).distinct()
        )
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _signature(links: DataFrame) -> tuple:
    code = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(code.cast("decimal(38,0)"))).first())
