"""Connected components of large link tables in a number of rounds that grows with the log of their length.

Each round rewires every link towards the smallest node seen so far: first
from the larger neighbours of each node ("large star"), then from its smaller
ones ("small star"). Chains shrink to stars, so a chain of n nodes needs about
log n rounds where passing labels from neighbour to neighbour needs n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomood.session import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per row (u, v) of ``links``: v's link to the smallest of u and all its v.

    The minima are stored before the join, so that both sides are read through
    a plain shuffle and Spark can split the rows of a node with very many links.
    """
    least = stored(links.groupBy("u").agg(F.min("v").alias("least"))
                   .withColumn("least", F.least("u", "least")), "least")
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest reachable node.

    Null ends and self-links are ignored, repeated links count once, and an
    empty table gives an empty result. Runs to the fixed point.
    """
    a, b = links.columns[:2]
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(),
                   "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both).where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        large = stored(large, "large_star")
        small = _towards_smallest(large)
        small = small.select("u", F.col("least").alias("v")).unionByName(
            small.where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v")))
        edges = stored(small.distinct(), "small_star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
