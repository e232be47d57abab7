"""Connected components of a graph given as links, for any chain length.

Alternating "large star" and "small star" steps (Kiveris et al., 2014): each
step hangs a node's neighbours on the smallest id among them, so the number of
rounds grows with the logarithm of the longest chain. Every step is a minimum
per node (combined map-side) and a join back that adaptive execution can split
when one node has very many links. Rounds run until the links no longer change;
there is no limit that could return unfinished groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_smallest(pairs: DataFrame, keep: F.Column) -> DataFrame:
    """Link each kept neighbour ``v`` of ``u``, and ``u`` itself, to the smallest id around ``u``."""
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    hung = pairs.where(keep).join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lowest.select("u", F.col("low").alias("v"))
    return hung.unionByName(own).where("u > v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node, component (the smallest id reachable), for every node with a link
    to another node. Links with a NULL end or to the node itself are ignored."""
    edges = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both, F.col("v") > F.col("u"))
        edges = _hang_on_smallest(large, F.lit(True)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
