"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietfeed.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for the ends of the (a, b) links, two long columns.

    Nodes that links connect, directly or not, share a component; it is named by one of them.

    Each round merges every node into the neighbour, or itself, that comes first in an order by
    hash.  That order is random, so long chains shrink by a constant factor a round, whatever
    their ids.  Links inside a merged node vanish, and the rounds end when none is left.
    """
    merges = []
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        # Hashes of different longs differ, so the order has no ties.
        first = ends.groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("near"))
        target = F.when(F.xxhash64("near") < F.xxhash64("a"), F.col("near")).otherwise(F.col("a"))
        merged = stored(first.select(F.col("a").alias("node"), target.alias("component")), "merged-nodes")
        merges.append(merged)
        for end in "ab":
            links = links.join(merged.select(F.col("node").alias(end), F.col("component").alias(f"new_{end}")), end)
        links = stored(links.where("new_a != new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop()
    while merges:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = merges.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found
