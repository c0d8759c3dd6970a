"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); component is its smallest node.

    Alternating star contractions: each node hangs its larger neighbours, then its
    smaller ones, below the smallest node it knows, until nothing moves. A node's
    links are aggregated, never gathered, so a hub of any degree is no burden.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("parent"), "node").alias("low"))
        large = both.join(lowest, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node")
        moved = small.where("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        edges = stored(lowest.select("node", F.col("low").alias("parent")).union(moved).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 1_000_003)).first()
        if state == before:
            break
        before = state
    found = edges.select("node", F.col("parent").alias("component"))
    return found.union(edges.select("parent", "parent")).distinct()
