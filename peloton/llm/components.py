"""Connected components of a graph held in DataFrames, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (u, v)``; ``root`` is the smallest node reachable.

    Every round links the larger neighbours of each node to its smallest
    neighbour, then does the same with the smaller ones, until nothing changes.
    Links are pre-aggregated per node and each round's are checkpointed.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select("v", "u"))
        edges = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        # Now every edge leads from a node to a smaller one.
        low = _lowest(edges)
        edges = (edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", F.col("low").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select("v", "v").distinct()))
