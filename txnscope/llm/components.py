"""Connected components of a link table by alternating star steps, each a few joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.sources.sinks import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``root``, for every node of ``links`` (columns ``a`` and ``b``).

    Every step moves links towards the smallest neighbour, so chains shorten by half and each component ends
    as a star. Links never leave the executors, and each step starts from a checkpoint.
    """
    edges = checkpointed(links.where("a != b").select("a", "b").distinct())
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != seen:
        seen = now
        edges = checkpointed(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("root", "root"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbours and itself."""
    near = _both_ways(edges)
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    lowest = near.groupBy("a").agg(F.min("b").alias("low"))
    moved = near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).where("a != b").distinct()
