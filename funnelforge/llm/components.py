"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``, longs); ``root`` is the smallest node reachable.

    Each round points all neighbours of a node at the smallest one, first the
    larger neighbours, then the smaller ones, until every component is a star.
    Sums are combined before each shuffle and joins may split a node with many
    edges, so no task holds all edges of one node.
    """
    links = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        star = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every edge of ``star`` leads from a node down to a smaller one.
        down = star.groupBy("a").agg(F.min("b").alias("m"))
        moved = star.join(down, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = store(moved.union(down).distinct(), "links")
        now = _state(links)
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = now


def _state(links: DataFrame) -> tuple:
    """Count and checksum of all links: equal when a round has changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
