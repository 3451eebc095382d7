"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _nearest_root(edges: DataFrame) -> DataFrame:
    """Per node ``a``: ``root``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("root"))


def _is_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a root that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge to another.

    Each round links larger neighbours, then smaller ones, to the smallest
    node seen (alternating stars), which ends in one star per component after
    a number of rounds that grows with the logarithm of the table. Joins, not
    windows, spread the smallest node, so the neighbours of one node may fill
    many tasks. Edges in either direction, repeated or from a node to itself
    are fine; nulls are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = cut_lineage(links.filter((F.col("a") != F.col("b")) & edges[a].isNotNull() & edges[b].isNotNull()).distinct())
    while not _is_stars(links):
        both = links.union(links.select("b", "a"))
        large = (both.join(_nearest_root(both), "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        roots = _nearest_root(large)
        small = large.join(roots, "a").select("b", "root").union(roots.select("a", "root")).toDF("a", "b")
        links = cut_lineage(small.filter(F.col("a") != F.col("b")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
