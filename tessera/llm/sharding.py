"""Place rows on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a hash of the row's key, scaled by the
child's weight, and the best draw wins. A child's draw depends on the key, its
own name and its own weight only, so a changed weight moves rows into or out
of that child and nowhere else; a new region takes rows only into itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_ROWS = 100_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only leaves carry a shard number and a weight of their own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Node:
    """A tree of equal shards, filled rack by rack and region by region."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack-{i // per_rack}", tuple(leaves[i:i + per_rack])) for i in range(0, shards, per_rack)]
    return Node("root", tuple(Node(f"region-{i // racks_per_region}", tuple(racks[i:i + racks_per_region]))
                              for i in range(0, len(racks), racks_per_region)))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree plus one region that holds only ``shard``."""
    leaf = Node(f"shard-{shard}", shard=shard, own_weight=weight)
    rack = Node(f"rack-of-{shard}", (leaf,))
    return Node(tree.name, (*tree.children, Node(f"region-of-{shard}", (rack,))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins in proportion to weight."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(unit) / F.lit(node.weight)


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` descends to. Children of weight 0 take nothing."""
    if not tree.children:
        return F.lit(tree.shard)
    children = [c for c in tree.children if c.weight > 0]
    if len(children) == 1:
        return shard_of(key, children[0])
    draws = [_draw(key, c) for c in children]
    lowest = F.least(*draws)
    choice = shard_of(key, children[-1])
    for child, draw in list(zip(children, draws))[-2::-1]:
        choice = F.when(draw == lowest, shard_of(key, child)).otherwise(choice)
    return choice


def assign_shards(rows: DataFrame, key: str, tree: Node, grown: Node | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` and, with ``grown``, ``grown_shard`` under that tree.

    Slots number a shard's rows from 0 without gaps, in a repeatable shuffled
    order. Rows of a shard are dealt by hash into blocks of about 100,000,
    numbered within each block and shifted by the sizes of earlier blocks, so
    no task holds a shard. Rows with equal keys share a shard and get slots of
    their own; a null key is a key like any other; an empty table gives an
    empty one. Pass narrow rows: they are shuffled once.
    """
    placed = rows.withColumn("shard", shard_of(F.col(key), tree))
    if grown is not None:
        placed = placed.withColumn("grown_shard", shard_of(F.col(key), grown))
    blocks = max(1, math.ceil(rows.select(key).count() / SLOT_ROWS))
    order = F.xxhash64(F.col(key), F.lit("slot"))
    placed = placed.withColumn("_order", order).withColumn("_block", F.pmod(F.col("_order"), F.lit(blocks)).cast("int"))
    sizes = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_block").orderBy("_order", key)
    return (placed.withColumn("_number", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "_block"])
            .withColumn("slot", (F.col("_number") + F.col("_offset")).cast("long"))
            .drop("_order", "_block", "_number", "_offset"))
