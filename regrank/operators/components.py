"""Connected components of a graph given as links.

The graph is reduced to stars by two alternating steps.  The large step links
every larger neighbour of a node to the node's smallest neighbour; the small
step links the smaller neighbours, and the node itself, to the smallest.  Both
keep components intact and shorten paths, so the number of rounds grows with
the logarithm of the longest path, and the loop ends when nothing changes.  A
step is one combinable ``min`` aggregation and one join; a node with very many
neighbours is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regrank.session import ensure_checkpoint_dir


def _large_step(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_step(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def star_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node that is not its component's smallest.

    ``links`` has one row per link between ``a`` and ``b`` (any orderable
    type).  Links from a node to itself and links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pair = links.where(F.col(a) != F.col(b))
    edges = pair.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        edges = _small_step(_large_step(edges)).checkpoint()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node linked to it.

    ``edges`` has one row per (node, key); nodes that share a key are linked.
    Rows with a NULL key still declare the node.  A key shared by many nodes
    links each of them to the smallest, never to one another.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(F.col("n").isNotNull()).distinct()
    hubs = pairs.where(F.col("k").isNotNull()).groupBy("k").agg(F.min("n").alias("hub"))
    found = star_components(pairs.join(hubs, "k").select("n", "hub"), "n", "hub")
    return (pairs.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
