"""Connected components of a graph by alternating stars, in a logarithmic number of rounds.

Each round hangs a node's larger neighbours on its smallest one, then its smaller
neighbours and itself on the smallest of those. Only minima are gathered, never a
node's whole neighbourhood, and adaptive execution may split the joins of a hub.
Every round is checkpointed to the shared folder, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.session import checkpoint_root


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges (a, b)``; root is the component's smallest node."""
    checkpoint_root(edges.sparkSession)
    least = F.min("b").alias("least")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := _state(edges)):
        both = edges.union(edges.select("b", "a"))
        root = both.groupBy("a").agg(least).select("a", F.least("a", "least").alias("least"))
        large = both.join(root, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        root = large.groupBy("a").agg(least)
        small = large.join(root, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(root).distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())


def connected_components(links: DataFrame, member: str = "member", group: str = "group") -> DataFrame:
    """(member, component) for every member of ``links``; members of a group belong together.

    The component is named by its smallest member. Each member is linked to the
    smallest of its group, never to all others, so a large group costs one row a member.
    """
    checkpoint_root(links.sparkSession)
    rows = links.select(F.col(member).alias("a"), F.col(group).alias("g")).distinct().checkpoint()
    roots = components(rows.join(rows.groupBy("g").agg(F.min("a").alias("b")), "g").select("a", "b"))
    members = rows.select(F.col("a").alias("node")).distinct().join(roots, "node", "left")
    return members.select(F.col("node").alias(member), F.coalesce("root", "node").alias("component"))
