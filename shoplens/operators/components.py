"""Connected components of a link table, by alternating large and small stars.

Each pass links every node to the smallest node it sees, first among its larger
neighbours, then among its smaller ones. Nothing but one flag per pass reaches
the driver. A node with very many links costs one row per link: its neighbours'
minimum is aggregated before the shuffle, and the join back is an ordinary
equi-join, which adaptive execution can split. Passes are written to the shared
folder, so a lost executor costs no recomputation of earlier passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources import tables


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not per_node.agg(F.max(F.col("up") + F.col("down")) > 1).first()[0]


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star pass; ``edges`` holds (a, b) with a > b, each once."""
    down = edges.select(F.col("a").alias("hub"), F.col("b").alias("other"))
    seen = down.union(edges.select(F.col("b").alias("hub"), F.col("a").alias("other"))) \
        if larger else down
    least = seen.groupBy("hub").agg(F.min("other").alias("least"))
    least = least.select("hub", F.least("hub", "least").alias("least"))
    linked = seen.join(least, "hub")
    if larger:
        linked = linked.where("other > hub")
    moved = linked.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select(F.col("hub").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Links may repeat, run either way and join a node to itself; nulls are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    edges = tables.staged(edges, "links")
    while not _are_stars(edges):
        edges = tables.staged(_to_smallest(_to_smallest(edges, True), False), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
