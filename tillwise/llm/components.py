"""Connected components of an edge table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.storage import checkpoint


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours under the smallest one: larger neighbours of every node, or the smaller ones of each."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    hung = both.join(least, "u")
    if large:
        moved = hung.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return moved.filter("u <> v").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v: long), component being the smallest reachable node.

    Alternates the two star operations until nothing moves, which takes a
    number of passes logarithmic in the longest chain. Each pass is written to
    the shared checkpoint folder, so a lost executor costs one pass at most.
    Repeated edges and loops are harmless; an empty table gives an empty one.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    state = F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
    edges, before = checkpoint(edges), None
    while (now := edges.agg(*state).first()) != before and now.n:
        before = now
        edges = checkpoint(_star(_star(edges, large=True), large=False))
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
