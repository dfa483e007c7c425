"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the edges (a, b) the smallest node it is connected to: (node, component).

    Alternates two steps until the edges no longer change (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): each node's larger neighbours, then its smaller ones, are tied to the
    smallest node around. Every component ends as a star, in a number of rounds that grows with the
    logarithm of its size. Each round reads the edges that the one before wrote.
    """
    now = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while (mark := _mark(now)) != seen:
        seen = mark
        now = stage(_tie_smaller(_tie_larger(now)), "edges")
    star = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return star.union(star.select("component", "component").distinct())


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Edges from each node's larger neighbours to the smallest of the node and its neighbours."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    up = edges.select(F.col("b").alias("node"), F.col("a").alias("larger"))
    return (up.join(least, "node", "left")
            .select(F.col("larger").alias("a"), F.coalesce("least", "node").alias("b")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Edges from each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()
