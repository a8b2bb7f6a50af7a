"""Connected components of a large graph, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` (long); direction, repeats and loops
    do not matter. Returns ``node`` and ``component``, one row per node that
    has an edge to another; no rows for no edges.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Groups shrink
    to stars in a number of rounds that grows with the logarithm of their size.
    The minimum per node combines before the shuffle, and each round joins
    stored tables, so a node with very many links is split over tasks.
    """
    stars = store_stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    while not _settled(stars):
        both = stars.select("node", "component").union(stars.select("component", "node"))
        larger = _hand_on_smallest(both, F.col("component") > F.col("node"))
        stars = _hand_on_smallest(larger, F.lit(True))
    return stars


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one component, and no component lies in another."""
    roots = stars.select(F.col("component").alias("node"), "component")
    parents = stars.union(roots).groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return parents.where("low < high").isEmpty()


def _hand_on_smallest(neighbours: DataFrame, receives) -> DataFrame:
    """Link every receiving neighbour, and the node itself, to the node's smallest neighbour or itself."""
    smallest = store_stage(
        neighbours.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("least"))
    ).select("centre", F.least("centre", "least").alias("least"))
    handed = (
        neighbours.where(receives)
        .join(smallest, F.col("node") == F.col("centre"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .union(smallest.select("centre", "least"))
    )
    return store_stage(handed.where("node <> component").distinct())
