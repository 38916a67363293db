"""Connected components of a large graph, by alternating star contractions.

Every round rewires edges towards smaller nodes, so that chains shorten geometrically and
each component ends as a star around its smallest node. Rounds are written to the shared
checkpoint folder; only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (node, other); component is the smallest node reachable.

    Directions, repeated edges and loops do not matter. Nodes without an edge to another
    node are left out.
    """
    links = stage(
        edges.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "components",
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        links = stage(_to_smallest(_larger_to_smallest(links)), "components")
    stars = links.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("smallest"))
    return (
        both.where("other > node").join(smallest, "node")
        .select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = links.join(smallest, "node").where("other <> smallest").select(
        F.col("other").alias("node"), F.col("smallest").alias("other")
    )
    return moved.unionByName(smallest.withColumnRenamed("smallest", "other")).distinct()
