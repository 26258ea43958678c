"""Connected components of a graph held in a DataFrame, by alternating large-star and small-star steps.

Each step replaces edges by edges to the least neighbour, as joins and grouped minima, so no neighbourhood is ever
gathered in one task.  Every round is written to the shared folder and read back: a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxeval.session import stage


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the least node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(least, "u").select("u", "v", F.least("u", "low").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_least(both).where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    small = _to_least(large)
    return (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node that has an edge to another node: (node, component), the least node it can reach.

    Edges with a null end and loops are ignored; an empty graph gives an empty result.
    """
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges, before = stage(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before or not now[0]:
            break
        edges, before = stage(_round(edges), "components"), now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
