"""Connected components of a graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankweave.session import cut_lineage


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v): link u's larger neighbours, and u itself, to the least of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _point_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    starred = _point_to_least(down)
    return (
        starred.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        .where("u != v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list with the least node it can reach.

    ``edges`` has two long columns ``u`` and ``v``. Returns ``node, component`` for
    the nodes that have an edge to another node; self-loops are ignored, repeated
    edges count once. The number of passes grows with the logarithm of the largest
    component, and no pass gathers a component in one task.
    """
    current = cut_lineage(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        # A forest of stars is a fixed point; counts and sums change until then.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
