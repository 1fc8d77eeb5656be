"""Groups of records that share values, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.session import cut_lineage


def _to_least(edges: DataFrame) -> DataFrame:
    """Add ``m``: the least of ``u`` and all its ``v``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``u, v`` with the least node it can reach.

    Nodes are of any type that sorts. Returns ``node, component`` for nodes with an edge to
    another node. Each pass links nodes to the least of their neighbours, so the number of
    passes grows with the logarithm of a component's length, and no task gathers a component.
    """
    links = cut_lineage(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        # First larger neighbours move to the least one, then each node with its smaller ones.
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _to_least(larger).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = cut_lineage(smaller.where("u != v").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now


def group_by_shared_values(df: DataFrame, key: str, values: Sequence[Column], group: str, count: str) -> DataFrame:
    """Group the keys that share a value in the same place of ``values``, however long the chain.

    ``key`` is unique. Records are linked to their values and never to each other, so a value
    that many share costs one link each. A null value links nothing. Returns ``key``,
    ``group`` (the least key of the group) and ``count`` (its keys).
    """
    # Keys sort before values, so the least node of a group is a key.
    own = F.struct(F.lit(0).alias("place"), F.col(key).alias("value"))
    shared = F.array(*[F.when(v.isNotNull(), F.struct(F.lit(i).alias("place"), v.alias("value"))) for i, v in enumerate(values, 1)])
    links = df.select(own.alias("u"), F.explode(shared).alias("v")).where("v is not null")
    found = connected_components(links).where("node.place = 0").select(F.col("node.value").alias(key), F.col("component.value").alias("_least"))
    grouped = cut_lineage(df.select(key).join(found, key, "left").select(key, F.coalesce("_least", key).alias(group)))
    return grouped.join(grouped.groupBy(group).agg(F.count("*").alias(count)), group).select(key, group, count)
