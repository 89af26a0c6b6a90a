"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that is not the smallest
    of its component; ``component`` is that smallest node.

    ``links`` has two columns of one type, in any direction and with repeats.
    Each round hangs a node's larger neighbours, then its smaller ones, below
    the smallest node it knows, until only stars are left. The rounds grow with
    the logarithm of the longest chain. Minima are aggregated before they are
    joined back, so a node with very many links is never one task's group.
    Null nodes and self-links are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").where("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        edges = stage(small.union(least).distinct(), "links")
    return edges.select("node", F.col("low").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    """Row count and a sum of hashes: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first())
