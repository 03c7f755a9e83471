"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map each node to the smallest node reachable from it.

    Returns ``node, component`` for every node that reaches a smaller one; a
    node without a row is the smallest of its own component.  Self-links and
    edges with a NULL end are ignored.

    Alternating star contractions: each round links the larger neighbours of a
    node, then the node itself, to the smallest node among them.  The rounds
    needed grow with the logarithm of the longest chain, and a node with very
    many neighbours costs a partial minimum and a join, never a gathered list.
    """
    stars = written(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "components")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where(F.col("v") != F.col("low")).select(
            F.col("v").alias("u"), F.col("low").alias("v"))
        stars = written(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "components")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of edges; equal for equal sets."""
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
