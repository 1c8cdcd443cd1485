"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to ``root``, its component's smallest node.

    Large-star and small-star steps take turns: each links the neighbours of a node to
    the smallest of them. The graph soon consists of stars around the roots; the number
    of steps grows with the logarithm of the longest path. Every step is written, which
    keeps plans short and survives the loss of executors.
    """
    stars, mark = materialized(edges.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a AND b <> m").select("b", "m").toDF("a", "b").distinct()
        # each node now points to smaller ones only
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = materialized(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        before, mark = mark, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
