"""Connected components of a table of links, found with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a`` - ``b``.

    Each round hangs every node's larger neighbours below its smallest
    neighbour, then its smaller ones, so that components turn into stars after
    few rounds even when they are long chains.  No links give an empty result.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while size[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        above = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        above = above.where("a <> b").distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a")
        edges = checkpointed(below.select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .unionAll(lowest.select("a", F.col("low").alias("b")))
                             .where("a <> b").distinct())
        before, size = size, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
