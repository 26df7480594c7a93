"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for all nodes of `edges`.

    `edges` has two columns of one comparable type, in any direction and repeated at
    will; rows with a null are ignored.  Each round links every node's neighbours to the
    smallest of them, first the larger neighbours, then the smaller ones, which turns
    every component into a star within a number of rounds that grows with the logarithm
    of its size.  No neighbour list is ever gathered, and each round is checkpointed.
    """
    one, other = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v")).where(
        one.isNotNull() & other.isNotNull() & (one != other)).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = large.join(least, "u").where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.withColumnRenamed("m", "v")).distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
