"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _toward_least(pairs: DataFrame, keep_own: Column) -> DataFrame:
    """Link neighbours of each node (``pairs``: node, other) with the least of node and neighbours.

    The least is a map-side combined minimum joined back, so a node with very many neighbours is
    never gathered in one group.
    """
    least = (pairs.groupBy("node").agg(F.min("other").alias("low"))
             .select("node", F.least("node", "low").alias("low")))
    joined = pairs.join(least, "node")
    moved = joined.where(keep_own).select(F.col("other").alias("node"), F.col("low").alias("other"))
    own = least.select("node", F.col("low").alias("other"))
    return moved.union(own).where("node <> other").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the least node it is connected to.

    Returns (node, root).  Alternates two steps until the edges no longer change: larger
    neighbours are linked to the least neighbour, then smaller ones; this turns every component
    into a star around its least node in a number of rounds that grows with the logarithm of its
    size.  Each round is written with ``checkpoint()``, so a lost executor costs one round at most.
    """
    current = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
               .where("node <> other").distinct().checkpoint())
    before = None
    while True:
        both = current.union(current.select("other", "node")).toDF("node", "other")
        large = _toward_least(both, F.col("other") > F.col("node"))
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        current = _toward_least(down, F.lit(True)).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select("node", F.col("other").alias("root"))
            .union(current.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()))
