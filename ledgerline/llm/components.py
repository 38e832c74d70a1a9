"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stage


def _lowest_neighbours(directed: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the lowest of them all."""
    lowest = directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    neighbours = directed.join(lowest, "a")
    return neighbours.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        lowest.select("a", F.col("low").alias("b"))
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and the lowest node it is linked with, for every node in a link.

    ``links`` has the number columns ``a`` and ``b``. Each round links larger
    neighbours to the lowest, then smaller ones, which halves the distance to the
    lowest node; it ends when every node points straight at it.
    """
    higher = F.col("a") > F.col("b")
    current = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        large = _lowest_neighbours(both).where(higher).distinct()
        # Now every node's smaller neighbours are linked to the lowest of them.
        small = _lowest_neighbours(large).where(higher).distinct()
        current = stage(small, "links")
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.union(current.select("b", "b").distinct())
