"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` holds ``a`` and ``b``; direction, repeats and loops do not matter.
    Returns ``node`` and ``component``. Each round links a node's greater
    neighbours, then its smaller ones, to the smallest node among them, until
    every node hangs directly on the smallest node of its component. The number
    of rounds grows with the logarithm of the graph's size. Neighbours are
    reduced to their minimum before the shuffle, never gathered.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = stored(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.groupBy("b").agg(F.first("b").alias("component")).select(F.col("b").alias("node"), "component")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
