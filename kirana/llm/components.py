"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links reach.

    ``links`` has two integer columns ``a`` and ``b``.  Nodes are pointed to ever
    smaller neighbours by turns (large star, small star) until nothing changes, a
    number of rounds that grows with the logarithm of the graph.  Minima are
    combined before each shuffle, and only counts reach the driver.  Nodes
    without a link to another node are not returned.
    """
    tidy = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(tidy), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = written(small.union(least).where("a <> b").distinct())
