"""Connected components of a graph of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def _stars(links: DataFrame) -> bool:
    """Whether every node either hangs under one smaller node or has others under it, but not both."""
    under, over = (F.struct(F.col(end).alias("node"), F.lit(end == "a").cast("int").alias("parents")) for end in "ab")
    ends = links.select(F.explode(F.array(under, over)).alias("end")).select("end.*").groupBy("node")
    mixed = ends.agg(F.sum("parents").alias("parents"), F.min("parents").alias("least"))
    return mixed.filter("parents > 1 OR parents = 1 AND least = 0").count() == 0


def components(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links (a, b) its ``component``: the smallest node that it is connected to.

    Every round hangs each node, and all its neighbours, under the smallest
    node known near it, so the number of rounds grows with the logarithm of the
    longest chain. It ends when all links form stars. Each round is stored in
    the shared folder.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    while not _stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # All larger neighbours of a node go under the smallest of its neighbourhood ...
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... and a node's smaller neighbours under the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = stored(small.select("link.*").filter("a != b").distinct(), "graph")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
