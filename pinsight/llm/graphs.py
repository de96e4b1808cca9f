"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinsight.config import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for edges ``a``, ``b`` of bigints.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each step
    keeps the components and brings nodes closer to their smallest member, so
    a few rounds do even for long chains. Nodes without an edge to another
    are not returned.
    """
    work_root(edges.sparkSession)

    def linked(frame: DataFrame) -> DataFrame:
        return frame.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = linked(edges).checkpoint()
    seen = state(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = linked(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = linked(smaller.union(smallest)).checkpoint()
        now = state(pairs)
        if now == seen:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        seen = now
