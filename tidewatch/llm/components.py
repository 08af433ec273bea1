"""Connected components of a link table, without bringing links or components to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import materialized


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Rounds
    grow with the logarithm of the longest chain.  Each is written out once,
    so a lost executor repeats at most one round.
    """
    edge = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = links.where("a <> b").select(edge("a", "b").alias("e")).select("e.*").distinct()
    before = None
    while True:
        current = materialized(current, "links")
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
