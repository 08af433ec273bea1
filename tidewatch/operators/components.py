"""Connected components of a link table, without bringing links or components to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.store import materialize


def smallest_reachable(links: DataFrame, work: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node it reaches.

    Nodes may be of any type with an order.  Every round gives each node the
    smallest root among its own and its neighbours', then the root of that
    root, so labels travel ever farther: the rounds grow slowly with the
    length of the longest chain.  Each is written to a folder of its own under
    ``work``, so a lost executor repeats at most one round.
    """
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{work}/links")
    state = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
                        .withColumn("changed", F.lit(True)), f"{work}/round-0")
    step = 0
    while not state.where("changed").isEmpty():
        step += 1
        labels = state.select("node", "root")
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root")
        # A node also tells its root what it heard, so whole groups move at once.
        nearest = heard.unionByName(labels).groupBy("node").agg(F.min("root").alias("best"))
        told = labels.join(nearest, "node").select(F.col("root").alias("node"), F.col("best").alias("root"))
        best = nearest.withColumnRenamed("best", "root").unionByName(told).groupBy("node").agg(F.min("root").alias("root"))
        onward = best.select(F.col("node").alias("via"), F.col("root").alias("next"))
        moved = best.join(onward, F.col("root") == F.col("via")).select("node", F.least("root", "next").alias("root"))
        state = materialize(moved.join(labels.withColumnRenamed("root", "old"), "node")
                            .select("node", "root", (F.col("root") != F.col("old")).alias("changed")), f"{work}/round-{step}")
    return state.select("node", "root")
