"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.llm.storage import stored

FEW_FILES, FILE_EDGES = 8, 200_000  # a round writes so many files, and one more for so many edges


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, component``; nodes without edges don't appear.

    ``edges`` has the columns ``a, b`` in any direction; loops and repeats do
    no harm. Each round ties larger neighbours, then smaller ones, to a node's
    smallest neighbour, until every node hangs on its component's smallest. A
    round only takes minima and joins on them, so a node with very many edges
    is split over tasks, and the number of rounds grows with the logarithm of
    the longest path.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    n_edges, seen = now.count(), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.where("a <> b")
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(down.select("a", F.col("low").alias("b"))).distinct()
        sums = Observation()
        edges = edges.observe(sums, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes"))
        now = stored(edges.coalesce(FEW_FILES + n_edges // FILE_EDGES))
        state = sums.get
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
