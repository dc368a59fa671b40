"""Influence of the nodes of a link graph: a link from an influential node weighs more.

A node's score is a fixed share for being there plus what its links bring:
each node passes ``damping`` of its score on in equal parts, and what nodes
without links hold is shared out over all. These shares are the same for every
node, so the scores are, up to one factor, the sum of what reaches a node from
all others over paths of 0, 1, 2, ... links. Each round carries the last
term of that sum one link further. Terms only shrink and most die out with
the paths, so rounds get cheaper, and what is still to come has a known bound.

A node without links of its own passes nothing on. Most nodes may be of this
kind, so rounds leave them out; one last step over all links gives their sums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.graph import materialize
from quarry.session import checkpoint_root
from quarry.sources.folders import remove_own_folder


def influence_scores(links: DataFrame, damping: float = 0.85, error: float = 0.0005) -> DataFrame:
    """``id, score`` for both ends of ``links (src, dst)``; scores sum to 1.

    Each link must occur once; one from a node to itself counts for nothing, but
    the node is scored. Rounds go on until every score is within ``error`` of the
    solution, relative to the score. The links are written once, bucketed by
    source, so a round shuffles only its terms, and many links to one node are
    summed up in the tasks that read them. Without links there are no rows.
    """
    spark = links.sparkSession
    run = f"{checkpoint_root(spark)}/influence-{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"influence_links_{uuid.uuid4().hex[:12]}"
    links = materialize(links.select("src", "dst"))
    ids = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    links = links.where(F.col("src") != F.col("dst"))
    shares = materialize(links.groupBy("src").agg((damping / F.count("*")).alias("share")))

    def written(terms: DataFrame, k: int) -> tuple[DataFrame, float]:
        total = Observation()
        terms.observe(total, F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sum")).write.parquet(f"{run}/terms/{k}")
        return spark.read.schema(terms.schema).parquet(f"{run}/terms/{k}"), total.get["sum"]

    try:
        passing = links.join(shares.select(F.col("src").alias("dst")), "dst", "left_semi")
        writer = passing.join(shares, "src").select("src", "dst", "share").repartition(partitions, "src").write.format("parquet")
        writer.bucketBy(partitions, "src").sortBy("src").option("path", f"{run}/links").saveAsTable(table)
        k = 0
        terms, total = written(shares.select(F.col("src").alias("id"), F.lit(1.0).alias("amount")), k)
        # Each term is at most ``damping`` times the one before, and no node's sum is below 1.
        while total * damping / (1 - damping) > error:
            carried = terms.select(F.col("id").alias("src"), "amount").join(spark.table(table), "src")
            k += 1
            terms, total = written(carried.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount")), k)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(spark, f"{run}/links")
    every = spark.read.schema(terms.schema).option("recursiveFileLookup", "true").parquet(f"{run}/terms")
    sent = every.groupBy(F.col("id").alias("src")).agg(F.sum("amount").alias("amount")).join(shares, "src").select("src", (F.col("amount") * F.col("share")).alias("sent"))
    received = links.join(sent, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("sent").alias("amount"))
    sums = materialize(ids.join(received, "id", "left").select("id", (1 + F.coalesce("amount", F.lit(0.0))).alias("amount")))
    whole = sums.agg(F.sum("amount")).first()[0] or 1.0
    return sums.select("id", (F.col("amount") / whole).alias("score"))
