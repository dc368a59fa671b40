"""Find near-duplicate vectors through the reference points they lie nearest to.

A vector is described by its nearest pivots. Inverted lists hold the vectors
of each pair of pivots, so two vectors meet if they share two of their nearest
pivots or more. Every meeting is verified by cosine in double precision, and a
pair counts in the first list that it shares. Lists are compared in blocks;
pairs are counted where they are found and never written out.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import stored

SAMPLE_ROWS = 4096
N_PIVOTS = 128
NEAREST = 5
BLOCK_ROWS = 1024
MIN_COSINE = 0.9


def choose_pivots(vectors: DataFrame, n: int = N_PIVOTS) -> np.ndarray:
    """Pivots far from one another, from a fixed random sample of ``SAMPLE_ROWS`` unit vectors."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("unit").toPandas()["unit"]
    if rows.empty:
        return np.zeros((0, 0))
    sample = np.stack(rows.to_numpy())
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, unit`` of all vectors that have a direction: no null, non-finite or only zero components."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    top = F.array_max(F.transform("values", F.abs))
    sound = rows.select("vec_id", values.alias("values")).where(
        F.col("values").isNotNull() & F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    scaled = sound.withColumn("top", top).where("top > 0").select("vec_id", F.transform("values", lambda x: x / F.col("top")).alias("values"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.withColumn("norm", norm).select("vec_id", F.transform("values", lambda x: x / F.col("norm")).alias("unit"))


def with_nearest_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``lists``: a number for each pair among a vector's nearest pivots, in rising order."""
    pairs = list(combinations(range(min(NEAREST, len(pivots))), 2))
    first, second = (np.array(x, np.int64) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(1, np.int64),) * 2

    @F.pandas_udf("array<int>")
    def lists(unit: pd.Series) -> pd.Series:
        near = np.argsort(-(np.stack(unit.to_numpy()) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
        a, b = near[:, first], near[:, second]
        return pd.Series(list(np.sort(np.minimum(a, b) * len(pivots) + np.maximum(a, b), axis=1).astype(np.int32)))

    return vectors.withColumn("lists", lists("unit"))


def groups_of(linked: np.ndarray) -> np.ndarray:
    """The smallest row number that each row reaches over a matrix of links."""
    low = np.arange(len(linked))
    while True:
        new = np.minimum(low, np.where(linked, low, len(low)).min(1, initial=len(low)))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def compare_lists(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """For every vector and block it met: ``vec_id, n_links, linked_to``, the smallest id reached there."""
    entries = vectors.select("vec_id", F.explode("lists").alias("list"))
    sizes = entries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = entries.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # Each pair of blocks of a list is a task's work; a short list is one block.
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("row"), F.greatest("block", other).alias("column")),
    )
    tiles = placed.select("vec_id", "list", "block", F.explode(meets).alias("tile")).join(vectors, "vec_id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        unit, lists = np.stack(rows["unit"].to_numpy()), np.stack(rows["lists"].to_numpy())
        ids, block, here = rows["vec_id"].to_numpy(), rows["block"].to_numpy(), rows["list"].iloc[0]
        linked = unit @ unit.T >= min_cosine
        np.fill_diagonal(linked, False)
        if rows["row"].iloc[0] != rows["column"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        a, b = np.nonzero(np.triu(linked))
        for start in range(0, len(a), 1 << 16):  # a pair counts in the first list that it shares
            x, y = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
            shared = (lists[x][:, :, None] == lists[y][:, None, :]).any(2)
            later = lists[x, shared.argmax(1)] != here
            linked[x[later], y[later]] = linked[y[later], x[later]] = False
        n = linked.sum(1)
        return pd.DataFrame({"vec_id": ids, "n_links": n, "linked_to": ids[groups_of(linked)]})[n > 0]

    flat = tiles.select("vec_id", "list", "block", "tile.row", "tile.column", "unit", "lists")
    return flat.groupBy("list", "row", "column").applyInPandas(compare, "vec_id bigint, n_links bigint, linked_to bigint")


def near_duplicates(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector: ``vec_id, n_links, component_id, kept``.

    ``rows`` has ``vec_id`` (whole numbers, each once) and ``embedding``, all of
    one length. Vectors that are null, zero or hold null or non-finite
    components link with nothing and stay. ``kept`` marks the smallest id of
    each component.
    """
    units = stored(unit_vectors(rows))
    indexed = stored(with_nearest_pivots(units, choose_pivots(units)))
    found = stored(compare_lists(indexed, min_cosine))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    joined = rows.select("vec_id").join(links, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
