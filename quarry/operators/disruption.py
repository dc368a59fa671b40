"""Whether those who cite a work later still cite the work it built on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import materialize

COMMON = 500  # works with more citers are common: their citers are counted instead of paired
BLOCK = 1 << 17  # about so many citing works, in order of their ids, are counted by one task
SETS = 50_000  # different sets of common works that one task counts for
SLICE = 256  # citers of one work that a task pairs with all its others


def _citing_common(links: DataFrame, citers: DataFrame) -> DataFrame:
    """``citing, common``: the common works that each work cites, in order; works that cite none are left out."""
    common = citers.where(F.col("n") > COMMON).select("cited")
    return materialize(links.join(F.broadcast(common), "cited").groupBy("citing").agg(F.array_sort(F.collect_set("cited")).alias("common")))


def _count_later(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """How many members of a block cite one of the works of each asked set, and how many after each member with that set."""
    members = members.sort_values("citing", ignore_index=True)
    rows = np.repeat(np.arange(len(members)), members["common"].map(len))
    works = np.concatenate([*members["common"], np.empty(0, np.int64)]).astype(np.int64)
    order = np.argsort(works, kind="stable")
    cited, starts = np.unique(works[order], return_index=True)
    n_words = len(members) // 64 + 1
    citers = {}
    for work, at in zip(cited.tolist(), np.split(rows[order], starts[1:]), strict=False):
        bits = np.zeros(64 * n_words, bool)
        bits[at] = True
        citers[work] = np.packbits(bits, bitorder="little").view("<u8")
    own = members.groupby("set").indices
    ids, found = members["citing"].to_numpy(), []
    for name, block, common in zip(asked["set"].tolist(), asked["block"].tolist(), asked["common"], strict=True):
        any_of = np.zeros(n_words, "<u8")
        for work in common.tolist():
            if work in citers:
                any_of |= citers[work]
        counts = np.bitwise_count(any_of)
        found.append(([name], block, False, [counts.sum(dtype=np.int64)]))
        if name in own:
            word, bit = np.divmod(own[name], 64)
            after = np.append(np.cumsum(counts[::-1], dtype=np.int64)[::-1], 0)[word + 1]
            found.append((ids[own[name]], block, True, after + np.bitwise_count(any_of[word] >> bit.astype("<u8") >> np.uint64(1))))
    lengths = [len(f[0]) for f in found]
    columns = {"id": np.concatenate([f[0] for f in found] or [[]]), "n": np.concatenate([f[3] for f in found] or [[]])}
    return pd.DataFrame(columns | {"block": np.repeat([f[1] for f in found], lengths), "own": np.repeat([f[2] for f in found], lengths)})


def _later_by_common_source(citing: DataFrame) -> DataFrame:
    """``id, n``: how many greater ids cite one of the common works that ``id`` cites.

    Works that cite the same common works are counted for together, block by
    block of ids; no pair of works is made.
    """
    n_blocks = -(-citing.count() // BLOCK)
    bounds = sorted(set(citing.approxQuantile("citing", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks))) if n_blocks > 1 else []
    block = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound < F.col("citing").cast("double")))
    sets = materialize(citing.groupBy("common").agg(F.min("citing").alias("set")))
    parts = sets.count() // SETS + 1
    members = materialize(citing.join(sets, "common").withColumn("block", block))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(len(bounds))))
    asked = sets.select("set", "common", F.pmod(F.xxhash64("set"), F.lit(parts)).alias("part"), blocks.alias("block"))
    held = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    counted = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(_count_later, "id bigint, n bigint, block int, own boolean")
    counted = materialize(counted)
    after = Window.partitionBy("id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    behind = counted.where("not own").select(F.col("id").alias("set"), "block", F.coalesce(F.sum("n").over(after), F.lit(0)).alias("n"))
    far = members.join(behind, ["set", "block"]).select(F.col("citing").alias("id"), "n")
    return far.unionByName(counted.where("own").select("id", "n"))


def _later_by_other_source(links: DataFrame, citers: DataFrame, citing: DataFrame) -> DataFrame:
    """``id, n``: how many greater ids share a source with ``id``, but none of the common works."""
    sliced = citers.where(F.col("n").between(2, COMMON)).select("cited", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    none = F.array().cast("array<bigint>")
    met = materialize(links.join(sliced, "cited").join(citing, "citing", "left").withColumn("common", F.coalesce("common", none)))
    asking = met.select("cited", F.pmod(F.xxhash64("citing"), "slices").cast("int").alias("slice"), F.col("citing").alias("id"), "common")
    asked = met.select("cited", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("citing").alias("other"), F.col("common").alias("other_common"))
    pairs = asking.join(asked, ["cited", "slice"]).where((F.col("other") > F.col("id")) & ~F.arrays_overlap("common", "other_common"))
    return pairs.select("id", "other").distinct().groupBy("id").agg(F.count("*").alias("n"))


def disruption_scores(links: DataFrame) -> DataFrame:
    """Who follows each work that cites others: ``id, citing_only, citing_both, sources_only, disruption``.

    ``links`` has ``citing, cited`` as whole numbers in order of publication;
    repeats and links of a work to itself don't matter. Later works cite the work
    alone, the work and one of its sources, or only its sources; ``disruption`` is
    the first count minus the second over all three, null without later works.

    Most pairs of works that share a source meet at works that very many cite.
    Those pairs are counted by blocks of ids and never made, so the pairs that
    are made grow with the links and not with the square of a work's citers.
    """
    links = materialize(links.select("citing", "cited").where("citing <> cited").distinct())
    citers = materialize(links.groupBy("cited").agg(F.count("*").alias("n")).where("n > 1"))
    citing = _citing_common(links, citers)
    sharing = _later_by_common_source(citing).unionByName(_later_by_other_source(links, citers, citing)).groupBy("id").agg(F.sum("n").alias("sharing"))
    later = links.where("citing > cited")
    direct = later.groupBy(F.col("cited").alias("id")).agg(F.count("*").alias("direct"))
    sources = links.select(F.col("citing").alias("id"), F.col("cited").alias("source"))
    triangles = later.select(F.col("cited").alias("id"), F.col("citing").alias("follower")).join(sources, "id")
    closed = triangles.join(links.select(F.col("citing").alias("follower"), F.col("cited").alias("source")), ["follower", "source"], "left_semi")
    both = closed.select("id", "follower").distinct().groupBy("id").agg(F.count("*").alias("both"))
    joined = sources.select("id").distinct().join(sharing, "id", "left").join(direct, "id", "left").join(both, "id", "left").na.fill(0)
    counts = joined.select("id", (F.col("direct") - F.col("both")).alias("citing_only"), F.col("both").alias("citing_both"), (F.col("sharing") - F.col("both")).alias("sources_only"))
    return counts.withColumn("disruption", F.try_divide(F.col("citing_only") - F.col("citing_both"), F.col("citing_only") + F.col("citing_both") + F.col("sources_only")))
