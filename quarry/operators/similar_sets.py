"""Most similar keys by the members they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import materialize

SLICE = 256  # keys of one member that are listed together
TASK_PAIRS = 500_000  # pairs of keys that one task counts


def _sharing_more(sized: DataFrame) -> DataFrame:
    """``a, b, shared`` for all pairs of keys that share two members or more.

    Each key gets lists of the keys it meets that have more members than itself
    (or as many and a greater key), so a key with very many members gets few.
    There are many more pairs than rows, so it is they that set the number of tasks.
    """
    several = sized.where("members > 1").select("member", F.struct("members", "key").alias("own"))
    keys_of = several.groupBy("member").agg(F.count("*").alias("keys"))
    n_pairs = keys_of.agg(F.sum(F.col("keys") * (F.col("keys") - 1) / 2)).first()[0] or 0
    slices = keys_of.select("member", F.ceil(F.col("keys") / SLICE).cast("int").alias("slices")).where("slices > 1")
    dealt = several.join(slices, "member", "left").withColumn("slice", F.pmod(F.xxhash64("own.key"), F.coalesce("slices", F.lit(1))))
    listed = dealt.groupBy("member", "slice").agg(F.sort_array(F.collect_list("own")).alias("others"))
    larger = F.transform(F.filter("others", lambda other: other > F.col("own")), lambda other: other["key"])
    met = several.join(listed, "member").select(F.col("own.key").alias("a"), larger.alias("others")).where(F.size("others") > 0)
    pairs = met.repartition(1 + int(n_pairs // TASK_PAIRS), "a").select("a", F.explode("others").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where("shared > 1")


def most_similar(pairs: DataFrame, key: str, member: str, k: int = 10) -> DataFrame:
    """The ``k`` keys most similar to each: ``key, rank, other, shared, similarity``.

    ``pairs`` holds each key and member once. Similarity is the number of shared
    members over that of all members of both; keys that share none aren't
    related. Equal similarities rank by ascending key.

    Most pairs of keys share a single member. Of these, those with the fewest
    members are the most similar, so each member only offers its ``k + 1``
    smallest keys to all others. Pairs that share more are counted in full.
    """
    pairs = materialize(pairs.select(F.col(key).alias("key"), F.col(member).alias("member")))
    # Written tables come to a join by shuffles of their own; then a hot key's rows can be split.
    keys_of = pairs.groupBy("member").agg(F.count("*").alias("keys"))
    largest = F.max_by("member", "keys").alias("largest")  # the member with the most keys
    members_of = materialize(pairs.join(keys_of, "member").groupBy("key").agg(F.count("*").alias("members"), largest))
    sized = materialize(pairs.join(members_of, "key"))
    more = materialize(_sharing_more(sized))
    smallest = Window.partitionBy("member").orderBy("members", "key")
    first = sized.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    offers = materialize(first.groupBy("member").agg(F.sort_array(F.collect_list(F.struct("members", "key"))).alias("offers")))
    # If the largest member of a key offers enough for all its places, no other member can fill one with a key beyond those.
    enough = offers.select(F.col("member").alias("largest"), F.get("offers", F.lit(k)).alias("enough")).where("enough is not null")
    offered = sized.join(enough, "largest", "left").join(offers, "member").select("key", "members", "enough", F.explode("offers").alias("offer"))
    once = offered.where("offer.key <> key and (enough is null or offer <= enough)").select(
        "key", "members", F.col("offer.key").alias("other"), F.col("offer.members").alias("other_members"), F.lit(1).cast("bigint").alias("shared")
    )
    both = more.select(F.inline(F.array(*[F.struct(F.col(x).alias("key"), F.col(y).alias("other"), "shared") for x, y in ("ab", "ba")])))
    for end, name in (("key", "members"), ("other", "other_members")):
        both = both.join(members_of.select(F.col("key").alias(end), F.col("members").alias(name)), end)
    similarity = F.col("shared") / (F.col("members") + F.col("other_members") - F.col("shared"))
    found = once.unionByName(both).select("key", "other", "shared", similarity.alias("similarity"))
    best = Window.partitionBy("key").orderBy(F.desc("similarity"), "other")
    # An offer that comes from several members is in ``more`` too and ranks higher there, so repeats take at most every second place.
    near = found.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= 2 * k)
    before = F.collect_set("other").over(best.rowsBetween(Window.unboundedPreceding, -1))
    fresh = near.withColumn("before", before).where(~F.array_contains("before", F.col("other")))
    ranked = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("key", "rank", "other", "shared", "similarity")
