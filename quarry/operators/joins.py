"""Equi-joins with defined rules for duplicate and missing keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_if, latest_per_key


def shuffled_again(df: DataFrame, key: str) -> DataFrame:
    """``df`` with its text ``key`` rebuilt unchanged, so that a join on it shuffles ``df`` even if it is grouped by the key.

    Adaptive execution splits a hot key's partition only where both sides of a
    join come straight from a shuffle.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def enrich_many_to_one(large: DataFrame, small: DataFrame, key: str, order_by: str) -> DataFrame:
    """Inner many-to-one join on a text key: the latest ``small`` row per key, every ``large`` row kept.

    Adaptive execution ships the reduced small side to every task if its
    measured size allows; otherwise it joins by shuffle and splits hot keys.
    """
    current = latest_per_key(small, [key], order_by).drop(order_by)
    return large.join(shuffled_again(current, key), key)


def one_to_one_join(left: DataFrame, right: DataFrame, key: str, order_by: str,
                    on_unmatched: str = "drop") -> DataFrame:
    """One row per key present on both sides, each side reduced to its latest row.

    Both sides are aggregated on the key, and the join is a sort-merge join
    that reuses that hash partitioning, so each input is shuffled once. With
    ``on_unmatched="error"`` a key found on one side only raises ``ValueError``.
    """
    if on_unmatched not in ("drop", "error"):
        raise ValueError(f"on_unmatched must be 'drop' or 'error', not {on_unmatched!r}")
    lhs = latest_per_key(left, [key], order_by).drop(order_by)
    rhs = latest_per_key(right, [key], order_by).drop(order_by)
    if on_unmatched == "error":
        lonely = (
            lhs.select(key, F.lit(1).alias("_l"))
            .join(rhs.select(key, F.lit(1).alias("_r")), key, "full_outer")
            .where(F.col("_l").isNull() | F.col("_r").isNull())
            .select(key)
            .limit(5)
            .collect()
        )
        if lonely:
            raise ValueError(f"keys on one side only, for example: {[r[0] for r in lonely]}")
    return lhs.hint("merge").join(rhs, key, "inner")


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, value: str, default: str = "OTHER") -> DataFrame:
    """Left lookup of ``value`` by ``key``; a miss (or a null key) becomes ``default``.

    The lookup is a small reference table (one row per code) and is shipped
    to every task.
    """
    joined = df.join(F.broadcast(lookup.select(key, value)), key, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def tagged_union(inputs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union of differently shaped inputs, each row labelled with the name of its input."""
    out = None
    for name, df in inputs.items():
        labelled = df.select(F.lit(name).alias(tag), *df.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    return out


def join_counts(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """One row: rows on each side and the number of distinct keys present on both."""
    lc = left_keys.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right_keys.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    both = lc.join(rc, key, "full_outer")
    return both.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
        count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("joined_rows"),
    )
