"""Grouped aggregations.

All of them are plain ``groupBy().agg()`` plans: Spark runs a partial
aggregate before the shuffle, so a key holding a large share of the rows
is reduced to one row per task before it is sent anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEW_KEYS = 200_000  # keys that are sent to all tasks rather than shuffled


def summary_stats(df: DataFrame, keys: Sequence[str], value: str, measure: str, count_name: str = "count") -> DataFrame:
    """Min, max, mean, total and count of ``value`` per key.

    The total is summed as a 38-digit decimal so that it cannot overflow
    during aggregation; it is returned as BIGINT (null only if it exceeds
    that). The mean is total / count as a double.
    """
    v = F.col(value)
    grouped = df.groupBy(*keys).agg(
        F.min(v).alias(f"min_{measure}"),
        F.max(v).alias(f"max_{measure}"),
        F.sum(v.cast("decimal(38,0)")).alias("_total"),
        F.count(v).alias(count_name),
    )
    return grouped.select(
        *keys,
        f"min_{measure}",
        f"max_{measure}",
        (F.col("_total").cast("double") / F.col(count_name)).alias(f"mean_{measure}"),
        F.col("_total").try_cast("bigint").alias(f"total_{measure}"),
        count_name,
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` for each key, all columns kept.

    ``max`` over a struct led by the ordering column compares by that column
    first; it is a mergeable aggregate, so duplicates of a hot key are folded
    map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_latest")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_by, *others]])


def sorted_joined_list(df: DataFrame, key: str, value: str, sep: str = ",", name: str = "values",
                       weight: str | None = None) -> DataFrame:
    """Every value per key, repeats kept, sorted by code point and joined by ``sep``.

    Repeats are first folded into ``(key, value, n)`` counts with a partial
    aggregate, so a key that holds a large share of the rows ships only its
    distinct values through the shuffle; the list is expanded back to full
    length only when the final string is built. ``weight`` names a column of
    repeat counts when the input is already folded.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    pairs = df.groupBy(key, value).agg(n.alias("_n"))
    grouped = pairs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vs"))
    expanded = F.flatten(F.transform(F.col("_vs"), lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return grouped.select(key, F.array_join(expanded, sep).alias(name))


def sorted_joined_parts(df: DataFrame, key: str, value: str, size: int = 1000, sep: str = ",", name: str = "values",
                        count: str = "value_count") -> DataFrame:
    """The lists of ``sorted_joined_list`` cut into numbered parts of ``size`` values; the last part holds the rest.

    Returns ``key, part, name, count``. Most keys fill a single part, which is
    gathered at once. Only keys with more values than that are cut into parts.
    """
    from quarry.operators.graph import materialize  # that module imports this one

    long_keys = materialize(count_by(df, [key], "_rows").where(F.col("_rows") > size).select(key))
    n_long = long_keys.count()
    if n_long > FEW_KEYS:
        return _long_lists_in_parts(df, key, value, size, sep, name, count)
    known = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    values = F.sort_array(F.collect_list(value))
    short = known.join(F.broadcast(long_keys), key, "left_anti").groupBy(key).agg(F.array_join(values, sep).alias(name), F.count(value).alias(count))
    parts = short.select(key, F.lit(1).alias("part"), name, count)
    if n_long:
        parts = parts.unionByName(_long_lists_in_parts(df.join(F.broadcast(long_keys), key, "left_semi"), key, value, size, sep, name, count))
    return parts


def _long_lists_in_parts(df: DataFrame, key: str, value: str, size: int, sep: str, name: str, count: str) -> DataFrame:
    """``sorted_joined_parts`` of keys with any number of values.

    A key's values are placed in ranges that share their first four characters,
    each range starting where the ones before it end. So no task or row holds
    all values of a hot key.
    """
    folded = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.substring(value, 1, 4))
    so_far = (Window.unboundedPreceding, -1)
    ranges = folded.groupBy(key, "_range").agg(F.sum("_n").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(key).orderBy("_range").rowsBetween(*so_far))
    starts = ranges.select(key, "_range", F.coalesce(earlier, F.lit(0)).alias("_start"))
    inside = F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value).rowsBetween(*so_far))
    placed = folded.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(starts, [key, "_range"])
    first = F.col("_start") + F.col("_inside")
    end = first + F.col("_n")
    parts = placed.select(key, value, first.alias("_first"), end.alias("_end"),
                          F.explode(F.sequence(F.floor(first / size), F.floor((end - 1) / size))).alias("_part"))
    here = F.least("_end", (F.col("_part") + 1) * size) - F.greatest("_first", F.col("_part") * size)
    lists = parts.groupBy(key, "_part").agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), here.cast("int").alias("n")))).alias("_vs"), F.sum(here).alias(count)
    )
    joined = F.array_join(F.flatten(F.transform("_vs", lambda s: F.array_repeat(s["v"], s["n"]))), sep)
    return lists.select(key, (F.col("_part") + 1).cast("int").alias("part"), joined.alias(name), count)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
