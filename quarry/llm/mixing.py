"""Mix sources to target weights, to the word.

Documents get hash-random keys. Within a source they stand in the order of
those keys, spread over fixed ranges of the key; running totals of words come
from the totals of the ranges and a running sum inside each. A source gives
its first documents up to its budget, after as many whole repeats as the
budget holds, so a rerun takes the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import with_text, words

WEIGHTS = (5, 2, 1)
KEY_BITS = 10  # ranges of the random key: 2 ** KEY_BITS a source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``sizes`` has a row per source (``source, source_size``). Sources by code
    point, null last, take the weights in turn and share ``share`` times all
    words. None gives over ``repeats`` times its size; what it can't give is
    shared again by weight. All windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights))
    capped = sizes.withColumn("weight", weight).withColumn("most", repeats * F.col("source_size"))
    # Sources reach their cap in the order of most / weight. The common level is
    # the first one that leaves its own source and all later ones below their caps.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy(F.lit(0))
    levels = capped.withColumn("level", (share * F.sum("source_size").over(everywhere) - given) / waiting)
    holds = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    target = F.least(F.col("most").cast("double"), F.max(holds).over(everywhere) * F.col("weight"))  # skips null
    return levels.select("source", "source_size", target.alias("target"))


def with_taken_words(rows: DataFrame, **mix: object) -> DataFrame:
    """Add ``source_size, target, taken`` to rows with the columns ``doc_id, source, size``."""
    key = F.xxhash64(F.lit("mix"), "doc_id")
    keyed = rows.withColumn("mix_key", key).withColumn("key_range", F.shiftright(key, 64 - KEY_BITS))
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **mix)
    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0))).alias("r")
    budgets = starts.join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of_source"), F.col("key_range").alias("of_range"), "range_start", "source_size", "target"
    )
    within = Window.partitionBy("source", "key_range").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("range_end", F.sum("size").over(within)).join(
        budgets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("key_range") == F.col("of_range"))
    )
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    rest = budget % size - F.col("range_start") - F.col("range_end") + F.col("size")
    taken = F.floor(budget / size) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(*rows.columns, "source_size", "target", taken.cast("long").alias("taken"))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix_shares(docs: DataFrame, **mix: object) -> DataFrame:
    """Words the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    Null and blank texts have size 0 and give 0 words; a null source is a
    source of its own. Repeated ids are separate documents. ``mix`` may set
    ``weights``, ``share`` and ``repeats`` of :func:`source_targets`.
    """
    rows = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return with_taken_words(stored(rows), **mix).drop("source")  # texts are read once


def mixed_documents(docs: DataFrame, **mix: object) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is taken.

    The document at the end of a source's budget gives its first words only.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", n_words(F.col("text")).alias("size"))
    taken = with_taken_words(rows, **mix).where("taken > 0")
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    parts = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    copies = taken.select("doc", F.explode(parts).alias("first_words"))
    runs = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))
    text = F.when(F.col("first_words").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.slice(runs, F.lit(1), F.col("first_words").cast("int")), "")
    )
    return copies.select(*with_text(docs.columns, text))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source at weights 5, 2, 1 to 150% of all words."""
    return mix_shares(spark.read.parquet(f"{data_dir}/documents.parquet"))
