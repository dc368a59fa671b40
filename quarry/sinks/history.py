"""Tables that keep every past version of a record with the range it was valid for.

A history is a folder of steps, ``<path>/step=<n>``, one for each batch of
records. A step holds all current versions and those that its batch closed, so
closed versions are written once and never touched again. A step whose write was
broken off is passed over: no reader sees it, and the next step does its work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from quarry.sources.folders import finished_folders


def history_schema(records: StructType, key: str, order_by: str, payload: Sequence[str]) -> StructType:
    bounds = [StructField(f"from_{order_by}", LongType()), StructField(f"to_{order_by}", LongType())]
    return StructType([records[key], StructField("version", IntegerType()), *bounds, *[records[c] for c in payload]])


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every version of every record; the current ones have no end."""
    steps, _ = finished_folders(spark, path, "step")
    if not steps:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("step", IntegerType()), StructField("closed", BooleanType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*[f"{path}/step={n}" for n in steps])
    return rows.where(F.col("closed") | (F.col("step") == steps[-1])).select(*schema.names)


def extend_history(records: DataFrame, path: str, key: str, order_by: str, payload: Sequence[str]) -> DataFrame:
    """Add a batch of records to the history at ``path`` and return the whole history.

    A version is a run of successive records of one key with equal ``payload``
    (null equals null only). It holds from its first record, ``from_<order_by>``,
    to the next version's, ``to_<order_by>``. Batches must come in the order of
    ``order_by``, a whole number; records up to a key's current version are known
    already, so a batch that comes again changes nothing.
    """
    spark, path = records.sparkSession, path.rstrip("/")
    schema = history_schema(records.schema, key, order_by, payload)
    start, end = f"from_{order_by}", f"to_{order_by}"
    _, step = finished_folders(spark, path, "step")
    current = read_history(spark, path, schema).where(F.col(end).isNull())
    known = current.select(key, F.col("version").alias("known"), F.col(start).alias(start), F.struct(*payload).alias("payload"))
    fresh = records.select(key, F.lit(None).cast("int").alias("known"), F.col(order_by).cast("bigint").alias(start), F.struct(*payload).alias("payload"))
    of_key = Window.partitionBy(key)
    in_order = of_key.orderBy(start, F.col("known").asc_nulls_last())
    since = F.max(F.when(F.col("known").isNotNull(), F.col(start))).over(of_key)
    later = known.unionByName(fresh).withColumn("since", since).where(F.col("known").isNotNull() | F.col("since").isNull() | (F.col(start) > F.col("since")))
    before = later.withColumn("before", F.lag("payload").over(in_order))
    opening = before.where(F.col("before").isNull() | ~F.col("payload").eqNullSafe(F.col("before")))
    number = F.row_number().over(in_order) + F.coalesce(F.max("known").over(of_key) - 1, F.lit(0))
    versions = opening.select(key, number.cast("int").alias("version"), start, F.lead(start).over(in_order).alias(end), "payload.*")
    versions.withColumn("closed", F.col(end).isNotNull()).write.partitionBy("closed").parquet(f"{path}/step={step}")
    return read_history(spark, path, schema)
