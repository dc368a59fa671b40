"""One current table folded from the partial results of many batches.

Each batch leaves a small partial result in ``<out>/partials/batch=<name>``.
Compaction folds those not yet counted into the current table and records their
names beside it, in the same write: ``<out>/current/fold=<n>``. So a stop half-way
leaves the table as it was, and no batch counts twice. Readers scan one folder,
however many batches there were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.sources.folders import finished_folders, subfolders


def write_partials(partials: DataFrame, out: str) -> None:
    """Write the rows of each ``batch``, a text of letters, digits and dashes, to a folder of its own.

    A batch written again replaces its folder; others stay.
    """
    writer = partials.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(f"{out.rstrip('/')}/partials")


def read_compacted(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The current table (empty before the first compaction)."""
    folds, _ = finished_folders(spark, f"{out.rstrip('/')}/current", "fold")
    return _folded(spark, out, folds, schema).where("kind = 'total'").select(*schema.names) if folds else spark.createDataFrame([], schema)


def _folded(spark: SparkSession, out: str, folds: list[int], schema: StructType) -> DataFrame:
    with_names = StructType([*schema.fields, StructField("folded_batch", StringType()), StructField("kind", StringType())])
    return spark.read.schema(with_names).parquet(f"{out.rstrip('/')}/current/fold={folds[-1]}")


def compact(spark: SparkSession, out: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold the batches that aren't in the current table yet into it, and return it.

    ``merge`` folds rows of ``schema``, that of the partial results, into one
    row per key of the same schema. Only names of batches come to the Spark driver.
    """
    out = out.rstrip("/")
    folds, number = finished_folders(spark, f"{out}/current", "fold")
    counted = {r["folded_batch"] for r in _folded(spark, out, folds, schema).where("kind = 'batch'").select("folded_batch").collect()} if folds else set()
    batches = {name for name in subfolders(spark, f"{out}/partials") if name.startswith("batch=")}
    if fresh := sorted(batches - counted):
        partials = spark.read.schema(schema).parquet(*[f"{out}/partials/{name}" for name in fresh])
        totals = merge(read_compacted(spark, out, schema).unionByName(partials)).withColumn("kind", F.lit("total"))
        names = spark.createDataFrame([(name, "batch") for name in sorted(batches | counted)], "folded_batch string, kind string")
        totals.unionByName(names, allowMissingColumns=True).write.partitionBy("kind").parquet(f"{out}/current/fold={number}")
    return read_compacted(spark, out, schema)
