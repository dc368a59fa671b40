"""Shape statistics kept as one partial result per batch of reports, folded into one current table.

The job takes ``(spark, data_dir)`` and reads the table ``sighting_reports``
stored as parquet in that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from quarry.plans.sightings import shape_seconds
from quarry.session import checkpoint_root
from quarry.sinks.compaction import compact, read_compacted, write_partials
from quarry.sources.lines import read_table

PARTIAL_SCHEMA = StructType([
    StructField("shape", StringType()), StructField("min_seconds", LongType()), StructField("max_seconds", LongType()),
    StructField("total", DecimalType(38, 0)), StructField("sighting_count", LongType()), StructField("batch_count", LongType()),
])


def write_shape_partials(reports: DataFrame, out: str) -> None:
    """The figures of ``shape_duration_stats`` for each batch, the reports received at one time."""
    batch = F.date_format("received_at", "yyyyMMdd-HHmmss-SSSSSS").alias("batch")
    write_partials(shape_seconds(reports, "strict").groupBy(batch, "shape").agg(
        F.min("seconds").alias("min_seconds"), F.max("seconds").alias("max_seconds"),
        F.sum(F.col("seconds").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count("*").alias("sighting_count"), F.lit(1).cast("bigint").alias("batch_count"),
    ), out)


def _merged(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(PARTIAL_SCHEMA[c].dataType).alias(c) for c in ("total", "sighting_count", "batch_count")]
    return rows.groupBy("shape").agg(F.min("min_seconds").alias("min_seconds"), F.max("max_seconds").alias("max_seconds"), *sums)


def _finished(totals: DataFrame) -> DataFrame:
    return totals.select(
        "shape", "min_seconds", "max_seconds", (F.col("total").cast("double") / F.col("sighting_count")).alias("mean_seconds"),
        F.col("total").try_cast("bigint").alias("total_seconds"), "sighting_count", "batch_count",
    )


def compact_shape_stats(spark: SparkSession, out: str) -> DataFrame:
    """Fold all batches written since the last call into the current table; ``batch_count`` tells how many hold each shape."""
    return _finished(compact(spark, out, PARTIAL_SCHEMA, _merged))


def read_shape_stats(spark: SparkSession, out: str) -> DataFrame:
    """The current table alone, without looking for new batches."""
    return _finished(read_compacted(spark, out, PARTIAL_SCHEMA))


def compact_incremental_results_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each batch's partial result to ``out``, a new folder by default, and fold them into one table."""
    out = out or f"{checkpoint_root(spark)}/shape-stats-{uuid.uuid4().hex}"
    write_shape_partials(read_table(spark, data_dir, "sighting_reports"), out)
    return compact_shape_stats(spark, out)
