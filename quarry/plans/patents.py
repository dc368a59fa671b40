"""Patent description jobs: typed parsing, quarantine, per-country summaries and layouts.

Lines are tokenised as CSV once, header lines dropped by their exact text,
and only the fields a job needs are unquoted and cast. Summaries are single
partial/final aggregates; COUNTRY is heavily skewed (``US`` well over half),
which partial aggregation absorbs before the shuffle.

Functions named ``*_job`` take ``(spark, data_dir)`` and read the table
``patent_records`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import latest_per_key, summary_stats
from quarry.sources import patents as PT
from quarry.sources.lines import read_table


def patent_records_typed(lines: DataFrame) -> DataFrame:
    """Every data line as ``line_id`` and the 23 typed fields."""
    return PT.patent_records_typed(lines)


def rejected_patent_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not 23-field records, or whose PATENT is not an integer, with the reason."""
    df = PT.with_field_count(lines)
    patent = PT.typed_field("patent")
    reason = (
        F.when(F.col("field_count") != PT.PATENT_FIELD_COUNT, F.lit("field_count"))
        .when(patent.isNull(), F.lit("patent_number"))
    )
    return df.select("line_id", "line", F.col("field_count").cast("int").alias("field_count"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _claims(lines: DataFrame, *extra: str) -> DataFrame:
    return PT.patent_fields(lines, ["country", *extra, "claims"]).where(F.col("claims").isNotNull())


def average_claims_by_country(lines: DataFrame) -> DataFrame:
    """Mean claims per country (null country included) over lines with a claims value."""
    return _claims(lines).groupBy("country").agg(
        (F.sum(F.col("claims").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("mean_claims")
    )


def average_claims_by_country_year(lines: DataFrame) -> DataFrame:
    """Mean claims and the number of lines averaged per (country, grant year)."""
    return _claims(lines, "gyear").groupBy("country", "gyear").agg(
        (F.sum(F.col("claims").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("mean_claims"),
        F.count(F.lit(1)).alias("line_count"),
    )


def claims_stats_by_country(lines: DataFrame) -> DataFrame:
    """Min, max, mean and total claims and the line count per country."""
    return summary_stats(_claims(lines), ["country"], "claims", "claims", "line_count")


def approx_claims_percentiles_by_country(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of claims per country, with the exact count."""
    pct = F.percentile_approx("claims", [0.5, 0.9], accuracy)
    grouped = _claims(lines).groupBy("country").agg(pct.alias("_p"), F.count(F.lit(1)).alias("line_count"))
    return grouped.select("country", F.col("_p")[0].alias("p50_claims"), F.col("_p")[1].alias("p90_claims"), "line_count")


def approx_distinct_assignees_by_country(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assignees per country (relative standard deviation ``rsd``)."""
    df = PT.patent_fields(lines, ["country", "assignee"]).where(F.col("assignee").isNotNull())
    return df.groupBy("country").agg(F.approx_count_distinct("assignee", rsd).cast("double").alias("approx_assignees"))


def patent_attributes(lines: DataFrame, fields: list[str]) -> DataFrame:
    """``patent, line_id`` and ``fields``: one row per patent number, from its latest line."""
    df = PT.patent_fields(lines, ["patent", *fields]).where(F.col("patent").isNotNull())
    return latest_per_key(df, ["patent"], "line_id")


def patent_countries(lines: DataFrame) -> DataFrame:
    """``patent, line_id, country, cmade``: one row per patent number, from its latest line."""
    return patent_attributes(lines, ["country", "cmade"])


def patent_counts_by_country(lines: DataFrame) -> DataFrame:
    """Distinct patent numbers per country, each counted under the country of its latest line."""
    return patent_countries(lines).groupBy("country").agg(F.count(F.lit(1)).alias("patent_count"))


def conflicting_patent_records(lines: DataFrame) -> DataFrame:
    """Patent numbers on two or more lines, with how many distinct line texts they have."""
    df = PT.with_raw_fields(lines).select("line_id", "line", PT.typed_field("patent")).where(F.col("patent").isNotNull())
    per_text = df.groupBy("patent", "line").agg(F.count(F.lit(1)).alias("_n"), F.max("line_id").alias("_last"))
    grouped = per_text.groupBy("patent").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("_last").alias("latest_line_id"),
    )
    return grouped.where(F.col("line_count") >= 2)


def _country_code(lines: DataFrame, *keep: str) -> DataFrame:
    df = PT.with_raw_fields(lines)
    country = PT.typed_field("country")
    return df.select(*keep, F.substring(country, 1, 2).alias("country_code"), "line")


def partition_patents_by_country(lines: DataFrame) -> DataFrame:
    """Every data line unchanged with its two-letter country code (null when COUNTRY is empty).

    A narrow plan (no shuffle): written with ``write_partitioned`` it lands in
    one folder per code in input order.
    """
    return _country_code(lines, "line_id").select("line_id", "country_code", "line")


def cluster_patents_by_country(lines: DataFrame, block_bytes: int = 64 << 20) -> DataFrame:
    """Every data line with its country code and ``seq``, its 1-based position within the code.

    Positions follow (file, byte_offset). Lines are numbered within each block
    of ``block_bytes`` of a file, and a block's starting offset comes from a
    running sum over the small table of counts per code and block, so neither
    a large country nor a large file lands in one task.
    """
    df = _country_code(lines, "line_id", "file", "byte_offset").withColumn("_block", F.floor(F.col("byte_offset") / block_bytes))
    in_block = Window.partitionBy("country_code", "file", "_block").orderBy("byte_offset", "line_id")
    numbered = df.withColumn("_pos", F.row_number().over(in_block))
    sizes = df.groupBy("country_code", "file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("country_code").orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("country_code").alias("_code"), F.col("file").alias("_file"), F.col("_block").alias("_at"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("country_code").eqNullSafe(F.col("_code")) & F.col("file").eqNullSafe(F.col("_file")) & F.col("_block").eqNullSafe(F.col("_at"))
    return numbered.join(offsets, same).select(
        "line_id", "country_code", "line", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("seq")
    )


def split_patent_columns(lines: DataFrame) -> DataFrame:
    """``line_id, patent, gyear, gdate, country, postate`` of every data line.

    The chronology output is (patent, gyear, gdate) and the geography output
    (patent, country, postate); ``write_column_groups`` writes both from one
    scan.
    """
    return PT.patent_fields(lines, ["patent", "gyear", "gdate", "country", "postate"])


# Column groups written by the split job.
PATENT_COLUMN_GROUPS = {"chrono": ["patent", "gyear", "gdate"], "geo": ["patent", "country", "postate"]}


# --- (spark, data_dir) jobs -------------------------------------------------


def _patents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patent_records")


def patent_records_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_records_typed(_patents(spark, data_dir))


def rejected_patent_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_patent_lines(_patents(spark, data_dir))


def average_claims_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_claims_by_country(_patents(spark, data_dir))


def average_claims_by_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_claims_by_country_year(_patents(spark, data_dir))


def claims_stats_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_stats_by_country(_patents(spark, data_dir))


def approx_claims_percentiles_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_claims_percentiles_by_country(_patents(spark, data_dir))


def approx_distinct_assignees_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_assignees_by_country(_patents(spark, data_dir))


def patent_counts_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_counts_by_country(_patents(spark, data_dir))


def conflicting_patent_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_patent_records(_patents(spark, data_dir))


def partition_patents_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_patents_by_country(_patents(spark, data_dir))


def cluster_patents_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_patents_by_country(_patents(spark, data_dir))


def split_patent_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_patent_columns(_patents(spark, data_dir))
