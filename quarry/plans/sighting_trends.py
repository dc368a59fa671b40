"""Sightings over time, by the date of the sighting.

Functions named ``*_job`` take ``(spark, data_dir)`` and read the tables ``sighting_reports``
and ``region_names`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import java_trim
from quarry.plans.sightings import full_date, named_regions, valid_region_codes
from quarry.sources.lines import read_table


def sighting_monthly_trends(reports: DataFrame, region_lines: DataFrame) -> DataFrame:
    """``region_name, month, sighting_count, twelve_month_count``: sightings a month and their running total over a year.

    Every month from a name's first sighting to its last has a row, also those
    without any. A report filed years later counts in the month of the sighting;
    reports without a full date don't count.
    """
    dated = named_regions(reports, region_lines).withColumn("month", F.trunc(full_date(java_trim(F.col("sighted_at"))), "month"))
    counts = dated.where(F.col("month").isNotNull()).groupBy("region_name", "month").agg(F.count("*").alias("n"))
    calendar = counts.groupBy("region_name").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    filled = calendar.select("region_name", F.explode("months").alias("month")).join(counts, ["region_name", "month"], "left")
    year = Window.partitionBy("region_name").orderBy("month").rowsBetween(-11, Window.currentRow)
    return filled.select(
        "region_name", "month", F.coalesce("n", F.lit(0)).alias("sighting_count"), F.coalesce(F.sum("n").over(year), F.lit(0)).alias("twelve_month_count")
    )


def sighting_incidents(reports: DataFrame) -> DataFrame:
    """Reports of one event together: those of one city whose dates follow each other without a gap of a whole day.

    Returns ``region_code, city, first_date, last_date, report_count,
    distinct_reports, first_line_id``. Reports of a day are folded first, so a
    city with very many has one row a day when incidents are formed.
    """
    city = F.lower(java_trim(F.regexp_extract("location", "^[^,(]*", 0)))
    placed = valid_region_codes(reports, upper=True).select("region_code", city.alias("city"), full_date(java_trim(F.col("sighted_at"))).alias("day"), "line", "line_id")
    texts = placed.where((F.col("city") != "") & F.col("day").isNotNull()).groupBy("region_code", "city", "day", "line").agg(
        F.count("*").alias("n"), F.min("line_id").alias("first")
    )
    # Equal lines tell of the same day, so the texts of an incident's days are its distinct reports.
    days = texts.groupBy("region_code", "city", "day").agg(F.sum("n").alias("n"), F.count("*").alias("texts"), F.min("first").alias("first"))
    in_order = Window.partitionBy("region_code", "city").orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > 1, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(in_order))
    return numbered.groupBy("region_code", "city", "incident").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("report_count"),
        F.sum("texts").alias("distinct_reports"), F.min("first").alias("first_line_id"),
    ).drop("incident")


def sighting_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_incidents(read_table(spark, data_dir, "sighting_reports"))


def sighting_monthly_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_monthly_trends(read_table(spark, data_dir, "sighting_reports"), read_table(spark, data_dir, "region_names"))
