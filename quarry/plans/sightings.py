"""Sighting report jobs: validation, duration and region extraction, summaries.

Every job reads the raw report lines, validates the field count first and
parses only what it needs; Catalyst prunes the scan to the ``line`` column
(plus ``line_id`` where it is returned). Summaries are one partial aggregate,
one shuffle on the key and one final aggregate.

Functions named ``*_job`` take ``(spark, data_dir)`` and read the tables
``sighting_reports`` and ``region_names`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.durations import duration_seconds
from quarry.functions.text import java_trim
from quarry.operators.aggregates import count_by, summary_stats
from quarry.operators.joins import lookup_with_default
from quarry.operators.quality import observe_validation, validation_reason, validation_totals
from quarry.sources import sightings as S
from quarry.sources.lines import read_table
from quarry.sources.regions import region_lookup as parse_region_lookup

STATS_COLUMNS = ["min_seconds", "max_seconds", "mean_seconds", "total_seconds", "sighting_count"]
OTHER = "OTHER"


def _counted(reports: DataFrame) -> DataFrame:
    return reports.withColumn("field_count", S.field_count())


def valid_reports(reports: DataFrame, at_least: bool = False) -> DataFrame:
    """Lines with exactly six fields (or at least six with ``at_least``)."""
    n = S.field_count()
    return reports.where(n >= S.SIGHTING_FIELD_COUNT if at_least else n == S.SIGHTING_FIELD_COUNT)


def trimmed_nonempty(df: DataFrame, *names: str) -> DataFrame:
    """Java-trim the named text columns and drop rows where any of them is then empty."""
    for name in names:
        df = df.withColumn(name, java_trim(F.col(name))).where(F.col(name) != "")
    return df


def shape_seconds(reports: DataFrame, rule: str) -> DataFrame:
    """Valid lines with a trimmed, lower-cased shape and the duration read under ``rule``."""
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "shape", "duration")
    return S.with_seconds(df, "duration", rule).withColumn("shape", F.lower("shape"))


def region_seconds(reports: DataFrame, at_least: bool) -> DataFrame:
    """Valid lines with an upper-cased region code and the strict duration in seconds."""
    df = trimmed_nonempty(S.with_fields(valid_reports(reports, at_least)), "location", "duration")
    df = S.with_region_code(df, "location", upper=True)
    return S.with_seconds(df, "duration", "strict")


def _stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return summary_stats(df, keys, "seconds", "seconds", "sighting_count")


def shape_duration_stats(reports: DataFrame) -> DataFrame:
    """Per lower-cased shape: min, max, mean and total seconds and the count, over valid lines."""
    return _stats(shape_seconds(reports, "strict"), ["shape"])


def shape_duration_stats_documented(reports: DataFrame) -> DataFrame:
    """As ``shape_duration_stats``, but a range such as '5-10 min' counts as its lower value."""
    return _stats(shape_seconds(reports, "lower"), ["shape"])


def shape_duration_stats_lenient(reports: DataFrame) -> DataFrame:
    """Per-shape statistics with no field-count check, optional space before the unit, shape case kept."""
    df = S.lenient_fields(reports).where((F.col("shape") != "") & (F.col("duration") != ""))
    df = S.with_seconds(df, "duration", "lenient")
    df = df.withColumn("shape", F.btrim("shape", F.lit(" \t\n\r\f\u000b"))).where(F.col("shape") != "")
    return _stats(df, ["shape"])


def state_duration_stats(reports: DataFrame) -> DataFrame:
    """Per upper-cased region code: duration statistics over lines with at least six fields."""
    return _stats(region_seconds(reports, at_least=True), ["region_code"])


def region_lookup(region_lines: DataFrame) -> DataFrame:
    """One current ``region_code, region_name, line_id`` per upper-cased code."""
    return parse_region_lookup(region_lines)


def code_lookup(region_lines: DataFrame) -> DataFrame:
    """Lookup entries that can match an extracted code (two ASCII letters).

    Extracted codes are two upper-cased letters, so at most 26 * 26 entries
    can ever match: the side shipped to every task has a fixed size bound.
    """
    return region_lookup(region_lines).where(F.col("region_code").rlike("^[A-Z]{2}$")).select("region_code", "region_name")


def _region_names(df: DataFrame, region_lines: DataFrame) -> DataFrame:
    return lookup_with_default(df, code_lookup(region_lines), "region_code", "region_name", OTHER)


def state_name_duration_stats(reports: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Per region name (``OTHER`` for unknown codes): duration statistics over valid lines."""
    return _stats(_region_names(region_seconds(reports, at_least=False), region_lines), ["region_name"])


def state_name_duration_stats_observed(reports: DataFrame, region_lines: DataFrame):
    """``state_name_duration_stats`` plus the validation totals, gathered in the same pass.

    Returns ``(result, observation)``; ``observation.get`` holds
    ``bad_lines``, ``too_few_tabs`` and ``too_many_tabs`` once the result has
    been written or collected.
    """
    counted, obs = observe_validation(_counted(reports), S.SIGHTING_FIELD_COUNT, "sighting_validation")
    valid = counted.where(F.col("field_count") == S.SIGHTING_FIELD_COUNT)
    df = trimmed_nonempty(S.with_fields(valid), "location", "duration")
    df = S.with_seconds(S.with_region_code(df, "location", upper=True), "duration", "strict")
    return _stats(_region_names(df, region_lines), ["region_name"]), obs


def valid_region_codes(reports: DataFrame, upper: bool) -> DataFrame:
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "location")
    return S.with_region_code(df, "location", upper=upper)


def state_sighting_counts(reports: DataFrame) -> DataFrame:
    """Valid reports per region code as written (case kept)."""
    return count_by(valid_region_codes(reports, upper=False), ["region_code"], "sighting_count")


def named_regions(reports: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Valid reports with a region code in their location, and the code's ``region_name`` (``OTHER`` if unknown)."""
    return _region_names(valid_region_codes(reports, upper=True), region_lines)


def region_name_sighting_counts(reports: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Valid reports per region name, unknown codes under ``OTHER``."""
    return count_by(named_regions(reports, region_lines), ["region_name"], "sighting_count")


def unmatched_region_codes(reports: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Upper-cased codes from valid locations that the lookup lacks, with their report counts."""
    codes = count_by(valid_region_codes(reports, upper=True), ["region_code"], "sighting_count")
    return codes.join(F.broadcast(code_lookup(region_lines).select("region_code")), "region_code", "left_anti")


def valid_shapes(reports: DataFrame) -> DataFrame:
    """Valid reports with a trimmed, lower-cased shape."""
    return trimmed_nonempty(S.with_fields(valid_reports(reports)), "shape").withColumn("shape", F.lower("shape"))


def shape_sighting_counts(reports: DataFrame) -> DataFrame:
    """Valid reports per trimmed, lower-cased shape, whatever their duration."""
    return count_by(valid_shapes(reports), ["shape"], "sighting_count")


def shape_region_duration_stats(reports: DataFrame) -> DataFrame:
    """Duration statistics per (lower-cased shape, upper-cased region code)."""
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "shape", "location", "duration")
    df = S.with_region_code(df.withColumn("shape", F.lower("shape")), "location", upper=True)
    return _stats(S.with_seconds(df, "duration", "strict"), ["shape", "region_code"])


def sighting_validation_counts(reports: DataFrame) -> DataFrame:
    """One row of field-count totals: ``bad_lines, too_few_tabs, too_many_tabs``."""
    return validation_totals(_counted(reports), S.SIGHTING_FIELD_COUNT)


def rejected_sighting_lines(reports: DataFrame) -> DataFrame:
    """Lines failing the six-field check, unchanged, with their field count and reason."""
    counted = _counted(reports).withColumn("reason", validation_reason(F.col("field_count"), S.SIGHTING_FIELD_COUNT))
    return counted.where(F.col("reason").isNotNull()).select(
        "line_id", "file", "byte_offset", "line", F.col("field_count").cast("int").alias("field_count"), "reason"
    )


def sighting_fields(reports: DataFrame) -> DataFrame:
    """Valid lines as six untrimmed text fields."""
    return S.sighting_fields(reports)


def sighting_duration_seconds(reports: DataFrame, rule: str = "strict") -> DataFrame:
    """Per valid line with a readable duration: ``line_id``, trimmed duration, seconds."""
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "duration")
    return S.with_seconds(df, "duration", rule).select("line_id", "duration", "seconds")


def sighting_region_codes(reports: DataFrame) -> DataFrame:
    """Per valid line with a code: ``line_id``, trimmed location, code as written."""
    return valid_region_codes(reports, upper=False).select("line_id", "location", "region_code")


def unparsed_durations(reports: DataFrame) -> DataFrame:
    """Trimmed duration texts the strict rule cannot read, with their line counts."""
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "duration")
    return count_by(df.where(duration_seconds(F.col("duration"), "strict").isNull()), ["duration"], "line_count")


def repeated_sighting_lines(reports: DataFrame) -> DataFrame:
    """Exact line texts on two or more rows, with their count and first ``line_id``."""
    grouped = reports.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_id").alias("first_line_id"))
    return grouped.where(F.col("occurrences") >= 2)


def approx_duration_percentiles_by_shape(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of seconds per shape, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per shape (relative
    rank error about 1 / ``accuracy``), so a shape holding a large share of
    the rows is summarised map-side and never sorted as a whole.
    """
    df = shape_seconds(reports, "strict")
    pct = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    grouped = df.groupBy("shape").agg(pct.alias("_p"), F.count(F.lit(1)).alias("sighting_count"))
    return grouped.select(
        "shape",
        F.col("_p")[0].alias("p50_seconds"),
        F.col("_p")[1].alias("p90_seconds"),
        F.col("_p")[2].alias("p99_seconds"),
        "sighting_count",
    )


def full_date(text):
    """An eight-digit ``yyyyMMdd`` date; partial or impossible dates are null."""
    return F.when(text.rlike("^(?!0000)[0-9]{8}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))


def sighting_report_lag_stats(reports: DataFrame) -> DataFrame:
    """Days from sighting to report per shape: min, max, mean and the number of reports.

    Over valid lines whose trimmed shape is non-empty and whose trimmed
    sighted and reported dates are both full ``yyyyMMdd`` dates; a report
    dated before its sighting keeps its negative lag. This measures how late
    reports arrive, which is what the lateness allowance of the windowed
    counts has to cover.
    """
    df = trimmed_nonempty(S.with_fields(valid_reports(reports)), "shape").withColumn("shape", F.lower("shape"))
    lag = F.datediff(full_date(java_trim(F.col("reported_at"))), full_date(java_trim(F.col("sighted_at"))))
    df = df.select("shape", lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    return df.groupBy("shape").agg(
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        (F.sum(F.col("lag_days").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("mean_lag_days"),
        F.count(F.lit(1)).alias("report_count"),
    )


# --- (spark, data_dir) jobs -------------------------------------------------


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sighting_reports")


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_names")


def shape_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_duration_stats(_reports(spark, data_dir))


def shape_duration_stats_documented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_duration_stats_documented(_reports(spark, data_dir))


def shape_duration_stats_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_duration_stats_lenient(_reports(spark, data_dir))


def state_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_duration_stats(_reports(spark, data_dir))


def state_name_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_name_duration_stats(_reports(spark, data_dir), _regions(spark, data_dir))


def state_sighting_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_sighting_counts(_reports(spark, data_dir))


def region_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_lookup(_regions(spark, data_dir))


def region_name_sighting_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_name_sighting_counts(_reports(spark, data_dir), _regions(spark, data_dir))


def unmatched_region_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_region_codes(_reports(spark, data_dir), _regions(spark, data_dir))


def shape_sighting_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_sighting_counts(_reports(spark, data_dir))


def shape_region_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_region_duration_stats(_reports(spark, data_dir))


def sighting_validation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_validation_counts(_reports(spark, data_dir))


def rejected_sighting_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_sighting_lines(_reports(spark, data_dir))


def sighting_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_fields(_reports(spark, data_dir))


def sighting_duration_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_duration_seconds(_reports(spark, data_dir), "strict")


def sighting_duration_seconds_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_duration_seconds(_reports(spark, data_dir), "lenient")


def sighting_duration_lower_bound_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_duration_seconds(_reports(spark, data_dir), "lower")


def sighting_region_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_region_codes(_reports(spark, data_dir))


def unparsed_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparsed_durations(_reports(spark, data_dir))


def repeated_sighting_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_sighting_lines(_reports(spark, data_dir))


def approx_duration_percentiles_by_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_percentiles_by_shape(_reports(spark, data_dir))


def sighting_report_lag_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sighting_report_lag_stats(_reports(spark, data_dir))
