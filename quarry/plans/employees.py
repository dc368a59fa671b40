"""Employee jobs: parse, deduplicate, join and reconcile personal and employment records.

Both files are keyed by a guid that may repeat; "current" always means the
line with the greatest ``line_id``. Two join strategies are offered:

* ``enrich_employment`` keeps every employment line and lets adaptive execution
  ship the current personal table to every task if its measured size allows;
* ``merge_employee_records`` reduces both sides to one row per guid and
  joins them by repartitioning both inputs on the guid (sort-merge).

Functions named ``*_job`` take ``(spark, data_dir)`` and read the tables
``person_info``, ``employment_info`` and ``region_names`` from that folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import java_trim
from quarry.operators.aggregates import latest_per_key
from quarry.operators.graph import materialize
from quarry.operators.joins import (
    enrich_many_to_one,
    join_counts,
    one_to_one_join,
    shuffled_again,
    tagged_union,
)
from quarry.session import checkpoint_root
from quarry.sinks.history import extend_history
from quarry.sources import employees as E
from quarry.sources.lines import read_table
from quarry.sources.regions import region_lookup

PERSONAL, EMPLOYMENT = "personal", "employment"
MERGED_COLUMNS = ["guid", *E.PERSON_FIELDS, *E.EMPLOYMENT_FIELDS]


def person_records(person_lines: DataFrame) -> DataFrame:
    return E.person_records(person_lines)


def employment_records(employment_lines: DataFrame) -> DataFrame:
    return E.employment_records(employment_lines)


def latest_person_records(person_lines: DataFrame) -> DataFrame:
    """Current personal record per guid, with the ``line_id`` it came from."""
    return latest_per_key(E.person_records(person_lines), ["guid"], "line_id").select("guid", "line_id", *E.PERSON_FIELDS)


def person_record_history(person_lines: DataFrame, path: str) -> DataFrame:
    """Every version of each personal record, with the lines it was valid for, in a history table that later lines extend.

    ``from_line_id`` is a version's first line, ``to_line_id`` the next version's
    (null for the current one). Files must be added in the order of their lines.
    """
    return extend_history(E.person_records(person_lines), path, "guid", "line_id", E.PERSON_FIELDS)


def latest_employment_records(employment_lines: DataFrame) -> DataFrame:
    """Current employment record per guid, with the ``line_id`` it came from."""
    return latest_per_key(E.employment_records(employment_lines), ["guid"], "line_id").select(
        "guid", "line_id", *E.EMPLOYMENT_FIELDS
    )


def enrich_employment(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """Every employment line whose guid has a personal line, with that guid's current personal fields."""
    employment = E.employment_records(employment_lines).drop("line_id")
    persons = E.person_records(person_lines)
    return enrich_many_to_one(employment, persons, "guid", "line_id").select(*MERGED_COLUMNS)


def merge_employee_records(person_lines: DataFrame, employment_lines: DataFrame, on_unmatched: str = "drop") -> DataFrame:
    """One row per guid on both sides, joining each side's current line."""
    joined = one_to_one_join(E.person_records(person_lines), E.employment_records(employment_lines), "guid", "line_id", on_unmatched)
    return joined.select(*MERGED_COLUMNS)


def anonymous_employee_records(person_lines: DataFrame, employment_lines: DataFrame, least: int = 10) -> DataFrame:
    """``gender, state, zip_code, occupation`` of merged records, with details hidden until ``least`` share the same three.

    Each record shows as much as it can: all three; the first three characters
    of the zip code; no zip code; no state either; none of them. A record is
    published at the first of these levels where ``least`` records not published
    before agree. Those that never do are left out.
    """
    merged = merge_employee_records(person_lines, employment_lines)
    gender, state, zip_code = (F.nullif(java_trim(F.col(c)), F.lit("")) for c in ("gender", "state", "zip_code"))
    full = F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code)
    rest = merged.select(gender.alias("gender"), F.upper(state).alias("state"), full.alias("zip_code"), "occupation")
    published = []
    for hidden in ({}, {"zip_code": F.left("zip_code", F.lit(3))}, {"zip_code": None}, {"state": None}, {"gender": None}):
        shown = rest.withColumns({c: F.lit(None).cast("string") if value is None else value for c, value in hidden.items()})
        shown = materialize(shown.withColumn("shown", F.to_json(F.struct("gender", "state", "zip_code"))))
        enough = materialize(shown.groupBy("shown").agg(F.count("*").alias("n")).where(F.col("n") >= least))
        published.append(shown.join(enough.select("shown"), "shown", "left_semi").drop("shown"))
        # The zip code is cut for those that go on, too: later levels show less of it.
        rest = shown.join(enough.select("shown"), "shown", "left_anti").drop("shown")
    return reduce(DataFrame.unionByName, published)


def employee_join_counts(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """One row: person lines kept, employment lines kept, guids present on both sides."""
    return join_counts(E.keyed_guids(person_lines), E.keyed_guids(employment_lines), "guid")


def tagged_employee_union(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """All parsed lines of both files, labelled ``personal`` or ``employment``."""
    union = tagged_union({PERSONAL: E.person_records(person_lines), EMPLOYMENT: E.employment_records(employment_lines)})
    return union.select("source", "line_id", *MERGED_COLUMNS)


def _side_counts(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    p = E.keyed_guids(person_lines).groupBy("guid").agg(F.count(F.lit(1)).alias("_p"))
    e = E.keyed_guids(employment_lines).groupBy("guid").agg(F.count(F.lit(1)).alias("_e"))
    return p.join(e, "guid", "full_outer")


def unmatched_employee_keys(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """Guids found in one file only, with the side and their line count there."""
    both = _side_counts(person_lines, employment_lines)
    return both.where(F.col("_p").isNull() | F.col("_e").isNull()).select(
        "guid",
        F.when(F.col("_e").isNull(), F.lit(PERSONAL)).otherwise(F.lit(EMPLOYMENT)).alias("side"),
        F.coalesce(F.col("_p"), F.col("_e")).alias("line_count"),
    )


def duplicate_employee_keys(person_lines: DataFrame, employment_lines: DataFrame) -> DataFrame:
    """Per (guid, side) with two or more lines: the line count and the number of distinct line texts."""

    def side(lines: DataFrame, name: str) -> DataFrame:
        keyed = E.keyed_guids(lines, keep=("line",))
        per_text = keyed.groupBy("guid", "line").agg(F.count(F.lit(1)).alias("_n"))
        grouped = per_text.groupBy("guid").agg(F.sum("_n").cast("bigint").alias("line_count"), F.count(F.lit(1)).alias("distinct_lines"))
        return grouped.where(F.col("line_count") >= 2).select("guid", F.lit(name).alias("side"), "line_count", "distinct_lines")

    return side(person_lines, PERSONAL).unionByName(side(employment_lines, EMPLOYMENT))


def employee_counts_by_region_name(person_lines: DataFrame, employment_lines: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Merged employee records per region name of their state (``OTHER`` when unknown)."""
    merged = merge_employee_records(person_lines, employment_lines).select(F.upper(java_trim(F.col("state"))).alias("region_code"))
    per_code = merged.groupBy("region_code").agg(F.count(F.lit(1)).alias("n"))  # folded first: a state may hold most records
    named = per_code.join(region_lookup(region_lines), "region_code", "left")
    return named.groupBy(F.coalesce("region_name", F.lit("OTHER")).alias("region_name")).agg(F.sum("n").alias("employee_count"))


def employee_region_mismatches(person_lines: DataFrame, employment_lines: DataFrame, region_lines: DataFrame) -> DataFrame:
    """Merged employee records whose state has no region name, with the lines they came from.

    Records are those of ``merge_employee_records`` (latest line per guid on
    each side, guids on both sides). A record is listed when its state,
    trimmed and upper-cased, is not a code of the region lookup, a missing
    state included: these are the records ``employee_counts_by_region_name``
    counts under ``OTHER``. Columns: guid, state as written, and the
    ``line_id`` of the personal and of the employment line used.
    """
    persons = latest_per_key(E.person_records(person_lines), ["guid"], "line_id").select(
        "guid", F.col("line_id").alias("person_line_id"), "state"
    )
    jobs = latest_per_key(E.employment_records(employment_lines), ["guid"], "line_id").select(
        "guid", F.col("line_id").alias("employment_line_id")
    )
    merged = persons.hint("merge").join(jobs, "guid").withColumn("region_code", F.upper(java_trim(F.col("state"))))
    codes = shuffled_again(region_lookup(region_lines).select("region_code"), "region_code")
    return merged.join(codes, "region_code", "left_anti").select("guid", "state", "person_line_id", "employment_line_id")


# --- (spark, data_dir) jobs -------------------------------------------------


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_info")


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employment_info")


def person_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_records(_persons(spark, data_dir))


def employment_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_records(_jobs(spark, data_dir))


def latest_person_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_person_records(_persons(spark, data_dir))


def latest_employment_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_employment_records(_jobs(spark, data_dir))


def enrich_employment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_employment(_persons(spark, data_dir), _jobs(spark, data_dir))


def merge_employee_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_employee_records(_persons(spark, data_dir), _jobs(spark, data_dir))


def employee_join_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_join_counts(_persons(spark, data_dir), _jobs(spark, data_dir))


def tagged_employee_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_employee_union(_persons(spark, data_dir), _jobs(spark, data_dir))


def unmatched_employee_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_employee_keys(_persons(spark, data_dir), _jobs(spark, data_dir))


def duplicate_employee_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_employee_keys(_persons(spark, data_dir), _jobs(spark, data_dir))


def employee_counts_by_region_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_counts_by_region_name(_persons(spark, data_dir), _jobs(spark, data_dir), read_table(spark, data_dir, "region_names"))


def employee_region_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_region_mismatches(_persons(spark, data_dir), _jobs(spark, data_dir), read_table(spark, data_dir, "region_names"))


def person_record_history_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Add all personal lines to the history at ``path``, a new one by default."""
    return person_record_history(_persons(spark, data_dir), path or f"{checkpoint_root(spark)}/person-history-{uuid.uuid4().hex}")


def anonymous_employee_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return anonymous_employee_records(_persons(spark, data_dir), _jobs(spark, data_dir))
