"""Tables that later batches extend: versions of records, and partial results folded into one table."""

import datetime
import os
import random

import pytest
from helpers import assert_same_rows, data_dir, duckdb_rows, line_table, rows_of
from pyspark.sql import functions as F

from quarry.plans import employees, employees_oracle, sighting_batches, sighting_trends, sighting_words, sightings_oracle
from quarry.sources.employees import PERSON_FIELDS
from quarry.sources.lines import read_table

# Invented persons: values that change and return, repeated lines, null against empty fields, key-only lines.
PERSONS = ["a,f,,Ann", "b,m", "a,f,,Ann", " a ,f,,Anna", "b,m,", "a,f,,Ann", "c", "b,m,", ",x", "c", "a,f,,Ann", "b"]


def versions(df):
    return rows_of(df, "guid", "version", "from_line_id", "to_line_id", "gender", "title", "given_name")


def test_versions_of_a_record(spark, scratch):
    found = employees.person_record_history(line_table(spark, PERSONS), f"{scratch}/h")
    assert versions(found) == sorted([
        ("a", 1, 0, 3, "f", "", "Ann"), ("a", 2, 3, 5, "f", "", "Anna"), ("a", 3, 5, None, "f", "", "Ann"),
        ("b", 1, 1, 4, "m", None, None), ("b", 2, 4, 11, "m", "", None), ("b", 3, 11, None, None, None, None), ("c", 1, 6, None, None, None, None),
    ], key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_and_replays_give_one_history(spark, scratch, seed):
    rng = random.Random(seed)
    table = line_table(spark, [f"{rng.choice('abc')},{rng.choice('fm')}" for _ in range(30)])
    whole = employees.person_record_history(table, f"{scratch}/whole")
    cuts = [0, *sorted(rng.sample(range(1, 30), 3)), 30]
    for start, end in zip(cuts, cuts[1:], strict=False):
        employees.person_record_history(table.where(F.col("line_id").between(start, end - 1)), f"{scratch}/parts")
        replayed = rng.randrange(end)
        found = employees.person_record_history(table.where(F.col("line_id").between(replayed, end - 1)), f"{scratch}/parts")
    assert versions(found) == versions(whole)


def test_a_broken_step_is_passed_over(spark, scratch):
    table = line_table(spark, PERSONS)
    employees.person_record_history(table.where("line_id < 5"), f"{scratch}/h")
    employees.person_record_history(table.where("line_id >= 5"), f"{scratch}/h")
    os.remove(f"{scratch}/h/step=2/_SUCCESS")
    found = employees.person_record_history(table.where("line_id >= 5"), f"{scratch}/h")
    assert versions(found) == versions(employees.person_record_history(table, f"{scratch}/whole"))


def test_current_versions_are_the_latest_records(spark):
    folder = data_dir("odd")
    history = employees.person_record_history_job(spark, folder)
    latest = employees.latest_person_records_job(spark, folder)
    assert rows_of(history.where("to_line_id is null"), "guid", *PERSON_FIELDS) == rows_of(latest, "guid", *PERSON_FIELDS)


def test_folding_in_parts_counts_no_batch_twice(spark, scratch):
    reports = read_table(spark, data_dir("odd"), "sighting_reports")
    middle = F.lit(datetime.datetime(2022, 1, 1))
    sighting_batches.write_shape_partials(reports, f"{scratch}/whole")
    whole = rows_of(sighting_batches.compact_shape_stats(spark, f"{scratch}/whole"))
    out = f"{scratch}/parts"
    assert rows_of(sighting_batches.read_shape_stats(spark, out)) == []
    sighting_batches.write_shape_partials(reports.where(F.col("received_at") < middle), out)
    part = rows_of(sighting_batches.compact_shape_stats(spark, out))
    sighting_batches.write_shape_partials(reports, out)
    assert rows_of(sighting_batches.read_shape_stats(spark, out)) == part != whole
    assert rows_of(sighting_batches.compact_shape_stats(spark, out)) == whole
    os.remove(f"{out}/current/fold=2/_SUCCESS")  # as if the second fold had been stopped half-way
    assert rows_of(sighting_batches.read_shape_stats(spark, out)) == part
    for _ in range(2):
        assert rows_of(sighting_batches.compact_shape_stats(spark, out)) == whole
    assert rows_of(sighting_batches.read_shape_stats(spark, out)) == whole


def test_months_without_sightings_are_filled(spark):
    # Invented reports; one has an impossible date, one a partial one, one lies before the Gregorian reform.
    dates = ["20200131", "20200115", "20210201", "20210101", "20200230", "202003", "00010101", "00000101"]
    places = ["Here, TX"] * 6 + ["There, zz"] * 2
    lines = [f"{d}\t20220101\t{p}\tlight\t5 min\tseen" for d, p in zip(dates, places, strict=True)]
    found = sighting_trends.sighting_monthly_trends(line_table(spark, lines), line_table(spark, ["tx\tTexas "])).collect()
    texas = [tuple(r)[1:] for r in sorted(found) if r["region_name"] == "Texas"]
    months = [datetime.date(2020 + i // 12, i % 12 + 1, 1) for i in range(14)]
    assert texas == [(m, {0: 2, 12: 1, 13: 1}.get(i, 0), 2 if i < 12 else i - 11) for i, m in enumerate(months)]
    assert [tuple(r) for r in found if r["region_name"] == "OTHER"] == [("OTHER", datetime.date(1, 1, 1), 1, 1)]


CASES = [
    (employees.person_record_history_job, employees_oracle.PERSON_RECORD_HISTORY_SQL),
    (sighting_batches.compact_incremental_results_job, sightings_oracle.COMPACT_INCREMENTAL_RESULTS_SQL),
    (sighting_trends.sighting_monthly_trends_job, sightings_oracle.SIGHTING_MONTHLY_TRENDS_SQL),
    (sighting_trends.sighting_incidents_job, sightings_oracle.SIGHTING_INCIDENTS_SQL),
    (sighting_words.shape_characteristic_words_job, sightings_oracle.SHAPE_CHARACTERISTIC_WORDS_SQL),
    (employees.anonymous_employee_records_job, employees_oracle.ANONYMOUS_EMPLOYEE_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)).collect(), duckdb_rows(sql, data_dir(folder)), job.__name__)
