"""Sighting jobs on small hand-built reports (made up for the tests) and against reference SQL."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_rows, line_table, rows_of
from quarry.functions.durations import duration_seconds
from quarry.functions.regions import region_code
from quarry.functions.text import java_field_count, java_trim
from quarry.plans import sightings as S
from quarry.plans import sightings_oracle as O

# Invented report lines; '|' stands for a TAB. They cover a padded shape, a
# range, a decimal, no space before the unit, an empty shape, an unreadable
# duration, an empty description (5 fields), an extra field (7), a stray final
# TAB (still 6) and a truncated line (3 fields).
REPORTS = [
    "20200101|20200102|Austin, TX|light|30 seconds|a",
    "20200103|20200104|Dallas, tx| Light |2 MIN.|b",
    "20200105|20200106|Queens, New York, NY|disk|5-10 min|c",
    "20200107|20200108|Paris, France|disk|1.5 hours|d",
    "20200109|20200110|Dawson, YK|oval|1 hour|e",
    "20200111|20200112|Reno, NV|oval|5min|f",
    "20200113|20200114|At sea|light|45 sec|g",
    "20200115|20200116|Austin, TX||10 sec|h",
    "20200117|20200118|Albany, NY|disk|few minutes|i",
    "20200119|20200120|Albany, NY|cone|20 sec|",
    "20200121|20200122|Albany, NY|cone|40 sec|j|extra",
    "20200123|20200124|Reno, NV|cone|50 sec|k|",
    "20200125|20200126|Reno, NV",
]
REGIONS = ["TX\tTexas", "NY\tNew York", "NV\tNevada"]


@pytest.fixture()
def reports(spark):
    return line_table(spark, [r.replace("|", "\t") for r in REPORTS])


@pytest.fixture()
def regions(spark):
    return line_table(spark, REGIONS, "regions.tsv")


def stats(df, key):
    return {r[key]: (r.min_seconds, r.max_seconds, round(r.mean_seconds, 4), r.total_seconds, r.sighting_count) for r in df.collect()}


def test_validation_counts_and_rejects(reports):
    row = S.sighting_validation_counts(reports).first()
    assert (row.bad_lines, row.too_few_tabs, row.too_many_tabs) == (3, 2, 1)
    rejected = S.rejected_sighting_lines(reports)
    assert rows_of(rejected, "line_id", "field_count", "reason") == [
        (9, 5, "too_few_tabs"), (10, 7, "too_many_tabs"), (12, 3, "too_few_tabs")]
    assert S.sighting_fields(reports).count() + rejected.count() == reports.count()


def test_shape_duration_stats(reports):
    assert stats(S.shape_duration_stats(reports), "shape") == {
        "cone": (50, 50, 50.0, 50, 1),
        "disk": (600, 18000, 9300.0, 18600, 2),
        "light": (30, 120, 65.0, 195, 3),
        "oval": (3600, 3600, 3600.0, 3600, 1),
    }


def test_shape_duration_stats_lenient(reports):
    assert stats(S.shape_duration_stats_lenient(reports), "shape") == {
        "Light": (120, 120, 120.0, 120, 1),
        "cone": (20, 50, 36.6667, 110, 3),
        "disk": (600, 18000, 9300.0, 18600, 2),
        "light": (30, 45, 37.5, 75, 2),
        "oval": (300, 3600, 1950.0, 3900, 2),
    }


def test_documented_range_takes_lower_value(reports):
    assert stats(S.shape_duration_stats_documented(reports), "shape")["disk"] == (300, 18000, 9150.0, 18300, 2)


def test_state_duration_stats_at_least_six_fields(reports):
    assert stats(S.state_duration_stats(reports), "region_code") == {
        "FR": (18000, 18000, 18000.0, 18000, 1),
        "NV": (50, 50, 50.0, 50, 1),
        "NY": (40, 600, 320.0, 640, 2),
        "TX": (10, 120, 53.3333, 160, 3),
        "YK": (3600, 3600, 3600.0, 3600, 1),
    }


def test_state_name_duration_stats_with_lookup(reports, regions):
    assert stats(S.state_name_duration_stats(reports, regions), "region_name") == {
        "Nevada": (50, 50, 50.0, 50, 1),
        "New York": (600, 600, 600.0, 600, 1),
        "OTHER": (3600, 18000, 10800.0, 21600, 2),
        "Texas": (10, 120, 53.3333, 160, 3),
    }


def test_observed_validation_counts_come_from_the_same_pass(reports, regions):
    result, obs = S.state_name_duration_stats_observed(reports, regions)
    result.collect()
    assert obs.get == {"bad_lines": 3, "too_few_tabs": 2, "too_many_tabs": 1}


def test_state_sighting_counts_keep_case(reports):
    assert dict(rows_of(S.state_sighting_counts(reports))) == {"TX": 2, "tx": 1, "NY": 2, "NV": 2, "Fr": 1, "YK": 1}


def test_region_lookup_last_line_wins(spark):
    # Made-up lookup lines with padding, a lower-case repeat and a line without a TAB.
    lines = line_table(spark, ["QZ\tOld name", " qz \tNew name  ", "", "AB\tAlpha Beta", "junk"])
    assert rows_of(S.region_lookup(lines)) == [("AB", "Alpha Beta", 3), ("QZ", "New name", 1)]


DURATIONS = [
    ("5-10 min", 600, 600, 300),
    ("1.5 hours", 18000, 18000, 18000),
    ("1/2 hour", 7200, 7200, 7200),
    ("1 hour 30 min", 3600, 3600, 3600),
    ("1,000 sec", 0, 0, 0),
    ("5min or 20 sec", 20, 300, 20),
    ("30 sec - 1 min", 30, 30, 30),
    ("10 to 15 min", 900, 900, 600),
    ("20 - 30 seconds", 30, 30, 20),
    ("about 18 Minutes", 1080, 1080, 1080),
    ("2 hrs", None, None, None),
    ("½ hour", None, None, None),
    ("５ min", None, None, None),
    ("600000 hours", 2160000000, 2160000000, 2160000000),
    ("9000000000000000000 min", None, None, None),
    ("9000000000000000000 sec", 9000000000000000000, 9000000000000000000, 9000000000000000000),
    ("99999999999999999999 sec", None, None, None),
]


def test_duration_rules(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DURATIONS], "d string")
    got = df.select("d", *[duration_seconds(F.col("d"), r).alias(r) for r in ("strict", "lenient", "lower")]).collect()
    assert sorted(tuple(r) for r in got) == sorted(DURATIONS)


def test_region_codes(spark):
    cases = [("Reno, NV, 89501", "NV"), ("Vancouver, Canada", "Ca"), ("Dallas,tx", "tx"), ("Town (Area), QZ", "QZ"),
             ("At sea", None), ("London (UK),", None), ("Paris, France", "Fr")]
    df = spark.createDataFrame(cases, "loc string, want string")
    assert all(r.got == r.want for r in df.select("want", region_code(F.col("loc")).alias("got")).collect())


def test_field_counts_and_trim(spark):
    # An empty line has one field, a line of TABs none; control characters trim like Java.
    cases = [("", 1), ("\t\t", 0), ("a\tb\t\t", 2), ("a\t\tb", 3), ("a\tb\tc\td\te\tf\t", 6)]
    df = spark.createDataFrame(cases, "line string, n int")
    assert all(r.got == r.n for r in df.select("n", java_field_count(F.col("line")).alias("got")).collect())
    trimmed = spark.createDataFrame([(" \x00 hi \x01",)], "s string").select(java_trim(F.col("s"))).first()[0]
    assert trimmed == "hi"


def test_repeated_lines(spark):
    lines = line_table(spark, ["a", "b", "a", "", "", "A"])
    assert rows_of(S.repeated_sighting_lines(lines)) == [("", 2, 3), ("a", 2, 0)]


def test_report_lag(spark):
    # Invented reports: a 3-day lag, a negative lag, a partial date and an impossible date.
    lines = line_table(spark, [
        "20200101\t20200104\tReno, NV\tdisk\t5 min\ta",
        "20200110\t20200108\tReno, NV\t Disk\t5 min\tb",
        "199903\t20200104\tReno, NV\tdisk\t5 min\tc",
        "20200230\t20200304\tReno, NV\tdisk\t5 min\td",
    ])
    assert rows_of(S.sighting_report_lag_stats(lines)) == [("disk", -2, 3, 0.5, 2)]


def test_percentiles_are_values_of_the_group(reports):
    row = {r.shape: r for r in S.approx_duration_percentiles_by_shape(reports).collect()}["light"]
    assert row.sighting_count == 3 and row.p50_seconds == 45 and row.p99_seconds == 120


ORACLE_CASES = {
    "shape_duration_stats": O.SHAPE_DURATION_STATS_SQL,
    "shape_duration_stats_documented": O.SHAPE_DURATION_STATS_DOCUMENTED_SQL,
    "shape_duration_stats_lenient": O.SHAPE_DURATION_STATS_LENIENT_SQL,
    "state_duration_stats": O.STATE_DURATION_STATS_SQL,
    "state_name_duration_stats": O.STATE_NAME_DURATION_STATS_SQL,
    "state_sighting_counts": O.STATE_SIGHTING_COUNTS_SQL,
    "region_lookup": O.REGION_LOOKUP_SQL,
    "region_name_sighting_counts": O.REGION_NAME_SIGHTING_COUNTS_SQL,
    "unmatched_region_codes": O.UNMATCHED_REGION_CODES_SQL,
    "shape_sighting_counts": O.SHAPE_SIGHTING_COUNTS_SQL,
    "shape_region_duration_stats": O.SHAPE_REGION_DURATION_STATS_SQL,
    "sighting_validation_counts": O.SIGHTING_VALIDATION_COUNTS_SQL,
    "rejected_sighting_lines": O.REJECTED_SIGHTING_LINES_SQL,
    "sighting_fields": O.SIGHTING_FIELDS_SQL,
    "sighting_duration_seconds": O.SIGHTING_DURATION_SECONDS_SQL,
    "sighting_duration_seconds_lenient": O.SIGHTING_DURATION_SECONDS_LENIENT_SQL,
    "sighting_duration_lower_bound": O.SIGHTING_DURATION_LOWER_BOUND_SQL,
    "sighting_region_codes": O.SIGHTING_REGION_CODES_SQL,
    "unparsed_durations": O.UNPARSED_DURATIONS_SQL,
    "repeated_sighting_lines": O.REPEATED_SIGHTING_LINES_SQL,
    "sighting_report_lag_stats": O.SIGHTING_REPORT_LAG_STATS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    got = getattr(S, f"{name}_job")(spark, d).collect()
    assert_same_rows(got, duckdb_rows(ORACLE_CASES[name], d), name)
