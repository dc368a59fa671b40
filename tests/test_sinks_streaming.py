"""Sink layouts, save modes, streaming restarts and plan shapes."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from helpers import line_table, rows_of
from quarry.plans import employees as E
from quarry.plans import patents as P
from quarry.plans import sightings as S
from quarry.sinks.text import write_clustered, write_column_groups, write_keyed_text, write_partitioned
from quarry.sources.patents import PATENT_HEADER

# Invented patent lines; line 3 has an empty country.
PATENTS = [PATENT_HEADER, '1,1990,5,,"US","TX",,,3', '2,1990,5,,"JP","",,,4', '3,1991,6,,"","",,,5', '4,1991,6,,"US","NY",,,6']


def read_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_keyed_text_sorted_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("b", 2, None), ("a", 1, 1.5), ("10", 3, 2.0)], "k string, x int, y double")
    out = os.path.join(scratch, "keyed")
    write_keyed_text(df, out, ["k"], ["x", "y"])
    assert read_lines(spark, out) == ["10\t3\t2.0", "a\t1\t1.5", "b\t2\t"]
    with pytest.raises(Exception):
        write_keyed_text(df, out, ["k"], ["x", "y"])
    write_keyed_text(df.limit(1), out, ["k"], ["x"], mode="overwrite")
    assert len(read_lines(spark, out)) == 1


def test_partitioned_layout_keeps_lines_unchanged(spark, scratch):
    lines = line_table(spark, PATENTS)
    out = os.path.join(scratch, "by_country")
    write_partitioned(P.partition_patents_by_country(lines), out, "country_code", "line")
    back = spark.read.text(out)
    assert sorted(r.value for r in back.collect()) == sorted(PATENTS[1:])
    codes = {r.value: r.country_code for r in back.collect()}
    assert codes[PATENTS[3]] is None and codes[PATENTS[1]] == "US"


def test_clustered_layout_one_file_per_code_in_order(spark, scratch):
    lines = line_table(spark, PATENTS)
    out = os.path.join(scratch, "clustered")
    write_clustered(P.cluster_patents_by_country(lines), out, "country_code", ["seq"], "line")
    us = os.path.join(out, "country_code=US")
    files = [f for f in os.listdir(us) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(us, files[0])) as fh:
        assert fh.read().splitlines() == [PATENTS[1], PATENTS[4]]


def test_column_groups_from_one_scan(spark, scratch):
    lines = line_table(spark, PATENTS)
    out = os.path.join(scratch, "split")
    write_column_groups(P.split_patent_columns(lines), out, P.PATENT_COLUMN_GROUPS)
    assert sorted(read_lines(spark, os.path.join(out, "output=chrono"))) == ["1,1990,5", "2,1990,5", "3,1991,6", "4,1991,6"]
    assert sorted(read_lines(spark, os.path.join(out, "output=geo"))) == ["1,US,TX", "2,JP,", "3,,", "4,US,NY"]


def _land(spark, df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark):
    persons = line_table(spark, ["a,f,Ms.,A,B,s,c,TX,1,US"])
    jobs = line_table(spark, ["a,x,y,z,w"])
    enriched = E.enrich_employment(persons, jobs)
    enriched.collect()
    assert "BroadcastHashJoin" in plan_text(enriched)  # chosen on the measured size
    assert "SortMergeJoin" in plan_text(E.merge_employee_records(persons, jobs))
    lines = line_table(spark, PATENTS)
    assert "Exchange" not in plan_text(P.partition_patents_by_country(lines))
    for df in (S.shape_duration_stats(lines), P.average_claims_by_country(lines)):
        text = plan_text(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_job_outputs_and_command_line(spark, scratch):
    from quarry.__main__ import main
    from quarry.plans import outputs
    from helpers import data_dir

    d = data_dir("sf0.001")
    out = os.path.join(scratch, "shape_stats")
    outputs.save_shape_duration_stats(spark, d, out, quarantine=True)
    rejected = spark.read.parquet(outputs.quarantine_path(out))
    assert rejected.count() == S.rejected_sighting_lines(spark.read.parquet(f"{d}/sighting_reports.parquet")).count()
    lines = read_lines(spark, out)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and all(len(line.split("\t")) == 6 for line in lines)
    with pytest.raises(Exception):
        outputs.save_shape_duration_stats(spark, d, out)
    totals = outputs.save_state_name_duration_stats(spark, d, os.path.join(scratch, "names"))
    assert totals == S.sighting_validation_counts(spark.read.parquet(f"{d}/sighting_reports.parquet")).first().asDict()
    snaps = os.path.join(scratch, "snapshots")
    outputs.save_graph_bfs_snapshots(spark, d, snaps)
    assert any(name.startswith("round=") for name in os.listdir(snaps))
    assert main(["--list"]) == 0


def test_text_lines_and_patent_csv_readers(spark, scratch):
    from quarry.sources.lines import read_text_lines
    from quarry.sources.patents import read_patent_csv

    path = os.path.join(scratch, "apat.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(PATENTS) + "\n")
    lines = read_text_lines(spark, path)
    got = [r.line for r in lines.orderBy("line_id").collect()]
    assert got == PATENTS
    assert rows_of(P.partition_patents_by_country(lines), "country_code", "line") == rows_of(
        P.partition_patents_by_country(line_table(spark, PATENTS)), "country_code", "line")
    typed = {r.patent: r for r in read_patent_csv(spark, path).collect()}
    assert typed[1].country == "US" and typed[1].claims == 3 and typed[3].country is None


def test_quarantine_holds_no_line_that_the_job_counts(spark, scratch):
    from quarry.__main__ import main
    from quarry.plans import outputs
    from helpers import data_dir

    out = os.path.join(scratch, "regions")
    outputs.save_state_duration_stats(spark, data_dir("sf0.01"), out, quarantine=True)
    reasons = {r["field_count"] for r in spark.read.parquet(outputs.quarantine_path(out)).select("field_count").distinct().collect()}
    assert reasons and max(reasons) < 6
    with pytest.raises(SystemExit):
        main(["invert_citations", data_dir("sf0.001"), os.path.join(scratch, "x"), "--quarantine"])


def test_keyed_table_upserts_are_idempotent_and_order_free(spark, scratch):
    from quarry.sinks.tables import read_keyed_table, upsert_keyed

    schema = "guid string, line_id bigint, city string"
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], schema)
    second = spark.createDataFrame([("a", 5, "z"), ("b", 0, "old"), ("c", 3, "w")], schema)
    path = os.path.join(scratch, "people")
    upsert_keyed(first, path, ["guid"], "line_id")
    upsert_keyed(second, path, ["guid"], "line_id")
    once = rows_of(read_keyed_table(spark, path, first.schema))
    upsert_keyed(second, path, ["guid"], "line_id")
    assert rows_of(read_keyed_table(spark, path, first.schema)) == once == [("a", 5, "z"), ("b", 2, "y"), ("c", 3, "w")]
    other = os.path.join(scratch, "people2")
    upsert_keyed(second, other, ["guid"], "line_id")
    upsert_keyed(first, other, ["guid"], "line_id")
    assert rows_of(read_keyed_table(spark, other, first.schema)) == once


def test_latest_records_upsert_twice_changes_nothing(spark, scratch):
    from helpers import data_dir
    from quarry.plans import outputs
    from quarry.sinks.tables import read_keyed_table

    d = data_dir("sf0.001")
    out = os.path.join(scratch, "current_people")
    outputs.save_latest_person_records(spark, d, out)
    outputs.save_latest_person_records(spark, d, out)
    expected = E.latest_person_records(spark.read.parquet(f"{d}/person_info.parquet"))
    assert rows_of(read_keyed_table(spark, out, expected.schema)) == rows_of(expected)


def test_command_line_runs_a_job_with_quarantine(spark, scratch):
    from helpers import data_dir
    from quarry.__main__ import main
    from quarry.plans.outputs import quarantine_path

    out = os.path.join(scratch, "cli_stats")
    assert main(["shape_duration_stats", data_dir("sf0.001"), out, "--quarantine"]) == 0
    assert len(read_lines(spark, out)) == S.shape_duration_stats(spark.read.parquet(f"{data_dir('sf0.001')}/sighting_reports.parquet")).count()
    assert os.path.isdir(quarantine_path(out))
    assert main(["shape_duration_stats", data_dir("sf0.001"), out, "--overwrite"]) == 0
