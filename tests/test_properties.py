"""Properties that hold whatever the data: partitioning independence, layout equivalence, search fixpoint."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from quarry.operators import graph as OG
from quarry.plans import citations as C
from quarry.plans import employees as E
from quarry.plans import graph as G
from quarry.plans import patents as P
from quarry.plans import sightings as S
from quarry.sources.employees import EMPLOYMENT_FIELDS, PERSON_FIELDS


def table(spark, name):
    return spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")


@pytest.mark.parametrize("job,tables", [
    (S.shape_duration_stats, ["sighting_reports"]),
    (S.state_name_duration_stats, ["sighting_reports", "region_names"]),
    (P.cluster_patents_by_country, ["patent_records"]),
    (C.invert_citations, ["patent_citations"]),
    (E.merge_employee_records, ["person_info", "employment_info"]),
])
def test_results_do_not_depend_on_partitioning(spark, job, tables):
    inputs = [table(spark, t) for t in tables]
    one = job(*[df.coalesce(1) for df in inputs])
    many = job(*[df.repartition(7) for df in inputs])
    assert rows_of(one) == rows_of(many)


def test_valid_plus_rejected_is_everything(spark):
    reports = table(spark, "sighting_reports")
    assert S.sighting_fields(reports).count() + S.rejected_sighting_lines(reports).count() == reports.count()


def test_partitioned_and_clustered_layouts_hold_the_same_rows(spark):
    lines = table(spark, "patent_records")
    part = P.partition_patents_by_country(lines).select("line_id", "country_code", "line")
    clustered = P.cluster_patents_by_country(lines).select("line_id", "country_code", "line")
    assert rows_of(part) == rows_of(clustered)
    seqs = P.cluster_patents_by_country(lines).groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("m"))
    assert seqs.where("n <> m").count() == 0


def test_enrich_equals_merge_when_keys_are_unique(spark):
    persons = E.latest_person_records(table(spark, "person_info")).select(
        "line_id", F.concat_ws(",", "guid", *[F.coalesce(c, F.lit("")) for c in PERSON_FIELDS]).alias("line"))
    jobs = E.latest_employment_records(table(spark, "employment_info")).select(
        "line_id", F.concat_ws(",", "guid", *[F.coalesce(c, F.lit("")) for c in EMPLOYMENT_FIELDS]).alias("line"))
    assert rows_of(E.enrich_employment(persons, jobs)) == rows_of(E.merge_employee_records(persons, jobs))


def test_search_equals_repeated_single_steps(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/adjacency_lists.parquet")
    nodes = G.current_nodes(lines)
    current = nodes
    for _ in range(50):
        nxt = OG.materialize(OG.bfs_step(current))
        if nxt.where("state = 'C'").count() == 0:
            current = nxt
            break
        current = nxt
    stepped = current.select("id", F.when(F.col("state") == "D", F.col("distance")).otherwise(F.lit(-1)).alias("distance"))
    searched = G.graph_hop_distances(lines).select("id", "distance")
    assert rows_of(stepped) == rows_of(searched)
