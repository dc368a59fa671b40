"""Employee joins and graph search on small hand-built inputs (made up for the tests) and against reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_rows, line_table, rows_of
from quarry.operators import graph as OG
from quarry.plans import employees as E
from quarry.plans import employees_oracle as O
from quarry.plans import graph as G

# Invented people: a repeated guid whose later line lost its country, a padded
# guid on the employment side and keys found on one side only.
PERSONS = [
    "k1,female,Ms.,Ann,Ash,1 Elm St,Austin,TX,07301,United States",
    "k2,male,Mr.,Bo,Birch,2 Oak St,Reno,NV,89501,United States",
    "k2,male,Mr.,Bob,Birch,3 Oak St,Reno,NV,89501,",
    "k3,male,Dr.,Cy,Cedar,4 Fir St,Albany,NY,12207,United States",
]
JOBS = [
    "k1,baker,Acme,van,ann@example.com",
    "k2,clerk,Acme,bike,bob@example.com",
    " k2 ,pilot,Skyco,car,bob@example.org",
    "k4,smith,Forge,truck,di@example.com",
]


@pytest.fixture()
def persons(spark):
    return line_table(spark, PERSONS, "personal.csv")


@pytest.fixture()
def jobs(spark):
    return line_table(spark, JOBS, "employment.csv")


def test_enrich_keeps_every_employment_line(persons, jobs):
    got = rows_of(E.enrich_employment(persons, jobs), "guid", "given_name", "occupation", "country_full")
    assert got == [("k1", "Ann", "baker", "United States"), ("k2", "Bob", "clerk", ""), ("k2", "Bob", "pilot", "")]


def test_merge_keeps_one_row_per_key(persons, jobs):
    assert rows_of(E.merge_employee_records(persons, jobs), "guid", "given_name", "occupation") == [
        ("k1", "Ann", "baker"), ("k2", "Bob", "pilot")]
    with pytest.raises(ValueError, match="one side only"):
        E.merge_employee_records(persons, jobs, on_unmatched="error")


def test_join_counts_and_unmatched(persons, jobs):
    row = E.employee_join_counts(persons, jobs).first()
    assert (row.left_rows, row.right_rows, row.joined_rows) == (4, 4, 2)
    assert rows_of(E.unmatched_employee_keys(persons, jobs)) == [("k3", "personal", 1), ("k4", "employment", 1)]
    assert rows_of(E.duplicate_employee_keys(persons, jobs)) == [("k2", "employment", 2, 2), ("k2", "personal", 2, 2)]
    assert E.tagged_employee_union(persons, jobs).count() == row.left_rows + row.right_rows


def test_region_mismatches(spark, persons, jobs):
    regions = line_table(spark, ["TX\tTexas", "ny\tNew York"], "regions.tsv")
    assert rows_of(E.employee_region_mismatches(persons, jobs, regions)) == [("k2", "NV", 2, 2)]


def test_enrich_equals_merge_on_unique_keys(spark):
    persons = line_table(spark, ["a,f,Ms.,A,B,s,c,TX,1,US", "b,m,Mr.,C,D,s,c,NV,2,US"])
    jobs = line_table(spark, ["a,x,y,z,w", "b,x2,y2,z2,w2", "c,x3,y3,z3,w3"])
    assert rows_of(E.enrich_employment(persons, jobs)) == rows_of(E.merge_employee_records(persons, jobs))


def test_parse_keeps_trailing_empty_fields(spark):
    lines = line_table(spark, ["g1,f,,,,,,,,", "g2", " ,x", "g3,a,b\tc,d,e,f,g,h,i,j,extra"])
    rows = {r.guid: r for r in E.person_records(lines).collect()}
    assert set(rows) == {"g1", "g2", "g3"}
    assert rows["g1"].country_full == "" and rows["g2"].gender is None and rows["g3"].title == "b\tc"


# The 7-node example: node 1 starts, node 7 cannot be reached.
GRAPH = ["1\t2,3,4\t0\tC", "2\t1,4\t-1\tP", "3\t1,5,6\t-1\tP", "4\t1,2\t-1\tP", "5\t3,6\t-1\tP", "6\t3,5\t-1\tP", "7\t6\t-1\tP"]


def distances(df):
    return {r.id: (r.distance, r.state) for r in df.collect()}


def test_hop_distances_on_the_example(spark):
    got = distances(G.graph_hop_distances(line_table(spark, GRAPH)))
    assert got == {"1": (0, "D"), "2": (1, "D"), "3": (1, "D"), "4": (1, "D"), "5": (2, "D"), "6": (2, "D"), "7": (-1, "P")}


def test_snapshots_and_counts(spark):
    lines = line_table(spark, GRAPH)
    assert rows_of(G.reached_counts_by_round(lines)) == [(0, 4), (1, 6), (2, 6)]
    snaps = {(r.round, r.id): (r.distance, r.state) for r in G.graph_bfs_snapshots(lines).collect()}
    assert snaps[(0, "2")] == (1, "C") and snaps[(0, "5")] == (-1, "P") and snaps[(1, "5")] == (2, "C")
    assert snaps[(2, "6")] == (2, "D") and snaps[(2, "7")] == (-1, "P")


def test_one_step_equals_round_zero(spark):
    lines = line_table(spark, GRAPH)
    step = {r.id: (r.distance, r.state) for r in G.bfs_step(lines).collect()}
    snaps = {r.id: (r.distance, r.state) for r in G.graph_bfs_snapshots(lines).where("round = 0").collect()}
    assert step == snaps


@pytest.mark.parametrize("round_no", [0, 1, 2])
def test_resume_from_any_round(spark, round_no):
    lines = line_table(spark, GRAPH)
    saved = G.snapshot_with_neighbours(G.graph_bfs_snapshots(lines), lines, round_no)
    assert rows_of(G.resume_hop_distances(saved)) == rows_of(G.graph_hop_distances(lines))


def test_large_star_terminates(spark):
    leaves = [str(i) for i in range(2, 202)]
    lines = line_table(spark, ["1\t" + ",".join(leaves) + "\t0\tC"] + [f"{x}\t1" for x in leaves])
    got = distances(G.graph_hop_distances(lines))
    assert len(got) == 201 and all(d == (1, "D") for k, d in got.items() if k != "1")


def test_slices_of_large_nodes_change_nothing(spark, monkeypatch):
    nodes = {i: [(i * k + 1) % 90 for k in range(i % 30)] for i in range(90)} | {7: list(range(60, 130))}
    lines = line_table(spark, [f"{i}\t{','.join(map(str, listed))}" + "\t0\tC" * (i == 2) for i, listed in nodes.items()])
    whole = distances(G.graph_hop_distances(lines))
    monkeypatch.setattr(OG, "SLICE_EDGES", 6)
    assert distances(G.graph_hop_distances(lines)) == whole and max(d for d, _ in whole.values()) > 1


@pytest.mark.parametrize("narrow", [0, 1000])
def test_late_rounds_of_a_deep_search_open_few_folders(spark, monkeypatch, narrow):
    monkeypatch.setattr(OG, "NARROW", narrow)
    monkeypatch.setattr(OG, "FAN", 3)
    edges = spark.createDataFrame([(str(i), str(j)) for i in range(13) for j in (i + 1, i - 2, i)], "src string, dst string")
    reached, _ = OG.breadth_first(edges, spark.createDataFrame([("0", 4)], "id string, distance int"))
    expected = {str(i): (4 + i, i) for i in range(14)} | {"-2": (5, 1), "-1": (6, 2)}
    assert {r.id: (r.distance, r.hop_round) for r in reached.collect()} == expected
    assert len({os.path.dirname(f) for f in reached.inputFiles()}) <= 7


def test_first_rounds_alone_are_those_of_all_rounds(spark):
    lines = line_table(spark, GRAPH)
    assert rows_of(G.graph_bfs_snapshots(lines, up_to=1)) == rows_of(G.graph_bfs_snapshots(lines).where("round <= 1"))
    assert G.graph_bfs_snapshots(lines.where("line not like '%C'"), up_to=1).isEmpty()


def test_first_rounds_need_no_search_beyond_them(spark, monkeypatch):
    added = []
    monkeypatch.setattr(OG.SeenNodes, "add", lambda self, rows, add=OG.SeenNodes.add: added.append(1) or add(self, rows))
    path = line_table(spark, ["0\t1\t0\tC"] + [f"{i}\t{i + 1}" for i in range(1, 12)])
    states = {(r.round, r.id): r.state for r in G.graph_bfs_snapshots(path, up_to=1).collect()}
    assert len(added) == 4  # D rows, the start and two rounds
    assert len(states) == 2 * 12 and [states[1, str(i)] for i in range(4)] == ["D", "D", "C", "P"]


def test_missing_rows_and_odd_lines(spark):
    # 'a' lists 'b', which has no row; self-loops, repeats, blank entries and an id-only row change nothing.
    lines = line_table(spark, ["a\tb,,b,a\t0\tC", "c", "", "d\t\t\t"])
    got = {r.id: (list(r.neighbours), r.distance, r.state) for r in G.graph_hop_distances(lines).collect()}
    assert got == {"a": (["b", "b", "a"], 0, "D"), "b": ([], 1, "D"), "c": ([], -1, "P"), "d": ([], -1, "P")}
    assert rows_of(G.dangling_neighbours(lines)) == [("b", 1)]


def test_two_sources_and_none(spark):
    lines = line_table(spark, [g.replace("7\t6\t-1\tP", "7\t6\t0\tC") for g in GRAPH])
    assert distances(G.graph_hop_distances(lines))["6"] == (1, "D")
    none = line_table(spark, [g.replace("\t0\tC", "\t-1\tP") for g in GRAPH])
    assert set(distances(G.graph_hop_distances(none)).values()) == {(-1, "P")}
    assert G.graph_bfs_snapshots(none).count() == 0


def test_rounds_count_edges_whatever_the_start_distance(spark):
    lines = line_table(spark, ["a\tb\t3\tC", "b\tc", "c", "d\t\t9\tD"])
    snaps = {(r.round, r.id): (r.distance, r.state) for r in G.graph_bfs_snapshots(lines).collect()}
    assert {k: v for k, v in snaps.items() if k[1] != "d"} == {
        (0, "a"): (3, "D"), (0, "b"): (4, "C"), (0, "c"): (-1, "P"),
        (1, "a"): (3, "D"), (1, "b"): (4, "D"), (1, "c"): (5, "C"),
        (2, "a"): (3, "D"), (2, "b"): (4, "D"), (2, "c"): (5, "D"),
    }
    assert {v for k, v in snaps.items() if k[1] == "d"} == {(9, "D")}
    assert rows_of(G.reached_counts_by_round(lines)) == [(0, 3), (1, 4), (2, 4)]


def test_early_stop_leaves_frontier_open(spark):
    nodes = G.current_nodes(line_table(spark, GRAPH))
    stopped = OG.hop_distances(nodes, max_rounds=1)
    partial = distances(stopped)
    assert partial["5"] == (-1, "P") and partial["2"] == (1, "C")
    assert distances(OG.hop_distances(stopped)) == distances(OG.hop_distances(nodes))


EMPLOYEE_CASES = ["person_records", "employment_records", "latest_person_records", "latest_employment_records",
                  "enrich_employment", "merge_employee_records", "employee_join_counts", "tagged_employee_union",
                  "unmatched_employee_keys", "duplicate_employee_keys", "employee_counts_by_region_name",
                  "employee_region_mismatches"]
GRAPH_CASES = ["graph_nodes", "graph_edges", "bfs_step", "graph_hop_distances", "graph_bfs_snapshots",
               "reached_counts_by_round", "hop_distance_histogram", "dangling_neighbours"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EMPLOYEE_CASES + GRAPH_CASES)
def test_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    mod = E if name in EMPLOYEE_CASES else G
    got = getattr(mod, f"{name}_job")(spark, d).collect()
    assert_same_rows(got, duckdb_rows(getattr(O, name.upper() + "_SQL"), d), name)


def test_edges_explode_back_to_lists(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/adjacency_lists.parquet")
    edges = G.graph_edges(lines).groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = G.graph_nodes(lines).select("line_id", F.size("neighbours").alias("n")).where("n > 0")
    assert rows_of(edges) == rows_of(sizes)
