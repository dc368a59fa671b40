"""Patent and citation jobs on small hand-built files (made up for the tests) and against reference SQL."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_rows, line_table, rows_of
from quarry.plans import citation_network as N
from quarry.plans import citations as C
from quarry.plans import patents as P
from quarry.plans import patents_oracle as O
from quarry.sources.patents import PATENT_HEADER, patent_fields

# Invented patent lines: a country without claims (BE), an empty country, a
# claims-less US line and a country code that equals the header's first letters.
PATENTS = [
    PATENT_HEADER,
    '101,1963,1096,,"BE","",,1,,,,,,,,,,,,,,,',
    '102,1976,5849,1974,"US","TX",10,2,4,,,,,,,,,,,,,,',
    '103,1976,5849,1974,"US","NY",11,2,7,,,,,,,,,,,,,,',
    '104,1977,6213,1975,"US","TX",,1,,,,,,,,,,,,,,,',
    '105,1977,6213,1975,"JP","",12,3,10,,,,,,,,,,,,,,',
    '106,1977,6213,1976,"CO","",,1,0,,,,,,,,,,,,,,',
    '107,1977,6213,1976,"","",,1,3,,,,,,,,,,,,,,',
]
CITATIONS = ['"CITING","CITED"', "9,500", "10,500", "9,500", "10,600", "11,700,x", "12"]


@pytest.fixture()
def patents(spark):
    return line_table(spark, PATENTS, "apat.csv")


@pytest.fixture()
def citations(spark):
    return line_table(spark, CITATIONS, "cite.txt")


def test_average_claims(patents):
    got = {r.country: r.mean_claims for r in P.average_claims_by_country(patents).collect()}
    assert got == {"US": 5.5, "JP": 10.0, "CO": 0.0, None: 3.0}


def test_claims_stats(patents):
    row = {r.country: r for r in P.claims_stats_by_country(patents).collect()}["US"]
    assert (row.min_claims, row.max_claims, row.total_claims, row.line_count) == (4, 7, 11, 2)


def test_typed_records_drop_the_header_and_keep_quoted_commas(spark):
    lines = line_table(spark, [PATENT_HEADER, '5,1990,100,,"US","A,B",7,1,3' + "," * 14, "x,1990"])
    rows = P.patent_records_typed(lines).orderBy("line_id").collect()
    assert len(rows) == 2
    assert (rows[0].patent, rows[0].country, rows[0].postate, rows[0].claims) == (5, "US", "A,B", 3)
    assert rows[1].patent is None and rows[1].gyear == 1990 and rows[1].claims is None
    rejected = rows_of(P.rejected_patent_lines(lines), "line_id", "field_count", "reason")
    assert rejected == [(2, 2, "field_count")]


def test_partition_and_cluster_codes(patents):
    part = {r.line_id: r.country_code for r in P.partition_patents_by_country(patents).collect()}
    assert part == {1: "BE", 2: "US", 3: "US", 4: "US", 5: "JP", 6: "CO", 7: None}
    seq = {r.line_id: (r.country_code, r.seq) for r in P.cluster_patents_by_country(patents).collect()}
    assert [seq[i] for i in (2, 3, 4)] == [("US", 1), ("US", 2), ("US", 3)]


def test_cluster_sequence_spans_files(spark):
    a = line_table(spark, ['1,1,1,,"US",""', '2,1,1,,"US",""'], "a.csv")
    b = line_table(spark, ['3,1,1,,"US",""'], "b.csv").withColumn("line_id", F.col("line_id") + 10)
    seq = {r.line_id: r.seq for r in P.cluster_patents_by_country(b.unionByName(a)).collect()}
    assert seq == {0: 1, 1: 2, 10: 3}


def test_conflicting_records(spark):
    lines = line_table(spark, ['7,1,1,,"US"', '7,1,1,,"US"', '7,1,1,,"JP"', '8,1,1,,"US"', '9,1', '9,1'])
    assert rows_of(P.conflicting_patent_records(lines)) == [(7, 3, 2, 2), (9, 2, 1, 5)]


def test_split_columns(patents):
    row = {r.patent: r for r in P.split_patent_columns(patents).collect()}[102]
    assert (row.gyear, row.gdate, row.country, row.postate) == (1976, 5849, "US", "TX")


def test_invert_citations(citations):
    got = dict(rows_of(C.invert_citations(citations)))
    assert got == {"500": "10,9,9", "600": "10", "700,x": "11", "": "12"}


def test_inversion_round_trip(citations):
    inverted = C.invert_citations(citations)
    restored = inverted.select(F.explode(F.split("citing_list", ",")).alias("citing"), "cited")
    assert rows_of(restored, "citing", "cited") == rows_of(C.citation_pairs(citations), "citing", "cited")


def test_counts_and_top(citations):
    assert dict(rows_of(C.cited_patent_counts(citations))) == {"500": 3, "600": 1, "700,x": 1, "": 1}
    top = rows_of(C.top_cited_patents(citations, k=2))
    assert top == [("", 1, 2), ("500", 3, 1), ("600", 1, 2), ("700,x", 1, 2)]


def test_citation_reach(spark):
    # Edges run from cited to citing: 1 <- 2 <- 3, a cycle back to 1, and a self-citation.
    lines = line_table(spark, ["2,1", "3,2", "1,3", "4,1", "4,1", "5,5", " 6 ,1"])
    assert rows_of(C.citation_hop_distances(lines)) == [(1, 0), (2, 1), (3, 2), (4, 1), (6, 1)]


def test_flows_and_reconciliation(spark):
    patents = line_table(spark, ['1,1,1,,"US",,,,,,,,2', '2,1,1,,"JP",,,,,,,,', '2,1,1,,"DE",,,,,,,,1'])
    citations = line_table(spark, ["1,2", "1,2", "1,99", "2,1"], "c.txt")
    assert rows_of(C.citation_country_flows(citations, patents)) == [("DE", "US", 1), ("US", "DE", 2)]
    assert rows_of(C.citation_year_flows(citations, patents)) == [(1, 1, 3)]
    assert rows_of(C.unmatched_citations(citations, patents)) == [(99, 1)]
    assert rows_of(C.citations_made_vs_recorded(citations, patents)) == [(1, 2, 3, 1), (2, 1, 1, 0)]


ORACLE_CASES = {
    P: ["patent_records_typed", "rejected_patent_lines", "average_claims_by_country", "average_claims_by_country_year",
        "claims_stats_by_country", "patent_counts_by_country", "conflicting_patent_records",
        "partition_patents_by_country", "cluster_patents_by_country", "split_patent_columns"],
    C: ["citation_pairs", "invert_citations", "citation_lists_in_parts", "cited_patent_counts", "citing_patent_counts", "top_cited_patents",
        "citation_country_flows", "citation_year_flows", "unmatched_citations", "citation_hop_distances", "citations_made_vs_recorded"],
    N: ["related_patents", "patent_disruption_scores", "patent_citation_indicators"],
}
CASES = [(mod, name) for mod, names in ORACLE_CASES.items() for name in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, folder, mod, name):
    d = data_dir(folder)
    got = getattr(mod, f"{name}_job")(spark, d).collect()
    assert_same_rows(got, duckdb_rows(getattr(O, name.upper() + "_SQL"), d), name)


def test_approximations_within_bounds(spark):
    d = data_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/patent_records.parquet")
    fields = patent_fields(lines, ["country", "assignee", "claims"])
    exact = {r[0]: r[1] for r in fields.where("assignee is not null").groupBy("country").agg(F.countDistinct("assignee")).collect()}
    for r in P.approx_distinct_assignees_by_country(lines).collect():
        assert abs(r.approx_assignees - exact[r.country]) <= 0.05 * exact[r.country]
    values = {}
    for r in fields.where("claims is not null").select("country", "claims").collect():
        values.setdefault(r.country, []).append(r.claims)
    for r in P.approx_claims_percentiles_by_country(lines).collect():
        vals = sorted(values[r.country])
        n = len(vals)
        assert r.line_count == n
        for q, got in ((0.5, r.p50_claims), (0.9, r.p90_claims)):
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
