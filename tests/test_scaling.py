"""Hot keys, many files, broken-off writes: what small, tidy inputs don't show. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, line_table, rows_of
from quarry.__main__ import main
from quarry.operators import aggregates
from quarry.operators import graph as OG
from quarry.operators.aggregates import sorted_joined_list, sorted_joined_parts
from quarry.operators.joins import enrich_many_to_one
from quarry.plans import graph as G
from quarry.plans import patents as P
from quarry.session import checkpoint_root
from quarry.sinks.tables import read_keyed_table, upsert_keyed
from quarry.sources.lines import read_text_lines
from quarry.sources.patents import PATENT_HEADER


def test_search_spreads_a_hot_node_and_removes_its_edge_copy(spark, monkeypatch):
    edges = spark.range(1, 200_001).select(F.lit("hub").alias("src"), F.col("id").cast("string").alias("dst"))
    seeds = spark.createDataFrame([("hub", 0)], "id string, distance int")
    files = []

    def remove(session, path):
        files.extend(session.read.parquet(path).groupBy(F.col("_metadata.file_name")).count().collect())
        removed(session, path)

    removed = OG.remove_own_folder
    monkeypatch.setattr(OG, "remove_own_folder", remove)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    reached, _ = OG.breadth_first(edges, seeds)
    assert rows_of(reached.groupBy("distance").count()) == [(0, 1), (1, 200_000)]
    assert len(files) > 1 and max(f["count"] for f in files) < 200_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    left = [d for d in os.listdir(checkpoint_root(spark).removeprefix("file:")) if d.startswith("search-")]
    assert all(not os.path.exists(os.path.join(checkpoint_root(spark).removeprefix("file:"), d, "edges")) for d in left)


def test_enrichment_splits_a_hot_key(spark):
    large = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    small = spark.range(60_000).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    low = {"adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k",
           "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    kept = {k: spark.conf.get(f"spark.sql.{k}") for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(f"spark.sql.{k}", v)
        joined = enrich_many_to_one(large.repartition(8), small, "k", "id")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in kept.items():
            spark.conf.set(f"spark.sql.{k}", v)


def test_parts_joined_in_order_are_the_list(spark):
    pairs = [("hot", str(i % 700)) for i in range(3000)] + [("hot", "same")] * 25 + [("one", ""), ("", "é"), ("ten", "x")] + [("ten", "y")] * 9
    df = spark.createDataFrame(pairs, "k string, v string")
    parts = sorted_joined_parts(df, "k", "v", 10).collect()
    whole = {r.k: r["values"] for r in sorted_joined_list(df, "k", "v").collect()}
    for key, values in whole.items():
        mine = sorted((r for r in parts if r.k == key), key=lambda r: r.part)
        assert [r.part for r in mine] == list(range(1, len(mine) + 1))
        assert ",".join(r["values"] for r in mine) == values
        assert all(r.value_count == 10 for r in mine[:-1]) and 0 < mine[-1].value_count <= 10


def test_lists_of_a_single_part_are_shuffled_once(spark):
    df = spark.createDataFrame([(str(i % 30), str(i)) for i in range(300)], "k string, v string")
    parts = sorted_joined_parts(df, "k", "v", 10)
    assert parts.count() == 30
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


@pytest.mark.parametrize("few", [0, 100])
def test_parts_leave_out_nulls_and_keep_repeats(spark, monkeypatch, few):
    monkeypatch.setattr(aggregates, "FEW_KEYS", few)
    pairs = [("a", "2"), ("a", None), ("a", "10"), ("a", "2"), (None, "1"), ("b", None), ("", "")] + [(None, "1")] * 9 + [("c", x) for x in "edcba" * 2]
    parts = sorted_joined_parts(spark.createDataFrame(pairs, "k string, v string"), "k", "v", 4)
    assert sorted(map(tuple, parts.collect())) == [
        ("", 1, "", 1), ("a", 1, "10,2,2", 3), ("c", 1, "a,a,b,b", 4), ("c", 2, "c,c,d,d", 4), ("c", 3, "e,e", 2)
    ]


def test_clustered_positions_do_not_depend_on_the_block_size(spark):
    lines = line_table(spark, [PATENT_HEADER] + [f'{i},1990,5,,"{"JP" if i % 5 == 0 else "US"}","",,,3' for i in range(200)])
    whole = P.cluster_patents_by_country(lines)
    assert rows_of(P.cluster_patents_by_country(lines, block_bytes=100)) == rows_of(whole)
    assert [r.seq for r in whole.where("country_code = 'US'").orderBy("line_id").collect()] == list(range(1, 161))


def test_text_files_keep_order_offsets_and_every_line_end(spark, scratch):
    texts = {"b.txt": b"new\n" * 3000, "a.txt": b"old\r\n\r\nx\ry\r\r\nlast", "c.txt": b"", "d.txt": "\té \n".encode()}
    for name, data in texts.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    expected = []
    for name in sorted(texts):
        at = 0
        for piece in texts[name].splitlines(keepends=True):
            expected.append((name, at, piece.rstrip(b"\r\n").decode()))
            at += len(piece)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_text_lines(spark, scratch).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.file, r.byte_offset, r.line) for r in got] == expected
    assert len({r.line_id for r in got}) == len(got)


def test_commands_run_on_raw_text_and_resume_a_saved_round(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/adjacency_lists.parquet")
    folder, rounds, resumed = (os.path.join(scratch, p) for p in ("data", "rounds", "resumed"))
    os.makedirs(folder)
    with open(os.path.join(folder, "adjacency_lists.txt"), "w") as fh:
        fh.writelines(r.line + "\n" for r in lines.orderBy("line_id").collect())
    assert main(["graph_bfs_snapshots", folder, rounds]) == 0
    assert main(["resume_hop_distances", os.path.join(rounds, "round=1"), resumed]) == 0
    expected = G.graph_hop_distances(lines).select("id", F.array_join("neighbours", ","), F.col("distance").cast("string"), "state")
    assert sorted(r.value for r in spark.read.text(resumed).collect()) == sorted("\t".join(r) for r in expected.collect())


def test_keyed_table_survives_empty_and_broken_off_writes(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "guid string, line_id long, name string")
    upsert_keyed(rows.limit(0), path, ["guid"], "line_id")
    upsert_keyed(rows, path, ["guid"], "line_id")
    rows.limit(1).write.parquet(os.path.join(path, "version=3"))
    os.remove(os.path.join(path, "version=3", "_SUCCESS"))
    assert rows_of(read_keyed_table(spark, path, rows.schema)) == rows_of(rows)
    upsert_keyed(rows.withColumn("line_id", F.col("line_id") + 1), path, ["guid"], "line_id")
    assert rows_of(read_keyed_table(spark, path, rows.schema)) == [("a", 2, "x"), ("b", 3, "y")]
