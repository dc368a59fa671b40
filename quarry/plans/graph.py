"""Graph jobs over adjacency rows: parsing, one BFS round, hop distances and their history.

For a repeated id the row with the greatest ``line_id`` counts. The search
runs until a round reaches no new node, however many rounds that takes,
cutting lineage in the session's checkpoint folder every round (see
``quarry.operators.graph``).

Functions named ``*_job`` take ``(spark, data_dir)`` and read the table
``adjacency_lists`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.components import component_table
from quarry.sources import adjacency as A
from quarry.sources.lines import read_table


def graph_nodes(lines: DataFrame) -> DataFrame:
    """Every adjacency line parsed into ``line_id, id, neighbours, distance, state``."""
    return A.graph_nodes(lines)


def graph_edges(lines: DataFrame) -> DataFrame:
    """One ``line_id, src, dst`` edge per listed neighbour of every line."""
    return A.graph_edges(A.graph_nodes(lines))


def current_nodes(lines: DataFrame) -> DataFrame:
    """One node row per id: its latest line."""
    return G.current_nodes(A.graph_nodes(lines))


def bfs_step(lines: DataFrame) -> DataFrame:
    """The node table after one expansion round."""
    return G.bfs_step(current_nodes(lines))


def graph_hop_distances(lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Hop distance of every node from the start nodes (-1 when unreachable)."""
    return G.hop_distances(current_nodes(lines), max_rounds)


def resume_hop_distances(snapshot: DataFrame) -> DataFrame:
    """Continue the search from a saved node table (any round's snapshot with its neighbours).

    ``C`` rows are the frontier to expand and ``D`` rows are finished, so the
    search picks up where the saved round stopped and reaches the same result
    as an uninterrupted run.
    """
    return G.hop_distances(snapshot.select("id", "neighbours", "distance", "state"))


def snapshot_with_neighbours(snapshots: DataFrame, lines: DataFrame, round_no: int) -> DataFrame:
    """One round of ``graph_bfs_snapshots`` as a resumable node table (neighbours added back)."""
    nodes = current_nodes(lines).select("id", "neighbours")
    table = snapshots.where(F.col("round") == round_no).drop("round")
    return table.join(nodes, "id", "left").select(
        "id", F.coalesce(F.col("neighbours"), F.array().cast("array<string>")).alias("neighbours"), "distance", "state"
    )


def graph_bfs_snapshots(lines: DataFrame, up_to: int | None = None) -> DataFrame:
    """``round, id, distance, state``: the node table after every round, or after those up to ``up_to``."""
    return G.bfs_snapshots(current_nodes(lines), up_to)


def reached_counts_by_round(lines: DataFrame) -> DataFrame:
    """Number of ids not in state ``P`` after every round."""
    return G.reached_counts(current_nodes(lines))


def hop_distance_histogram(lines: DataFrame) -> DataFrame:
    """Number of result ids at each hop distance, -1 (unreachable) included."""
    return graph_hop_distances(lines).groupBy("distance").agg(F.count(F.lit(1)).alias("node_count"))


def dangling_neighbours(lines: DataFrame) -> DataFrame:
    """Listed neighbour ids that have no row of their own, with the number of rows listing them."""
    nodes = A.graph_nodes(lines)
    listed = nodes.select("line_id", F.explode(F.array_distinct("neighbours")).alias("id"))
    counts = listed.groupBy("id").agg(F.count(F.lit(1)).alias("referencing_rows"))
    return counts.join(nodes.select("id"), "id", "left_anti")


def strongly_connected_components(lines: DataFrame) -> DataFrame:
    """Groups of nodes that can all reach one another: ``id, component, component_size`` for every node.

    Listed neighbours without a row of their own are nodes too. A component is
    named by its least id, as text. A search can pass from one component to
    another but never back.
    """
    nodes = G.materialize(current_nodes(lines).select("id", "neighbours"))
    ids = nodes.select("id").unionByName(nodes.select(F.explode("neighbours").alias("id"))).distinct()
    return component_table(ids, G.node_edges(nodes))


# --- (spark, data_dir) jobs -------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjacency_lists")


def graph_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_nodes(_lines(spark, data_dir))


def graph_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_edges(_lines(spark, data_dir))


def bfs_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bfs_step(_lines(spark, data_dir))


def graph_hop_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_hop_distances(_lines(spark, data_dir))


def graph_bfs_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_bfs_snapshots(_lines(spark, data_dir))


def reached_counts_by_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reached_counts_by_round(_lines(spark, data_dir))


def hop_distance_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hop_distance_histogram(_lines(spark, data_dir))


def dangling_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_neighbours(_lines(spark, data_dir))


def strongly_connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strongly_connected_components(_lines(spark, data_dir))
