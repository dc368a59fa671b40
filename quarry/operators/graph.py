"""Breadth-first search over a directed graph held as adjacency rows.

Node tables have the columns ``id, neighbours, distance, state``; state
``C`` marks the frontier, ``D`` a finished node and ``P`` a pending one.

``hop_distances`` expands only the frontier each round. Neighbour lists are
written once, bucketed on their node, in the session's checkpoint folder. Most
rounds of a deep search find few nodes: those are sent to the lists, which stay
in memory as far as they fit, so that such a round is two short jobs without a
shuffle of the graph. Rounds that find very many are joined to the lists bucket
by bucket. A node with very many edges has them in as many lists as they fill.
Seen nodes are merged into ever larger files, so a late round opens no more of
them than an early one. The plan does not grow from round to round, and a lost
executor costs at most the current round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.aggregates import latest_per_key
from quarry.session import checkpoint_root
from quarry.sources.adjacency import DONE, FRONTIER, PENDING, UNREACHED
from quarry.sources.folders import remove_own_folder

SLICE_EDGES = 50_000  # edges of one node that a task expands
NARROW = 200_000  # nodes that are sent to all tasks rather than shuffled
FAN = 16  # folders of seen nodes that are merged into one


def _no_ids():
    return F.array().cast("array<string>")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the session's checkpoint folder and return a plan that reads it.

    One job computes and writes the rows; every later use reads the written
    copy instead of recomputing the plan (which may hold a shuffle), and the
    lineage ends at the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def current_nodes(parsed: DataFrame) -> DataFrame:
    """One row per non-empty id: the row with the greatest ``line_id``."""
    rows = parsed.where(F.col("id") != "").select("line_id", "id", "neighbours", "distance", "state")
    return latest_per_key(rows, ["id"], "line_id").drop("line_id")


def bfs_step(nodes: DataFrame) -> DataFrame:
    """One expansion round.

    Every ``C`` node becomes ``D`` with its distance. Every id listed by a
    ``C`` node that is ``P``, or has no row, becomes ``C`` at the greatest
    listing distance + 1 (all listing nodes share one distance when the
    starts do). ``D`` nodes and other ``P`` nodes are unchanged.
    """
    frontier = nodes.where(F.col("state") == FRONTIER)
    reached = (
        frontier.select(F.explode("neighbours").alias("id"), (F.col("distance") + 1).alias("_d"))
        .groupBy("id")
        .agg(F.max("_d").alias("_d"))
    )
    joined = nodes.join(reached, "id", "full_outer")
    opens = F.col("_d").isNotNull() & (F.col("state").isNull() | (F.col("state") == PENDING))
    return joined.select(
        "id",
        F.coalesce(F.col("neighbours"), _no_ids()).alias("neighbours"),
        F.when(F.col("state") == FRONTIER, F.col("distance")).when(opens, F.col("_d")).otherwise(F.col("distance")).alias("distance"),
        F.when(F.col("state") == FRONTIER, F.lit(DONE)).when(opens, F.lit(FRONTIER)).otherwise(F.col("state")).alias("state"),
    )


def node_edges(nodes: DataFrame) -> DataFrame:
    """``src, dst`` for every listed neighbour of a node table, self-loops left out."""
    return nodes.select(F.col("id").alias("src"), F.explode("neighbours").alias("dst")).where(F.col("src") != F.col("dst"))


def search_levels(nodes: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Search a node table: ``C`` rows are the frontier, ``D`` rows are finished and not expanded."""
    seeds = nodes.where(F.col("state") == FRONTIER).select("id", "distance")
    frozen = nodes.where(F.col("state") == DONE).select("id", "distance")
    return breadth_first(node_edges(nodes), seeds, frozen, max_rounds)


def write_counting(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a new folder, in files that several tasks can share; the written rows and their number."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.option("maxRecordsPerFile", 100_000).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["n"]


class SeenNodes:
    """The nodes a search has met, in folders that are merged ``FAN`` at a time.

    However many rounds there are, few folders are read, and each row is
    rewritten only as often as the logarithm of the rounds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.tiers: list[list[tuple[str, int]]] = [[]]  # of each tier: folders and their rows
        self.folders = 0

    def read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def new_folder(self) -> str:
        self.folders += 1
        return f"{self.path}/{self.folders}"

    def merge(self) -> None:
        for i, tier in enumerate(self.tiers):
            if len(tier) < FAN:
                break
            if i + 1 == len(self.tiers):
                self.tiers.append([])
            merged, n = self.new_folder(), sum(rows for _, rows in tier)
            self.read(*[folder for folder, _ in tier]).coalesce(1 + n // 1_000_000).write.parquet(merged)
            self.tiers[i + 1].append((merged, n))
            self.tiers[i] = []
            for folder, _ in tier:
                remove_own_folder(self.spark, folder)

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Write new rows; returns them and their number. Rows returned before may be merged away."""
        folder = self.new_folder()
        written, n = write_counting(rows, folder)
        self.merge()
        self.tiers[0].append((folder, n))
        return written, n

    def rows(self) -> DataFrame:
        return self.read(*[folder for tier in self.tiers for folder, _ in tier])


def breadth_first(edges: DataFrame, seeds: DataFrame, frozen: DataFrame | None = None,
                  max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Level-synchronous search over ``edges (src, dst)`` from ``seeds (id, distance)``.

    Returns ``(reached, open_frontier)``. ``reached`` holds ``id, distance,
    hop_round`` for the seeds and ``frozen`` ids (round 0) and for every id
    found in expansion ``k`` (round k), at the greatest listing distance + 1.
    ``frozen`` ids count as visited but are never expanded. ``open_frontier``
    is empty unless ``max_rounds`` stopped the search; then it holds the ids
    still to expand. Repeated edges and cycles change nothing.

    The lists have as many buckets as the session has shuffle partitions
    (``spark.sql.shuffle.partitions``). A node with over ``SLICE_EDGES`` edges
    has a list for each slice of them. The copies of the edges are removed when the search ends.
    """
    spark = edges.sparkSession
    run = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"search_edges_{uuid.uuid4().hex[:12]}"

    edges = edges.select("src", "dst")
    edges.write.parquet(f"{run}/listed")
    edges = spark.read.schema(edges.schema).parquet(f"{run}/listed")
    large = materialize(edges.groupBy("src").agg(F.ceil(F.count("*") / SLICE_EDGES).cast("int").alias("slices")).where("slices > 1"))
    any_large = not large.isEmpty()

    def with_slices(df: DataFrame) -> DataFrame:
        if not any_large:
            return df.withColumn("slices", F.lit(1))
        return df.join(large, "src", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))

    start = seeds.select("id", "distance", F.lit(0).alias("level"))
    seen = SeenNodes(spark, f"{run}/seen", start.schema)
    lists = None
    try:
        sliced = with_slices(edges).select("src", F.pmod(F.xxhash64("dst"), "slices").cast("int").alias("slice"), "dst")
        grouped = sliced.repartition(partitions, "src", "slice").groupBy("src", "slice").agg(F.collect_set("dst").alias("dsts"))
        grouped.write.format("parquet").bucketBy(partitions, "src", "slice").sortBy("src", "slice").option("path", f"{run}/edges").saveAsTable(table)
        lists = spark.read.schema(grouped.schema).parquet(f"{run}/edges").select("src", "dsts").persist()
        if frozen is not None:
            seen.add(frozen.select("id", "distance", F.lit(-1).alias("level")))
        last, n = seen.add(start)
        step = 0
        while n and (max_rounds is None or step < max_rounds):
            frontier = last.select(F.col("id").alias("src"), "distance")
            if n <= NARROW:
                expanded = lists.join(F.broadcast(frontier), "src")
            else:
                slices = with_slices(frontier).select("src", "distance", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
                expanded = slices.join(spark.table(table), ["src", "slice"])
            listed = expanded.select(F.explode("dsts").alias("id"), (F.col("distance") + 1).alias("distance"))
            candidates = f"{run}/candidates-{step}"
            found, n = write_counting(listed.groupBy("id").agg(F.max("distance").alias("distance")), candidates)
            known = seen.rows().select("id")
            if n <= NARROW:
                known = known.join(F.broadcast(found.select("id")), "id", "left_semi")
            step += 1
            last, n = seen.add(found.join(known.hint("merge"), "id", "left_anti").withColumn("level", F.lit(step)))
            remove_own_folder(spark, candidates)
    finally:
        if lists is not None:
            lists.unpersist()
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        remove_own_folder(spark, f"{run}/edges")
        remove_own_folder(spark, f"{run}/listed")
    reached = seen.rows().select("id", "distance", F.greatest(F.col("level"), F.lit(0)).alias("hop_round"))
    return reached, last.select("id")


def hop_distances(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Distance of every node from the start (``C``) nodes, repeating rounds until none reaches a new node.

    Each id with a row, and each id reached without one, gives a row:
    neighbours as listed (empty without a row), the distance (-1 when
    unreachable) and state ``D`` when reached, else ``P``. ``D`` rows keep
    their distance and are not expanded. If ``max_rounds`` ends the search
    early, the unexpanded frontier keeps state ``C`` so the result can be
    resumed.
    """
    nodes = materialize(nodes)
    reached, open_frontier = search_levels(nodes, max_rounds)
    flagged = reached.join(open_frontier.select("id", F.lit(True).alias("_open")), "id", "left")
    joined = nodes.join(flagged.select("id", F.col("distance").alias("_d"), "_open"), "id", "full_outer")
    return joined.select(
        "id",
        F.coalesce(F.col("neighbours"), _no_ids()).alias("neighbours"),
        F.coalesce(F.col("_d"), F.lit(UNREACHED)).alias("distance"),
        F.when(F.col("_open"), F.lit(FRONTIER)).when(F.col("_d").isNotNull(), F.lit(DONE)).otherwise(F.lit(PENDING)).alias("state"),
    )


def _search_view(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, in_distance, in_state, d, h, searched`` for every id of the search, finished unless ``max_rounds`` ends it.

    ``d`` is the search distance and ``h`` the number of edges from a start (null
    when unreachable); they differ if the starts' distance isn't 0. ``searched``
    is true for ids the search started from or reached (input ``D`` rows are kept
    as they are but are not part of the search).
    """
    nodes = materialize(nodes)
    reached, _ = search_levels(nodes, max_rounds)
    inputs = nodes.select("id", F.col("distance").alias("in_distance"), F.col("state").alias("in_state"))
    found = reached.select("id", F.col("distance").alias("d"), F.col("hop_round").alias("h"))
    return inputs.join(found, "id", "full_outer").withColumn(
        "searched", F.col("d").isNotNull() & (F.coalesce(F.col("in_state"), F.lit(PENDING)) != DONE)
    )


def bfs_snapshots(nodes: DataFrame, up_to: int | None = None) -> DataFrame:
    """The node table after every round ``r = 0 .. R`` (R = most edges from a start), or after those up to ``up_to``.

    Round ``r`` is the table after ``r + 1`` expansion steps: ids up to ``r``
    edges away are ``D``, those ``r + 1`` away are ``C``, both with their search
    distance; other rows keep their input distance and state; input ``D`` rows stay ``D``.
    It is derived from one search rather than by re-running it per round. The first
    rounds alone need no search beyond them.
    """
    view = _search_view(nodes, None if up_to is None else up_to + 1)
    last = view.where("searched").agg(F.max("h")).scalar()
    first_round = F.when(F.col("in_state").isNull(), F.greatest(F.col("h") - 1, F.lit(0))).otherwise(F.lit(0))
    rounds = F.sequence(first_round, last)
    if up_to is not None:
        rounds = F.slice(rounds, F.lit(1), F.greatest(F.lit(up_to + 1) - first_round, F.lit(0)))
    rows = view.where(F.col("in_state").isNotNull() | F.col("searched")).withColumn("round", F.explode(rounds))
    r = F.col("round")
    searched_by = F.col("searched") & (F.col("h") <= r + 1)
    return rows.select(
        r.cast("int").alias("round"),
        "id",
        F.when(searched_by, F.col("d")).otherwise(F.col("in_distance")).alias("distance"),
        F.when(F.col("in_state") == DONE, F.lit(DONE))
        .when(F.col("searched") & (F.col("h") <= r), F.lit(DONE))
        .when(F.col("searched") & (F.col("h") == r + 1), F.lit(FRONTIER))
        .otherwise(F.col("in_state"))
        .alias("state"),
    )


def reached_counts(nodes: DataFrame) -> DataFrame:
    """Per round of ``bfs_snapshots``, the number of ids whose state is not ``P``.

    Each id is counted from the first round in which it leaves ``P``, and the
    counts are accumulated over the rounds, so no snapshot is materialised.
    """
    view = _search_view(nodes)
    last = view.where("searched").agg(F.max("h")).scalar()
    first = (
        F.when(F.col("searched"), F.greatest(F.col("h") - 1, F.lit(0)))
        .when(F.coalesce(F.col("in_state"), F.lit(PENDING)) != PENDING, F.lit(0))
    )
    per_round = view.select(first.alias("round")).where(F.col("round").isNotNull()).groupBy("round").count()
    # One row per round (R + 1 rows, independent of the data size), so the
    # running total below is a single small window.
    rounds = nodes.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), last)).alias("round"))
    running = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rounds.join(per_round, "round", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)))
    return totals.select(
        F.col("round").cast("int").alias("round"), F.sum("count").over(running).cast("bigint").alias("reached")
    )
