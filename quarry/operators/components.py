"""Strongly connected components of a directed graph of any size.

Three steps repeat until no edge is left:

1. Trim: a node without an edge in or without one out is a component of its own.
2. Shorten: a row of nodes with one edge in and one out each becomes a single
   edge. Its ends are found by doubling jumps, so a path or cycle of thousands
   of nodes takes a few jobs, not one for each node. Once the ends' components
   are known, the row belongs to them if both ends are in the same one.
3. Search: every node takes the colour of the strongest node that reaches it;
   the nodes of a colour that reach back to their colour's node are its
   component. The strongest node is the one with the most ways through it,
   which lies in the largest component if there is a dominant one.

Edges between colours and those of finished components go after each search.
Nothing but counts reaches the Spark driver. A search takes as many jobs as its
longest shortest path has edges; only rows with side ways all along make that long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.graph import breadth_first, materialize

SAMPLE = 8  # about one in so many nodes of a row is kept, so that every long cycle has an end
SHRINKS = 0.8  # a search starts when trimming and shortening leave more than this share of the edges


def _materialize_counting(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """The written table and the sum of ``condition`` over its rows, from the same job."""
    seen = Observation()
    written = materialize(df.observe(seen, F.coalesce(F.sum(condition.cast("bigint")), F.lit(0)).alias("n")))
    return written, seen.get["n"]


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges that can lie on a cycle as far as their two nodes show."""
    entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def _rows_of_nodes(edges: DataFrame, turn: int) -> DataFrame:
    """``id, before, after`` for nodes inside rows: the nodes at the two ends of the row each lies in."""
    entering = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_in"), F.min("src").alias("before"))
    leaving = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n_out"), F.min("dst").alias("after"))
    inside = entering.join(leaving, "id").where((F.col("n_in") == 1) & (F.col("n_out") == 1))
    inside = materialize(inside.where(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(SAMPLE)) != 0).select("id", "before", "after"))
    open_ends = None
    while True:
        # Each jump doubles the distance, so some ends close every time unless only cycles without an end are left.
        further_back = inside.select(F.col("id").alias("before"), F.col("before").alias("_before"))
        further_on = inside.select(F.col("id").alias("after"), F.col("after").alias("_after"))
        jumped = inside.select("id", "before", "after").join(further_back, "before", "left").join(further_on, "after", "left")
        n_open = F.col("_before").isNotNull().cast("int") + F.col("_after").isNotNull().cast("int")
        inside, n = _materialize_counting(jumped.select(
            "id", F.coalesce("_before", "before").alias("before"), F.coalesce("_after", "after").alias("after"), n_open.alias("n_open")
        ), F.col("n_open"))
        if n in (0, open_ends):
            return inside.where("n_open = 0").select("id", "before", "after")
        open_ends = n


def _shortened(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """The edges with every row of nodes replaced by one edge from its start to its end."""
    entries = edges.join(rows.select(F.col("id").alias("src")), "src", "left_anti")
    ends = rows.select(F.col("id").alias("dst"), "after")
    joined = entries.join(ends, "dst", "left").select("src", F.coalesce("after", "dst").alias("dst"))
    return joined.where(F.col("src") != F.col("dst")).distinct()


def _coloured(edges: DataFrame) -> DataFrame:
    """``id, colour``: the strongest node that reaches each node, itself included."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"))))
    ways = edges.select(ends.alias("end")).groupBy("end.id").agg((F.sum("end.out") * F.sum(1 - F.col("end.out"))).alias("ways"))
    now = materialize(ways.select("id", F.struct((-F.col("ways")).alias("weak"), "id").alias("colour"), F.lit(True).alias("fresh")))
    changed = 1
    while changed:
        offers = now.where("fresh").select(F.col("id").alias("src"), "colour").join(edges, "src").groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
        stronger = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        now, changed = _materialize_counting(now.join(offers, "id", "left").select(
            "id", F.when(stronger, F.col("offer")).otherwise(F.col("colour")).alias("colour"), stronger.alias("fresh")
        ), F.col("fresh"))
    return now.select("id", F.col("colour.id").alias("colour"))


def _searched(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One component of each colour as ``id, component``, and the edges that may lie in others."""
    colours = _coloured(edges)
    both = edges.join(colours.select(F.col("id").alias("src"), F.col("colour").alias("_from")), "src")
    both = both.join(colours.select(F.col("id").alias("dst"), F.col("colour").alias("_to")), "dst")
    same = materialize(both.where(F.col("_from") == F.col("_to")).select("src", "dst"))
    seeds = colours.where(F.col("id") == F.col("colour")).select("id", F.lit(0).alias("distance"))
    reached, _ = breadth_first(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")), seeds)
    found = materialize(colours.join(reached.select("id"), "id", "left_semi").select("id", F.col("colour").alias("component")))
    rest = same.join(found.select(F.col("id").alias("src")), "src", "left_anti").join(found.select(F.col("id").alias("dst")), "dst", "left_anti")
    return found, rest.select("src", "dst")


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``id, component`` for the nodes of ``edges (src, dst)`` that lie on a cycle with another node.

    ``component`` is one of the component's nodes. Repeated edges and edges
    from a node to itself change nothing; all other nodes are components of
    their own and have no row.
    """
    one = F.lit(1)
    found = edges.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    shortened = []
    edges, n = _materialize_counting(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), one)
    while n:
        before = n
        edges, n = _materialize_counting(_trimmed(edges), one)
        if n:
            shortened.append(_rows_of_nodes(edges, len(shortened)))
            edges, n = _materialize_counting(_shortened(edges, shortened[-1]), one)
        if n > SHRINKS * before:
            part, rest = _searched(edges)
            found = found.unionByName(part)
            edges, n = _materialize_counting(rest, one)
    for rows in reversed(shortened):
        found = materialize(found)
        ends = [found.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")) for end in ("before", "after")]
        placed = rows.join(ends[0], "before", "left").join(ends[1], "after", "left")
        start, end = F.coalesce("_before", "before"), F.coalesce("_after", "after")
        inner = placed.where(start == end).select("id", start.alias("component"))
        # A cycle that hangs on one node makes a component with it.
        hung = placed.where((start == end) & F.col("_before").isNull()).select(F.col("before").alias("id"), F.col("before").alias("component")).distinct()
        found = found.unionByName(inner).unionByName(hung)
    sizes = found.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(found.join(sizes.select("component"), "component", "left_semi").select("id", "component"))


def component_table(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, component_size`` for every row of ``ids (id)``, each component named by its least id."""
    found = strongly_connected(edges)
    named = found.groupBy("component").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    placed = ids.join(found.join(named, "component").select("id", "least", "n"), "id", "left")
    return placed.select("id", F.coalesce("least", "id").alias("component"), F.coalesce("n", F.lit(1)).cast("bigint").alias("component_size"))
