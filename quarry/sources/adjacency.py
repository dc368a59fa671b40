"""Adjacency rows of a directed graph: ``id TAB neighbours TAB distance TAB state``.

Rows are ragged. The neighbour list is comma-separated with empty entries
removed; a missing, empty or unparsable distance is -1 and a missing or
empty state is ``P`` (pending). ``C`` marks the search frontier and ``D`` a
finished node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import TAB, part, split_keep

UNREACHED = -1
PENDING, FRONTIER, DONE = "P", "C", "D"


def graph_nodes(lines: DataFrame) -> DataFrame:
    """``line_id, id, neighbours, distance, state`` for every adjacency line."""
    parts = split_keep(F.col("line"), TAB)
    listed = part(F.col("_parts"), 1)
    neighbours = F.when(
        listed.isNull(), F.array().cast("array<string>")
    ).otherwise(F.array_remove(F.split(listed, ",", -1), ""))
    distance = F.coalesce(part(F.col("_parts"), 2).try_cast("int"), F.lit(UNREACHED))
    state = F.coalesce(F.nullif(part(F.col("_parts"), 3), F.lit("")), F.lit(PENDING))
    return (
        lines.withColumn("_parts", parts)
        .select(
            "line_id",
            part(F.col("_parts"), 0).alias("id"),
            neighbours.alias("neighbours"),
            distance.alias("distance"),
            state.alias("state"),
        )
    )


def graph_edges(nodes: DataFrame) -> DataFrame:
    """One directed ``src -> dst`` edge per listed neighbour, repeats and self-loops kept."""
    return nodes.select("line_id", F.col("id").alias("src"), F.explode("neighbours").alias("dst"))
