"""Citation pairs ``CITING,CITED`` read as key and value.

Each line is split at its first comma only: the citing text is before it and
the cited text is everything after it, further commas included. A line with
no comma cites ``''``. Nothing is trimmed. Header lines are dropped by their
exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ascii_bigint, java_trim, split_first

CITATION_HEADER = '"CITING","CITED"'


def citation_pairs(lines: DataFrame) -> DataFrame:
    """``line_id, citing, cited`` text pairs, one per non-header line."""
    citing, cited = split_first(F.col("line"), ",")
    return lines.where(F.col("line") != CITATION_HEADER).select("line_id", citing.alias("citing"), cited.alias("cited"))


def numeric_citations(lines: DataFrame, need: tuple[str, ...] = ("citing", "cited")) -> DataFrame:
    """Pairs whose needed ends, trimmed, are ASCII-digit 64-bit integers, as numbers."""
    pairs = citation_pairs(lines)
    cols = {"citing": ascii_bigint(java_trim(F.col("citing"))), "cited": ascii_bigint(java_trim(F.col("cited")))}
    out = pairs.select("line_id", *[cols[c].alias(c) for c in need])
    for c in need:
        out = out.where(F.col(c).isNotNull())
    return out
