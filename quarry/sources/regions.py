"""Region lookup: ``code TAB name`` lines, the last line for a code current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import java_trim, split_first
from quarry.operators.aggregates import latest_per_key


def region_lookup(lines: DataFrame) -> DataFrame:
    """One ``region_code, region_name, line_id`` row per upper-cased code.

    Only lines holding a TAB count. The code is the first field trimmed and
    upper-cased, so ``' qz'`` and ``'QZ'`` are one code; the name is the second
    field trimmed, inner spaces and case kept. For a repeated code the line
    with the greatest ``line_id`` wins.
    """
    code, rest = split_first(F.col("line"), "\t")
    name = F.substring_index(rest, "\t", 1)
    entries = lines.where(F.col("line").contains("\t")).select(
        "line_id",
        F.upper(java_trim(code)).alias("region_code"),
        java_trim(name).alias("region_name"),
    )
    return latest_per_key(entries, ["region_code"], "line_id").select("region_code", "region_name", "line_id")
