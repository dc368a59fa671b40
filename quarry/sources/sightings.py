"""Sighting reports: TAB-separated, six fields, no header and no quoting.

Fields: sighted_at, reported_at, location, shape, duration, description.
Field counting follows Java's ``split``: trailing empty parts do not count,
so a report with an empty description has five fields and a full report
with a stray final TAB still has six.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.regions import region_code
from quarry.functions.text import TAB, java_field_count, java_split, java_trim, part, split_keep
from quarry.functions.durations import duration_seconds

SIGHTING_FIELDS = ["sighted_at", "reported_at", "location", "shape", "duration", "description"]
SIGHTING_FIELD_COUNT = len(SIGHTING_FIELDS)

# The six fields of a report, all text: dates are kept as written.
SIGHTING_SCHEMA = StructType([StructField(name, StringType()) for name in SIGHTING_FIELDS])


def field_count(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return java_field_count(line, TAB)


def with_fields(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    """Add the six named fields (as written, or Java-trimmed)."""
    parts = java_split(F.col("line"), TAB)
    df = lines.withColumn("_parts", parts)
    cols = []
    for i, name in enumerate(SIGHTING_FIELDS):
        value = part(F.col("_parts"), i)
        cols.append((java_trim(value) if trimmed else value).alias(name))
    return df.select("*", *cols).drop("_parts")


def sighting_fields(lines: DataFrame) -> DataFrame:
    """Valid lines (exactly six fields) split into their six text fields, untrimmed."""
    valid = lines.where(field_count() == SIGHTING_FIELD_COUNT)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SIGHTING_SCHEMA.fields]
    return with_fields(valid).select("line_id", *typed)


def lenient_fields(lines: DataFrame) -> DataFrame:
    """Shape and duration by plain TAB split with empty parts kept, for the lenient rules.

    Lines blank after trimming whitespace, and lines with fewer than five
    parts, are skipped.
    """
    parts = split_keep(F.col("line"), TAB)
    return (
        lines.where(F.length(F.btrim(F.col("line"))) > 0)
        .withColumn("_parts", parts)
        .where(F.size("_parts") >= 5)
        .select("*", part(F.col("_parts"), 3).alias("shape"), part(F.col("_parts"), 4).alias("duration"))
        .drop("_parts")
    )


def with_seconds(df: DataFrame, text_col: str = "duration", rule: str = "strict") -> DataFrame:
    """Add ``seconds``; rows whose duration cannot be read are dropped."""
    return df.withColumn("seconds", duration_seconds(F.col(text_col), rule)).where(F.col("seconds").isNotNull())


def with_region_code(df: DataFrame, location_col: str = "location", upper: bool = False) -> DataFrame:
    """Add ``region_code`` from the location; rows without one are dropped."""
    code = region_code(F.col(location_col))
    return df.withColumn("region_code", F.upper(code) if upper else code).where(F.col("region_code").isNotNull())
