"""Patent descriptions: CSV with a header line and quoted strings.

A line is tokenised as CSV (a quoted comma stays in its field, quotes are
removed). Header lines, which open every file, are recognised by their exact
text wherever they occur. Values that are empty, missing or do not parse as
their type are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.csv import csv_field_count, csv_raw_fields, csv_unquote
from quarry.functions.text import blank_to_null

# Field names of the patent description file, in file order.
PATENT_FIELD_NAMES = [
    "PATENT", "GYEAR", "GDATE", "APPYEAR", "COUNTRY", "POSTATE", "ASSIGNEE", "ASSCODE",
    "CLAIMS", "NCLASS", "CAT", "SUBCAT", "CMADE", "CRECEIVE", "RATIOCIT", "GENERAL",
    "ORIGINAL", "FWDAPLAG", "BCKGTLAG", "SELFCTUB", "SELFCTLB", "SECDUPBD", "SECDLWBD",
]

PATENT_HEADER = ",".join(f'"{name}"' for name in PATENT_FIELD_NAMES)

_BIGINT = {"PATENT", "ASSIGNEE"}
_STRING = {"COUNTRY", "POSTATE"}
_DOUBLE = set(PATENT_FIELD_NAMES[14:])


def _spark_type(name: str):
    if name in _BIGINT:
        return LongType()
    if name in _STRING:
        return StringType()
    if name in _DOUBLE:
        return DoubleType()
    return IntegerType()


PATENT_SCHEMA = StructType([StructField(n.lower(), _spark_type(n)) for n in PATENT_FIELD_NAMES])

PATENT_FIELD_COUNT = len(PATENT_FIELD_NAMES)


def without_header(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != PATENT_HEADER)


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``_csv``, the line's CSV fields, unquoted.

    Every field is unquoted once, in one pass over the array, however many
    of them a job then reads.
    """
    return without_header(lines).withColumn("_csv", F.transform(csv_raw_fields(F.col("line")), csv_unquote))


def typed_field(name: str):
    """A patent field by name, unquoted and cast to its type (null when unparsable)."""
    idx = PATENT_FIELD_NAMES.index(name.upper())
    value = F.get(F.col("_csv"), idx)
    dtype = _spark_type(name.upper())
    if isinstance(dtype, StringType):
        return blank_to_null(value).alias(name.lower())
    return value.try_cast(dtype).alias(name.lower())


def patent_fields(lines: DataFrame, names: list[str], keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Header-free patent lines with just the named fields, typed."""
    df = with_raw_fields(lines)
    return df.select(*keep, *[typed_field(n) for n in names])


def patent_records_typed(lines: DataFrame) -> DataFrame:
    """Every data line as 23 typed columns, with its ``line_id``."""
    return patent_fields(lines, [n.lower() for n in PATENT_FIELD_NAMES])


def with_field_count(lines: DataFrame) -> DataFrame:
    return with_raw_fields(lines).withColumn("field_count", csv_field_count(F.col("_csv")))


def read_patent_csv(spark: SparkSession, path: str) -> DataFrame:
    """Patent CSV files read directly with the fixed 23-column schema and their header."""
    return spark.read.schema(PATENT_SCHEMA).option("header", True).option("escape", '"').option("mode", "PERMISSIVE").csv(path)
