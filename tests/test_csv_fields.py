"""Comma-separated fields of unusual length and content; all values are made up."""

from pyspark.sql import functions as F

from quarry.functions.csv import csv_field, csv_raw_fields
from quarry.sinks.text import write_column_groups


def test_long_quoted_field_and_unclosed_quote(spark):
    long = "x," * 100_000
    rows = spark.createDataFrame([(f'1,"{long}",2',), ('1,"open,2',)], "line string")
    fields = rows.select(csv_raw_fields(F.col("line")).alias("f"))
    found = fields.select(csv_field(F.col("f"), 1).alias("b"), csv_field(F.col("f"), 2).alias("c")).collect()
    assert [tuple(r) for r in found] == [(long, "2"), ('"open', "2")]


def test_separator_inside_a_written_value_is_quoted(spark, scratch):
    rows = spark.createDataFrame([("7", "O,W", 'a"b')], "a string, b string, c string")
    write_column_groups(rows, f"{scratch}/out", {"geo": ["a", "b", "c"]})
    assert [r["value"] for r in spark.read.text(f"{scratch}/out/output=geo").collect()] == ['7,"O,W","a""b"']
