"""Shared test helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

LINE_TABLES = [
    "sighting_reports", "region_names", "patent_records", "patent_citations",
    "person_info", "employment_info", "adjacency_lists",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str, tables=LINE_TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    got = normalise(tuple(r) for r in spark_rows)
    want = normalise(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def line_table(spark, lines, file: str = "input.txt", received_at=None):
    """A line table built from text lines, in order, as the jobs receive them."""
    rows, offset = [], 0
    for i, text in enumerate(lines):
        row = (i, file, offset, text)
        if received_at is not None:
            row = row + (received_at,)
        rows.append(row)
        offset += len(text.encode("utf-8")) + 1
    schema = "line_id bigint, file string, byte_offset bigint, line string"
    if received_at is not None:
        schema += ", received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def rows_of(df, *cols):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))
