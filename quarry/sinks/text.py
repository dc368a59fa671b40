"""Text sinks: keyed lines, value-routed folders, one file per key, column groups.

Every sink takes ``mode``: ``"errorifexists"`` (the default) refuses to
touch an existing output folder and ``"overwrite"`` replaces it. Null values
are written as empty text so that columns never shift.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("errorifexists", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def _text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def keyed_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str], value_sep: str = "\t") -> DataFrame:
    """One ``value`` text column: the keys, a TAB, then the values joined by ``value_sep``."""
    key_text = F.concat_ws("\t", *[_text(k) for k in keys])
    value_text = F.concat_ws(value_sep, *[_text(v) for v in values])
    return df.select(F.concat_ws("\t", key_text, value_text).alias("value"), *[F.col(k) for k in keys])


def write_keyed_text(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str] | None = None,
                     value_sep: str = "\t", mode: str = "errorifexists", sort: bool = True) -> None:
    """Write ``key TAB values`` lines, sorted by the key as text when ``sort`` is set.

    Sorting is a range-partitioned global sort, so the parts read in order;
    it is meant for summary outputs whose row count is the number of keys.
    """
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    out = keyed_lines(df, keys, values, value_sep)
    if sort:
        out = out.orderBy(*[F.col(k).cast("string").asc_nulls_first() for k in keys])
    out.select("value").write.mode(_check_mode(mode)).text(path)


def write_partitioned(df: DataFrame, path: str, by: str, value: str = "line", mode: str = "errorifexists",
                      fmt: str = "text") -> None:
    """Route each row to a folder ``by=<value>`` with no shuffle.

    With ``fmt="text"`` only ``value`` is written, unchanged; other formats
    keep every column. Null keys go to Spark's default partition folder.
    """
    out = df.select(value, by) if fmt == "text" else df
    out.write.mode(_check_mode(mode)).partitionBy(by).format(fmt).save(path)


def write_clustered(df: DataFrame, path: str, by: str, order_by: Sequence[str], value: str = "line",
                    mode: str = "errorifexists", fmt: str = "text") -> None:
    """One file per key folder, rows in ``order_by`` order inside it.

    All rows of a key meet in one task, so the write of the largest key is as
    slow as that key is big; prefer ``write_partitioned`` when one file per
    key is not required.
    """
    ordered = df.repartition(by).sortWithinPartitions(by, *order_by)
    out = ordered.select(value, by) if fmt == "text" else ordered.drop(*[c for c in order_by if c not in (value, by)])
    out.write.mode(_check_mode(mode)).partitionBy(by).format(fmt).save(path)


def write_column_groups(df: DataFrame, path: str, groups: Mapping[str, Sequence[str]], sep: str = ",",
                        mode: str = "errorifexists") -> None:
    """Write several projections of one input in a single pass, one folder per group.

    Each input row is expanded into one text line per group (``output=<name>``
    folders), so the input is scanned once and nothing has to be cached. A value
    that holds the separator or a quote is quoted, its quotes doubled.
    """

    def field(column: str) -> Column:
        value = _text(column)
        special = value.contains(sep) | value.contains('"')
        return F.when(special, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)

    variants = [
        F.struct(F.lit(name).alias("output"), F.concat_ws(sep, *map(field, cols)).alias("value"))
        for name, cols in groups.items()
    ]
    expanded = df.select(F.explode(F.array(*variants)).alias("_v")).select("_v.value", "_v.output")
    expanded.write.mode(_check_mode(mode)).partitionBy("output").text(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rejected lines with their reasons as parquet, one folder per reason, for inspection and replay."""
    rejected.write.mode(_check_mode(mode)).partitionBy("reason").parquet(path)
