"""Keyed tables kept current by upserts.

A keyed table is a folder of versions, ``<path>/version=<n>``, each holding
one row per key. An upsert reads the latest finished version, keeps for every
key the row with the greatest ordering value among the stored and the incoming
rows, and writes the result as the next version; the stored version is never
overwritten while it is read. A version whose write was broken off is passed
over. Applying the same rows again yields the same table, and applying rows in
any batches, in any order, yields the table that one upsert of all of them
would. Old versions stay until the table's owner deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.operators.aggregates import latest_per_key
from quarry.sources.folders import exists, subfolders


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = [name.removeprefix("version=") for name in subfolders(spark, path) if name.startswith("version=")]
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def read_keyed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest finished version of a keyed table (empty when there is none)."""
    for version in _versions(spark, path):
        if exists(spark, f"{_version_path(path, version)}/_SUCCESS"):
            return spark.read.schema(schema).parquet(_version_path(path, version))
    return spark.createDataFrame([], schema)


def upsert_keyed(df: DataFrame, path: str, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge ``df`` into the keyed table at ``path``; return the new current table.

    For each key the row with the greatest ``order_by`` wins, whether stored
    or incoming. The merge is one aggregation on the key over the stored and
    incoming rows.
    """
    spark = df.sparkSession
    rows = read_keyed_table(spark, path, df.schema).unionByName(df)
    target = _version_path(path, max(_versions(spark, path), default=0) + 1)
    latest_per_key(rows, list(keys), order_by).select(*df.columns).write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
