"""Folders on whatever storage their path names, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _opened(spark, path)
    return fs.exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` (none if it doesn't exist)."""
    fs, place = _opened(spark, path)
    if not fs.exists(place):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(place) if entry.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, place = _opened(spark, path)
    fs.delete(place, True)


def finished_folders(spark: SparkSession, path: str, name: str) -> tuple[list[int], int]:
    """The numbers of the folders ``<path>/<name>=<n>`` whose writes ended, rising, and the next free number."""
    found = [folder.removeprefix(f"{name}=") for folder in subfolders(spark, path) if folder.startswith(f"{name}=")]
    numbers = sorted(int(n) for n in found if n.isdigit())
    return [n for n in numbers if exists(spark, f"{path}/{name}={n}/_SUCCESS")], max(numbers, default=0) + 1
