"""Line tables: raw text lines with their position in the input.

Every input of the jobs is a table of raw lines with the layout
``line_id BIGINT, file STRING, byte_offset BIGINT, line STRING`` (sighting
reports add ``received_at TIMESTAMP``). Input order is ``(file, byte_offset)``
and ``line_id`` follows it within a file, so "the latest line" always means
the greatest ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.sources.folders import exists

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file", StringType()),
        StructField("byte_offset", LongType()),
        StructField("line", StringType()),
    ]
)

REPORT_LINES_SCHEMA = StructType(LINES_SCHEMA.fields + [StructField("received_at", TimestampNTZType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet`` or, if that isn't there, as raw text in ``<data_dir>/<name>.txt``.

    Either may be one file or a folder of files.
    """
    path = table_path(data_dir, name)
    text = f"{data_dir.rstrip('/')}/{name}.txt"
    return read_text_lines(spark, text) if not exists(spark, path) and exists(spark, text) else spark.read.parquet(path)


def read_lines_table(spark: SparkSession, path: str, schema: StructType = LINES_SCHEMA) -> DataFrame:
    """A line table stored as parquet, read with its fixed schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a line table; lines end at LF, CR or CRLF.

    ``file`` is a file's name and ``byte_offset`` the number of bytes before the
    line. ``line_id`` counts lines by file name, then position, so "the last
    line of a key" doesn't depend on which file Spark reads first. Lines are
    placed within the piece of a file that one task reads; only one row per
    piece is summed up over all files.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_row"), "value",
    )
    split = F.split(F.regexp_replace("value", "\r\\z", ""), "\r", -1)
    lines = raw.select("file", "_path", "_piece", "_row", F.octet_length("value").alias("_all"), split.alias("_lines")).select(
        "*", F.posexplode("_lines").alias("_nth", "line")
    )
    is_last = F.col("_nth") == F.size("_lines") - 1
    # What a text between two LFs has beyond its lines and the CRs between them is the CR of a CRLF.
    crs = F.col("_all") - F.octet_length(F.array_join("_lines", "\r"))
    lines = lines.withColumn("_width", F.octet_length("line") + 1 + F.when(is_last, crs).otherwise(0)).drop("_lines", "_all")
    piece = ["file", "_path", "_piece"]
    sizes = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"), F.sum("_width").alias("_bytes"))
    before = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file", "_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*piece, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
                          F.coalesce(F.sum("_bytes").over(in_file), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*piece).orderBy("_row", "_nth")
    offset = F.coalesce(F.sum("_width").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.withColumns({"_at": F.row_number().over(inside), "_offset": offset}).join(starts, piece)
    return placed.select((F.col("_first") + F.col("_at")).alias("line_id"), "file", (F.col("_start") + F.col("_offset")).alias("byte_offset"), "line")
