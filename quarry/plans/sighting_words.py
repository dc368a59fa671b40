"""What witnesses write beside the fields: words that set one shape's descriptions apart.

The job takes ``(spark, data_dir)`` and reads the table ``sighting_reports``
stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.sightings import valid_shapes
from quarry.sources.lines import read_table


def shape_characteristic_words(reports: DataFrame, k: int = 20) -> DataFrame:
    """``shape, rank, word, shape_lines, all_lines, score``: the ``k`` words that tell most about each shape.

    A word counts once a description. It is characteristic if it stands more often
    with the shape than by chance; the score is the log-likelihood ratio of
    both being independent. Equal scores rank by word.
    """
    shapes = valid_shapes(reports)
    totals = shapes.groupBy("shape").agg(F.count("*").alias("of_shape"))
    n_lines = F.lit(totals.agg(F.coalesce(F.sum("of_shape"), F.lit(0))).first()[0])
    runs = F.regexp_extract_all("description", F.lit(r"\p{L}+"), F.lit(0))
    words = shapes.select("shape", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
    counts = words.groupBy("shape", "word").agg(F.count("*").alias("shape_lines"))
    everywhere = F.sum("shape_lines").over(Window.partitionBy("word"))  # one row a shape
    table = counts.withColumn("all_lines", everywhere).join(totals, "shape").where(F.col("shape_lines") * n_lines > F.col("of_shape") * F.col("all_lines"))
    score = F.lit(0.0)
    for with_shape in (True, False):
        for with_word in (True, False):
            row = F.col("of_shape") if with_shape else n_lines - F.col("of_shape")
            column = F.col("all_lines") if with_word else n_lines - F.col("all_lines")
            beside = F.col("shape_lines") if with_word else F.col("of_shape") - F.col("shape_lines")
            seen = beside if with_shape else column - beside
            score += F.when(seen > 0, 2 * seen * F.ln(seen * n_lines.cast("double") / (row.cast("double") * column))).otherwise(0.0)
    best = Window.partitionBy("shape").orderBy(F.desc("score"), "word")
    ranked = table.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("shape", "rank", "word", "shape_lines", "all_lines", "score")


def shape_characteristic_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_characteristic_words(read_table(spark, data_dir, "sighting_reports"))
