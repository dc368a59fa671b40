"""Citation jobs: inverted lists, counts, top-k, country and year flows, and citation reach.

One cited patent can be the target of about a tenth of all lines. Every job
therefore folds repeated keys with a partial aggregate before shuffling and
joins the hot side with adaptive skew-join splitting enabled, never by
gathering one patent's citations into a single task except where the
output row itself is that list.

Functions named ``*_job`` take ``(spark, data_dir)`` and read the tables
``patent_citations`` and ``patent_records`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_by, sorted_joined_list, sorted_joined_parts
from quarry.operators.graph import breadth_first
from quarry.plans.patents import patent_attributes, patent_countries
from quarry.sources import citations as C
from quarry.sources import patents as PT
from quarry.sources.lines import read_table


def citation_pairs(lines: DataFrame) -> DataFrame:
    """``line_id, citing, cited`` text pairs, header lines dropped."""
    return C.citation_pairs(lines)


def invert_citations(lines: DataFrame) -> DataFrame:
    """Per cited text, every citing text (repeats kept) sorted by code point and comma-joined."""
    return sorted_joined_list(C.citation_pairs(lines), "cited", "citing", ",", "citing_list")


def citation_lists_in_parts(lines: DataFrame) -> DataFrame:
    """The lists of ``invert_citations`` in numbered parts of 1000 citing texts, however often a patent is cited."""
    return sorted_joined_parts(C.citation_pairs(lines), "cited", "citing", 1000, ",", "citing_list", "citing_count")


def cited_patent_counts(lines: DataFrame) -> DataFrame:
    """Citation lines per cited text."""
    return count_by(C.citation_pairs(lines), ["cited"], "citation_count")


def citing_patent_counts(lines: DataFrame) -> DataFrame:
    """Citation lines per citing text."""
    return count_by(C.citation_pairs(lines), ["citing"], "citation_count")


def top_cited_patents(lines: DataFrame, k: int = 100) -> DataFrame:
    """Cited texts whose rank (1 + number of texts cited strictly more often) is at most ``k``.

    Ranks are computed over distinct count values, not texts: only the k
    largest count values can have a rank of at most k, so a distributed top-k
    picks them, a window over those (at most k) rows turns the number of texts
    per value into ranks, and the result is broadcast back onto the counts.
    Ties never put an unbounded set of texts into one task.
    """
    counts = cited_patent_counts(lines)
    per_value = counts.groupBy("citation_count").agg(F.count(F.lit(1)).alias("_texts"))
    top_values = per_value.orderBy(F.desc("citation_count")).limit(k)
    above = Window.orderBy(F.desc("citation_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        "citation_count", (F.coalesce(F.sum("_texts").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return counts.join(F.broadcast(ranked), "citation_count").select("cited", "citation_count", "rank")


def _patent_numbers(patent_lines: DataFrame) -> DataFrame:
    return PT.patent_fields(patent_lines, ["patent"], keep=()).where(F.col("patent").isNotNull())


def _flows(citation_lines: DataFrame, patent_lines: DataFrame, attribute: str, name: str) -> DataFrame:
    """Citation lines per (citing ``attribute``, cited ``attribute``), both ends resolved to a patent line.

    Repeated pairs are folded first. The citing end is resolved and folded to
    (cited, citing value) before the cited end is: a patent that very many cite
    then has one row per citing value, so no key of either join is hot.
    """
    pairs = C.numeric_citations(citation_lines).groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("n"))
    values = patent_attributes(patent_lines, [attribute]).select("patent", attribute)
    citing, cited = f"citing_{name}", f"cited_{name}"
    citing_side = pairs.join(values.select(F.col("patent").alias("citing"), F.col(attribute).alias(citing)), "citing")
    folded = citing_side.groupBy("cited", citing).agg(F.sum("n").alias("n"))
    both = folded.join(values.select(F.col("patent").alias("cited"), F.col(attribute).alias(cited)), "cited")
    return both.groupBy(citing, cited).agg(F.sum("n").cast("bigint").alias("citation_count"))


def citation_country_flows(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Citations per (citing country, cited country), both ends resolved to their latest patent line."""
    return _flows(citation_lines, patent_lines, "country", "country")


def citation_year_flows(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Citations per (citing grant year, cited grant year): how far back patents cite.

    Same rules as ``citation_country_flows``, with the grant year (GYEAR, null
    when empty) of each end's latest patent line in place of its country.
    """
    return _flows(citation_lines, patent_lines, "gyear", "gyear")


def unmatched_citations(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Cited numbers with no patent line, with the number of lines citing them."""
    cited = C.numeric_citations(citation_lines, need=("cited",))
    counts = cited.groupBy("cited").agg(F.count(F.lit(1)).alias("citation_count"))
    known = _patent_numbers(patent_lines).withColumnRenamed("patent", "cited")
    return counts.join(known, "cited", "left_anti")


def citation_hop_distances(citation_lines: DataFrame) -> DataFrame:
    """Every patent reachable from the most cited patent along cited -> citing edges, with its hop count.

    The seed is the cited number with the most lines (the smallest on ties).
    The search repeats rounds until none reaches a new patent, cutting lineage
    in the checkpoint folder each round.
    """
    pairs = C.numeric_citations(citation_lines)
    counts = pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("n"))
    seed = counts.orderBy(F.desc("n"), F.asc("cited")).limit(1).select(F.col("cited").alias("id"), F.lit(0).alias("distance"))
    edges = pairs.select(F.col("cited").alias("src"), F.col("citing").alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    reached, _ = breadth_first(edges, seed)
    return reached.select(F.col("id").alias("patent"), F.col("distance").cast("int").alias("hops"))


def citations_made_vs_recorded(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Per patent number: its recorded CMADE, the citation lines it actually makes, and the difference."""
    patents = patent_countries(patent_lines).select("patent", F.col("cmade").alias("recorded_cmade"))
    made = (
        C.numeric_citations(citation_lines, need=("citing",))
        .groupBy(F.col("citing").alias("patent"))
        .agg(F.count(F.lit(1)).alias("counted_citations"))
    )
    joined = patents.join(made, "patent", "left")
    counted = F.coalesce(F.col("counted_citations"), F.lit(0)).cast("bigint")
    return joined.select(
        "patent",
        "recorded_cmade",
        counted.alias("counted_citations"),
        (counted - F.col("recorded_cmade").cast("bigint")).alias("difference"),
    )


# --- (spark, data_dir) jobs -------------------------------------------------


def _citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patent_citations")


def _patents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patent_records")


def citation_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_pairs(_citations(spark, data_dir))


def invert_citations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invert_citations(_citations(spark, data_dir))


def citation_lists_in_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_lists_in_parts(_citations(spark, data_dir))


def cited_patent_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cited_patent_counts(_citations(spark, data_dir))


def citing_patent_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citing_patent_counts(_citations(spark, data_dir))


def top_cited_patents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cited_patents(_citations(spark, data_dir))


def citation_country_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_country_flows(_citations(spark, data_dir), _patents(spark, data_dir))


def unmatched_citations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_citations(_citations(spark, data_dir), _patents(spark, data_dir))


def citation_hop_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_hop_distances(_citations(spark, data_dir))


def citations_made_vs_recorded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations_made_vs_recorded(_citations(spark, data_dir), _patents(spark, data_dir))


def citation_year_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return citation_year_flows(_citations(spark, data_dir), _patents(spark, data_dir))
