"""What the citations say about a patent: its influence, its relatives, how broad its sources and its followers are.

Citing and cited numbers are those of ``citation_hop_distances``; a pair counts
once however many lines repeat it. One patent may be cited by a tenth of all lines.

Functions named ``*_job`` take ``(spark, data_dir)`` and read the tables
``patent_citations`` and ``patent_records`` stored as parquet in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.disruption import disruption_scores
from quarry.operators.graph import materialize
from quarry.operators.influence import influence_scores
from quarry.operators.similar_sets import most_similar
from quarry.plans.patents import patent_attributes
from quarry.sources import citations as C
from quarry.sources.lines import read_table


def patent_influence_scores(lines: DataFrame) -> DataFrame:
    """``patent, score``: a citation from an influential patent weighs more than one from an obscure patent.

    Scores sum to 1. A patent passes 85% of its score on to those it cites, in
    equal parts; the rest, and what patents without citations hold, is shared out
    over all. Self-citations count for nothing, but their patent is scored.
    """
    pairs = C.numeric_citations(lines).select("citing", "cited").distinct()
    links = pairs.select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
    return influence_scores(links).select(F.col("id").alias("patent"), "score")


def related_patents(lines: DataFrame) -> DataFrame:
    """For each cited patent, the ten others most often cited together with it: ``patent, rank, related_patent, shared_citing, similarity``.

    ``similarity`` is the share of the patents citing either that cite both.
    """
    pairs = C.numeric_citations(lines).select("citing", "cited").distinct()
    return most_similar(pairs, "cited", "citing").select(
        F.col("key").alias("patent"), "rank", F.col("other").alias("related_patent"), F.col("shared").alias("shared_citing"), "similarity"
    )


def patent_disruption_scores(lines: DataFrame) -> DataFrame:
    """``patent, citing_only, citing_both, sources_only, disruption`` of every patent that cites others.

    Near 1, later patents cite it without what it built on: it opened a direction.
    Near -1 they cite both: it refined an old one. Numbers rise with the grant date.
    """
    return disruption_scores(C.numeric_citations(lines)).withColumnRenamed("id", "patent")


def _spread(citations: DataFrame, patent: str, other_class: str, names: tuple[str, str, str]) -> DataFrame:
    """Per patent: its citations, 1 minus the sum of squared shares of the other ends' classes, and the mean lag.

    Citations are folded by class first, so a patent that very many cite has one
    row for each class.
    """
    by_class = citations.groupBy(F.col(patent).alias("patent"), F.col(other_class).alias("class")).agg(
        F.sum("n").alias("n"), F.sum(F.col("lag") * F.col("n")).alias("lags"), F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).alias("with_lag")
    )
    known = F.when(F.col("class").isNotNull(), F.col("n").cast("double"))
    count, spread, lag = names
    return by_class.groupBy("patent").agg(
        F.sum("n").alias(count), (1 - F.sum(known * known) / (F.sum(known) * F.sum(known))).alias(spread), (F.sum("lags") / F.sum("with_lag")).alias(lag)
    )


def patent_citation_indicators(citation_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Originality, generality and citation lags of every patent with a line of its own, from the citations themselves.

    A patent is original if it cites many classes and general if many cite it:
    both are 1 minus the sum of squared class shares. Lags are years between the
    grants of both ends. Only citations between described patents count; repeated
    lines count each time. What no citation tells is null.
    """
    # A written table comes to a join by a shuffle of its own, so the rows of a patent that very many cite can be split.
    patents = materialize(patent_attributes(patent_lines, ["nclass", "gyear"]).select("patent", "nclass", "gyear"))
    pairs = C.numeric_citations(citation_lines).groupBy("citing", "cited").agg(F.count("*").alias("n"))
    for end in ("citing", "cited"):
        pairs = pairs.join(patents.select(F.col("patent").alias(end), F.col("nclass").alias(f"{end}_class"), F.col("gyear").alias(f"{end}_year")), end)
    kept = materialize(pairs.select("citing", "cited", "n", "citing_class", "cited_class", (F.col("citing_year") - F.col("cited_year")).alias("lag")))
    made = _spread(kept, "citing", "cited_class", ("citations_made", "originality", "mean_backward_lag"))
    received = _spread(kept, "cited", "citing_class", ("citations_received", "generality", "mean_forward_lag"))
    joined = patents.select("patent").join(made, "patent", "left").join(received, "patent", "left")
    return joined.select(
        "patent", F.coalesce("citations_made", F.lit(0)).alias("citations_made"), F.coalesce("citations_received", F.lit(0)).alias("citations_received"),
        "originality", "generality", "mean_backward_lag", "mean_forward_lag",
    )


# --- (spark, data_dir) jobs -------------------------------------------------


def patent_influence_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_influence_scores(read_table(spark, data_dir, "patent_citations"))


def related_patents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_patents(read_table(spark, data_dir, "patent_citations"))


def patent_disruption_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_disruption_scores(read_table(spark, data_dir, "patent_citations"))


def patent_citation_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patent_citation_indicators(read_table(spark, data_dir, "patent_citations"), read_table(spark, data_dir, "patent_records"))
