"""Run a job over the tables in a folder and write its output.

Each ``save_*`` function reads the line tables from ``data_dir``, runs the
job and writes the result under ``out`` with the job's text layout. ``mode``
is ``"errorifexists"`` (refuse an existing folder) or ``"overwrite"``.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.plans import citations, employees, graph, patents, sightings
from quarry.plans.sightings import STATS_COLUMNS
from quarry.sinks.tables import upsert_keyed
from quarry.sinks.text import (
    write_clustered,
    write_column_groups,
    write_keyed_text,
    write_partitioned,
    write_quarantine,
)
from quarry.sources.employees import EMPLOYMENT_FIELDS, PERSON_FIELDS
from quarry.sources.lines import read_table, read_text_lines
from quarry.sources.sightings import SIGHTING_FIELD_COUNT


def quarantine_path(out: str) -> str:
    """Where a job's rejected lines go: a folder beside its output."""
    return out.rstrip("/") + "_rejected"


def _stats_job(fn, key: str, extra_fields: bool = False):
    def save(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists", quarantine: bool = False) -> None:
        write_keyed_text(fn(spark, data_dir), out, [key], STATS_COLUMNS, "\t", mode)
        if quarantine:
            rejected = sightings.rejected_sighting_lines_job(spark, data_dir)
            if extra_fields:  # the job counts lines with more fields than expected
                rejected = rejected.where(F.col("field_count") < SIGHTING_FIELD_COUNT)
            write_quarantine(rejected, quarantine_path(out), mode)
    save.__doc__ = (f"Write ``{key} TAB statistics`` lines sorted by {key}; with ``quarantine`` the lines failing "
                    "the job's field-count check go to a folder beside the output.")
    return save


save_shape_duration_stats = _stats_job(sightings.shape_duration_stats_job, "shape")
save_shape_duration_stats_lenient = _stats_job(sightings.shape_duration_stats_lenient_job, "shape")
save_shape_duration_stats_documented = _stats_job(sightings.shape_duration_stats_documented_job, "shape")
save_state_duration_stats = _stats_job(sightings.state_duration_stats_job, "region_code", extra_fields=True)


def save_state_sighting_counts(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    write_keyed_text(sightings.state_sighting_counts_job(spark, data_dir), out, ["region_code"], ["sighting_count"], "\t", mode)


def save_state_name_duration_stats(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> dict:
    """Write the per-name statistics and, beside them, the validation totals of the same pass.

    Returns the totals (``bad_lines``, ``too_few_tabs``, ``too_many_tabs``).
    """
    reports = read_table(spark, data_dir, "sighting_reports")
    regions = read_table(spark, data_dir, "region_names")
    result, obs = sightings.state_name_duration_stats_observed(reports, regions)
    write_keyed_text(result, out, ["region_name"], STATS_COLUMNS, "\t", mode)
    totals = {k: int(v) for k, v in obs.get.items()}
    spark.createDataFrame([(json.dumps(totals, sort_keys=True),)], "value string").coalesce(1).write.mode(mode).text(
        out.rstrip("/") + "_validation"
    )
    return totals


def save_rejected_sighting_lines(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Quarantine folder of rejected report lines, one subfolder per reason."""
    write_quarantine(sightings.rejected_sighting_lines_job(spark, data_dir), out, mode)


def save_rejected_patent_lines(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    write_quarantine(patents.rejected_patent_lines_job(spark, data_dir), out, mode)


def save_average_claims_by_country(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists",
                                   quarantine: bool = False) -> None:
    """Write ``country TAB mean`` lines; with ``quarantine`` malformed patent lines go beside the output."""
    write_keyed_text(patents.average_claims_by_country_job(spark, data_dir), out, ["country"], ["mean_claims"], "\t", mode)
    if quarantine:
        write_quarantine(patents.rejected_patent_lines_job(spark, data_dir), quarantine_path(out), mode)


def save_invert_citations(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    write_keyed_text(citations.invert_citations_job(spark, data_dir), out, ["cited"], ["citing_list"], "\t", mode, sort=False)


def save_partition_patents_by_country(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Each patent line unchanged under ``country_code=<code>/``; no shuffle."""
    write_partitioned(patents.partition_patents_by_country_job(spark, data_dir), out, "country_code", "line", mode)


def save_cluster_patents_by_country(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """One text file per country code, lines in input order."""
    write_clustered(patents.cluster_patents_by_country_job(spark, data_dir), out, "country_code", ["seq"], "line", mode)


def save_split_patent_columns(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """``output=chrono`` and ``output=geo`` folders written from one scan."""
    write_column_groups(patents.split_patent_columns_job(spark, data_dir), out, patents.PATENT_COLUMN_GROUPS, ",", mode)


def _save_employees(df, out: str, mode: str) -> None:
    write_keyed_text(df, out, ["guid"], [*PERSON_FIELDS, *EMPLOYMENT_FIELDS], ",", mode, sort=False)


def save_enrich_employment(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    _save_employees(employees.enrich_employment_job(spark, data_dir), out, mode)


def save_merge_employee_records(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists",
                                on_unmatched: str = "drop") -> dict:
    """Write the merged records; return the reconciliation counts of the same inputs."""
    persons = read_table(spark, data_dir, "person_info")
    jobs = read_table(spark, data_dir, "employment_info")
    _save_employees(employees.merge_employee_records(persons, jobs, on_unmatched), out, mode)
    return employees.employee_join_counts(persons, jobs).first().asDict()


def save_latest_person_records(spark: SparkSession, data_dir: str, out: str) -> None:
    """Upsert the current personal record per guid into the keyed table at ``out``."""
    upsert_keyed(employees.latest_person_records_job(spark, data_dir), out, ["guid"], "line_id")


def save_latest_employment_records(spark: SparkSession, data_dir: str, out: str) -> None:
    """Upsert the current employment record per guid into the keyed table at ``out``."""
    upsert_keyed(employees.latest_employment_records_job(spark, data_dir), out, ["guid"], "line_id")


def _adjacency_text(df):
    return df.withColumn("neighbours", F.array_join("neighbours", ","))


def save_graph_hop_distances(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """``id TAB neighbours TAB distance TAB state`` lines, the same layout the search reads."""
    result = _adjacency_text(graph.graph_hop_distances_job(spark, data_dir))
    write_keyed_text(result, out, ["id"], ["neighbours", "distance", "state"], "\t", mode, sort=False)


def save_resume_hop_distances(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Continue a search from the text folder ``data_dir`` of a saved round, such as ``<snapshots>/round=3``."""
    result = _adjacency_text(graph.resume_hop_distances(graph.current_nodes(read_text_lines(spark, data_dir))))
    write_keyed_text(result, out, ["id"], ["neighbours", "distance", "state"], "\t", mode, sort=False)


def save_graph_bfs_snapshots(spark: SparkSession, data_dir: str, out: str, mode: str = "errorifexists") -> None:
    """Every round's node table as adjacency text in its own ``round=<r>`` folder."""
    lines = read_table(spark, data_dir, "adjacency_lists")
    snaps = graph.graph_bfs_snapshots(lines)
    nodes = graph.current_nodes(lines).select("id", "neighbours")
    table = _adjacency_text(snaps.join(nodes, "id", "left").fillna({"distance": -1}))
    text = table.select(
        F.concat_ws("\t", "id", F.coalesce("neighbours", F.lit("")), F.col("distance").cast("string"), "state").alias("line"),
        "round",
    )
    write_partitioned(text, out, "round", "line", mode)


SAVERS = {
    name[len("save_"):]: fn for name, fn in list(globals().items()) if name.startswith("save_") and callable(fn)
}
UPSERTING = {"latest_person_records", "latest_employment_records"}  # these add to an existing output
QUARANTINING = {"shape_duration_stats", "shape_duration_stats_documented",
                "state_duration_stats", "average_claims_by_country"}
