"""Personal and employment records: unquoted CSV keyed by a guid.

Lines are split at every comma with empty parts kept, so a trailing empty
field stays ``''`` and later fields never shift. The guid is the first part,
trimmed; lines whose guid is empty are dropped. Payload parts are kept as
written: a part the line lacks is null and parts beyond the schema are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import java_trim, part, split_keep

PERSON_FIELDS = ["gender", "title", "given_name", "surname", "street_address", "city", "state", "zip_code", "country_full"]
EMPLOYMENT_FIELDS = ["occupation", "company", "vehicle", "email_address"]


def parse_keyed_records(lines: DataFrame, fields: list[str], keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns, ``guid`` and the payload ``fields`` of each line with a guid."""
    parts = split_keep(F.col("line"), ",")
    df = lines.withColumn("_parts", parts)
    payload = [part(F.col("_parts"), i + 1).alias(name) for i, name in enumerate(fields)]
    return (
        df.select(*keep, java_trim(part(F.col("_parts"), 0)).alias("guid"), *payload)
        .where(F.col("guid") != "")
    )


def person_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_keyed_records(lines, PERSON_FIELDS, keep)


def employment_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_keyed_records(lines, EMPLOYMENT_FIELDS, keep)


def keyed_guids(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Just the trimmed, non-empty guid of each line (cheap: no payload split)."""
    guid = java_trim(F.substring_index(F.col("line"), ",", 1))
    return lines.select(*keep, guid.alias("guid")).where(F.col("guid") != "")
