"""CSV fields of a text line: commas split, except inside double quotes.

A field wrapped in double quotes loses them, and ``""`` inside it is one
quote. A quoted comma stays inside its field. An empty line has one empty
field. The tokenizer is one regular expression evaluated in the JVM, so the
field count and the values come from the same reading of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a comma, then a quoted field (with doubled quotes
# inside) or a run of non-comma characters. The line is read with a comma in
# front, so every match consumes text and empty fields are never skipped. What is read
# is never given back, so a quoted field may have any length.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_raw_fields(line: Column) -> Column:
    """Fields of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner ones; other text is unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_field(raw_fields: Column, index: int) -> Column:
    """0-based unquoted field, null when the line has fewer fields."""
    return csv_unquote(F.get(raw_fields, index))


def csv_field_count(raw_fields: Column) -> Column:
    return F.size(raw_fields)
