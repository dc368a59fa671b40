"""Column expressions for delimited text lines.

Every helper returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim() removes every character from U+0000 to U+0020.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))

TAB = "\t"


def java_trim(col: Column) -> Column:
    """Trim leading and trailing characters up to U+0020, as Java's ``trim``."""
    return F.btrim(col, F.lit(JAVA_WHITESPACE))


def split_keep(col: Column, sep: str) -> Column:
    """Split at every separator, keeping empty parts (including trailing ones)."""
    return F.split(col, _regex_literal(sep), -1)


def split_first(col: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first separator: (before, after); no separator gives ''."""
    parts = F.split(col, _regex_literal(sep), 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def java_split(col: Column, sep: str = TAB) -> Column:
    """Fields as Java's ``String.split`` gives them: trailing empty parts dropped.

    An empty line gives one empty field and a line of only separators gives no
    field at all.
    """
    stripped = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(split_keep(stripped, sep))
    )


def java_field_count(col: Column, sep: str = TAB) -> Column:
    """Number of fields of ``java_split``, without building the array twice."""
    stripped = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(split_keep(stripped, sep)))
    )


def part(parts: Column, index: int) -> Column:
    """0-based element of an array, null when the array is shorter."""
    return F.get(parts, index)


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(col, F.lit(""))


def is_ascii_integer(col: Column) -> Column:
    """True when the text is one or more ASCII digits that fit a signed 64-bit integer."""
    return col.rlike("^[0-9]+$") & col.try_cast("bigint").isNotNull()


def ascii_bigint(col: Column) -> Column:
    """ASCII-digit text as a 64-bit integer; anything else (signs, spaces, overflow) is null."""
    return F.when(col.rlike("^[0-9]+$"), col.try_cast("bigint"))


def _regex_literal(sep: str) -> str:
    """Escape a separator for Spark's regex-based ``split``."""
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
