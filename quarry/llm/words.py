"""Words and lines of a text as the corpus operators count them, as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"  # everything else is part of a word


def words(text: Column) -> Column:
    """Runs of characters other than blanks; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def lines(text: Column) -> Column:
    """The text split at newlines; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_text(columns: list[str], text: Column) -> list[Column]:
    """The columns of the struct ``doc`` with a new ``text``, and its length as ``n_chars`` where there is one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col("doc")[c]).alias(c) for c in columns]
