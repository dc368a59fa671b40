"""Duration in whole seconds, read from free-text duration fields.

Only the number written right before the first unit word counts:
``'5-10 min'`` is 600 seconds, ``'1.5 hours'`` 18000, ``'1/2 hour'`` 7200,
``'1 hour 30 min'`` 3600 and ``'1,000 sec'`` 0. A unit matches by prefix, so
``Minutes`` reads as ``min``; ``'2 hrs'`` has no unit and yields null. Digits
are ASCII only and the case of the unit does not matter. A number or product
beyond a signed 64-bit integer yields null rather than wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three ways of reading a duration. ``strict`` needs whitespace between the
# number and the unit, ``lenient`` does not, and ``lower`` reads a range
# such as '5-10 min' or '10 to 15 min' as its lower value.
DURATION_PATTERNS = {
    "strict": r"(?i)(\d+)\s+(min|sec|hour)",
    "lenient": r"(?i)(\d+)\s*(min|sec|hour)",
    "lower": r"(?i)(\d+)(?:\s*(?:-|to)\s*\d+)?\s+(min|sec|hour)",
}

# Seconds per unit word.
UNIT_SECONDS = {"sec": 1, "min": 60, "hour": 3600}


def duration_seconds(text: Column, rule: str = "strict") -> Column:
    """Seconds for a duration text under ``rule``, or null when it cannot be read."""
    pattern = DURATION_PATTERNS[rule]
    number = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(text, pattern, 2))
    scale = (
        F.when(unit == "min", F.lit(UNIT_SECONDS["min"]))
        .when(unit == "hour", F.lit(UNIT_SECONDS["hour"]))
        .otherwise(F.lit(UNIT_SECONDS["sec"]))
        .cast("bigint")
    )
    return F.try_multiply(number, scale)
