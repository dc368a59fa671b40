"""Two-letter region codes taken from free-text locations.

The code is the pair of ASCII letters after the last comma that is followed by
optional whitespace and two letters: ``'Reno, NV, 89501'`` gives ``NV`` and
``'Town (Area), QZ'`` gives ``QZ``. Any two letters count, so
``'Paris, France'`` gives ``Fr`` and ``'Vancouver, Canada'`` gives ``Ca``.
Locations with no such comma, like ``'At sea'`` or ``'London (UK),'``, yield
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greedy prefix, so the match ends at the last qualifying comma.
REGION_CODE_PATTERN = r"(?s)^.*,\s*([A-Za-z]{2})"


def region_code(location: Column) -> Column:
    """Region code as written in the location, or null when there is none."""
    return F.nullif(F.regexp_extract(location, REGION_CODE_PATTERN, 1), F.lit(""))
