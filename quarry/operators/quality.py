"""Field-count validation of delimited lines and its data-quality totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_if

TOO_FEW, TOO_MANY = "too_few_tabs", "too_many_tabs"


def validation_reason(count: Column, expected: int) -> Column:
    """``too_few_tabs`` / ``too_many_tabs`` for a bad count, null for a good one."""
    return F.when(count < expected, F.lit(TOO_FEW)).when(count > expected, F.lit(TOO_MANY))


def validation_totals(counted: DataFrame, expected: int, count_col: str = "field_count") -> DataFrame:
    """One row: ``bad_lines, too_few_tabs, too_many_tabs`` over lines with a field count."""
    c = F.col(count_col)
    return counted.agg(
        count_if(c != expected).alias("bad_lines"),
        count_if(c < expected).alias(TOO_FEW),
        count_if(c > expected).alias(TOO_MANY),
    )


def observe_validation(counted: DataFrame, expected: int, name: str, count_col: str = "field_count") -> tuple[DataFrame, Observation]:
    """Attach the validation totals as metrics computed in the same pass as the job.

    Read them with ``observation.get`` after the job's action. Observe below
    an aggregation or on an unsorted write: a global sort samples its input
    and would count twice.
    """
    obs = Observation(name)
    c = F.col(count_col)
    observed = counted.observe(
        obs,
        count_if(c != expected).alias("bad_lines"),
        count_if(c < expected).alias(TOO_FEW),
        count_if(c > expected).alias(TOO_MANY),
    )
    return observed, obs
