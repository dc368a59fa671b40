"""Tables written once and read many times, in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from quarry.session import checkpoint_root
from quarry.sources.folders import remove_own_folder

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)  # by the step that runs now


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from files that every executor can read: what made the
    rows isn't run again, also not after an executor is lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_only(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``step`` store its result and remove the tables that it stored on the way there."""

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        outer, written = _written.get(), []
        _written.set(written)
        spark = None
        try:
            result = step(*args, **kwargs)
            spark = result.sparkSession
            _written.set(outer)
            return stored(result)
        finally:
            _written.set(outer)
            for path in written if spark else []:
                remove_own_folder(spark, path)

    return run
