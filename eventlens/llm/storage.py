"""Intermediate results kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared folder from then on.

    The rows survive the loss of any executor. Spark removes the files when the
    result is no longer referenced and ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
