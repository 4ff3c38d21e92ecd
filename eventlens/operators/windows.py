"""Keyed tumbling-window aggregates.

All windows are epoch-aligned and half open, ``[start, end)``. The clock column
decides the window: pass the event time for event-time windows or the arrival
column for processing-time windows. Aggregates are plain ``groupBy`` aggregates,
so Spark combines partial results on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import window_end, window_start, window_label

# Holds the digits of a double between 0.01 and 10 ** 19 in size
EXACT = "decimal(38,18)"


def with_window(df: DataFrame, clock: str, size_ms: int) -> DataFrame:
    return (df.withColumn("window_start", window_start(clock, size_ms))
            .withColumn("window_end", window_end(clock, size_ms)))


def exact_mean(value: Column | str) -> Column:
    """Mean with an exact decimal sum, so the result does not depend on row order."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.sum(v.cast(EXACT)).cast("double") / F.count(v)).alias("mean")


def window_aggregate(df: DataFrame, key: str, clock: str, size_ms: int,
                     *aggs: Column) -> DataFrame:
    """``aggs`` per key and tumbling window of ``size_ms`` on ``clock``."""
    return with_window(df, clock, size_ms).groupBy(key, "window_start", "window_end").agg(*aggs)


def first_in_order(value: str, *order: str) -> Column:
    """Value of the row that comes first in ``order`` (a total order)."""
    return F.min_by(F.col(value), F.struct(*[F.col(o) for o in order]))


def labelled(df: DataFrame) -> DataFrame:
    """Replace window bounds by a ``start:<ms>,end:<ms>`` label."""
    return df.withColumn("window_label", window_label("window_start", "window_end")) \
        .drop("window_start", "window_end")
