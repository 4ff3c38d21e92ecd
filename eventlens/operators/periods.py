"""Periods of activity per key: sessions, and the silences between them.

A period ends where the next row comes ``silence_us`` microseconds later or more.
Two rows of one epoch-aligned slice of that length are always closer, so rows are first
reduced to one row per key and slice, with partial aggregates before the
shuffle. Only these few rows are then put in order, which keeps a key with very
many rows from filling one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def active_periods(df: DataFrame, key: str, ts: str, silence_us: int,
                   counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per period: ``key``, ``period_start``, ``period_end`` and the ``counts``.

    ``counts`` maps a name to a condition whose rows are counted. ``key`` and ``ts`` must not be null.
    """
    counts = counts or {}
    slices = df.groupBy(key, F.floor(F.unix_micros(ts) / F.lit(int(silence_us))).alias("_slice")).agg(
        F.min(ts).alias("period_start"), F.max(ts).alias("period_end"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()))
    in_order = Window.partitionBy(key).orderBy("_slice")
    since = F.unix_micros("period_start") - F.unix_micros(F.lag("period_end").over(in_order))
    return (
        slices.withColumn("_opens", F.coalesce(since >= silence_us, F.lit(True)).cast("int"))
        .withColumn("_period", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_period").agg(
            F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
            *(F.sum(name).alias(name) for name in counts))
        .drop("_period"))


def silences(periods: DataFrame, key: str) -> DataFrame:
    """What follows each period of ``active_periods``: ``key``, ``silent_from`` and ``silent_until``.

    ``silent_until`` is null after the last period of a key.
    """
    in_order = Window.partitionBy(key).orderBy("period_start")
    return periods.select(key, F.col("period_end").alias("silent_from"),
                          F.lead("period_start").over(in_order).alias("silent_until"))
