"""Gating rows by intervals: switch commands per key, and a keyless control level.

The control side (commands, smoke samples) is turned into disjoint or merged
time intervals with ordered scans over that side only. The large side (the
readings) is then matched against the intervals with an equi-join on
``(key, minute bucket)`` plus a range test, so it is never sorted and never
compared with intervals outside its own bucket. Spark broadcasts the intervals
if they turn out to be small, and splits crowded buckets if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS, plus_ms
from eventlens.operators.scan import Running, ordered_scan

BUCKET_MS = 60_000


def _bucket(ts: str, width_ms: int = BUCKET_MS):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_ms * MICROS_PER_MS)).cast("bigint")


def _bucketed(intervals: DataFrame, start: str, end: str, width_ms: int = BUCKET_MS) -> DataFrame:
    """One row per interval and bucket it overlaps; ``end`` is exclusive."""
    first_b = _bucket(start, width_ms)
    last_b = F.floor((F.unix_micros(F.col(end)) - F.lit(1)) / F.lit(width_ms * MICROS_PER_MS)).cast("bigint")
    return intervals.withColumn("_bucket", F.explode(F.sequence(first_b, last_b)))


def rows_inside(rows: DataFrame, intervals: DataFrame, ts: str, start: str = "start",
                end: str = "end", key: str | None = None, width_ms: int = BUCKET_MS) -> DataFrame:
    """Rows whose ``ts`` lies in some ``[start, end)`` interval (of the same ``key``).

    A left semi join: each row appears at most once, with its own columns.
    Intervals with a null ``end`` are open-ended and there may be at most a few.
    """
    closed = intervals.where(F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    side = _bucketed(closed, start, end, width_ms).select(
        *([F.col(key).alias("_ikey")] if key else []), "_bucket",
        F.col(start).alias("_istart"), F.col(end).alias("_iend"))
    probe = rows.withColumn("_bucket", _bucket(ts, width_ms))
    cond = ((probe["_bucket"] == side["_bucket"]) & (probe[ts] >= side["_istart"])
            & (probe[ts] < side["_iend"]))
    if key:
        cond = cond & (probe[key] == side["_ikey"])
    inside = probe.join(side, cond, "left_semi").drop("_bucket")
    open_ended = intervals.where(F.col(end).isNull())
    if key is None:
        # Keyless intervals come from one ordered sequence, so at most one lasts to the end of input.
        opened = open_ended.select(F.col(start).alias("_ostart"))
        n_open = opened.count()
        if n_open > 1:
            raise ValueError("more than one open-ended interval in a keyless interval table")
        if n_open:
            extra = rows.join(F.broadcast(opened), F.col(ts) >= F.col("_ostart"), "left_semi")
            inside = inside.unionByName(extra)
    return inside


def gate_open_intervals(commands: DataFrame, key: str, ts: str, duration_ms: str,
                        id_col: str) -> DataFrame:
    """Intervals during which a key's gate is open when any expiry closes it.

    Each command opens the gate at ``ts`` and closes it at ``ts + duration``. A
    later command does not extend an earlier one. At equal times closes come
    before opens. The gate is open from an open event until the key's next event.
    """
    both = F.array(F.struct(F.col(ts).alias("_t"), F.lit(1).alias("_rank")),
                   F.struct(plus_ms(ts, F.col(duration_ms)).alias("_t"), F.lit(0).alias("_rank")))
    events = commands.select(F.col(key), F.col(id_col).alias("_id"), F.explode(both).alias("_e")) \
        .select(key, "_e._t", "_e._rank", "_id")
    scanned = ordered_scan(events, ["_t", "_rank", "_id"], [Running("min", "_t", "_next_t", inclusive=False)],
                           keys=[key], descending=True)
    return (scanned.where((F.col("_rank") == 1) & (F.col("_next_t") > F.col("_t")))
            .select(key, F.col("_t").alias("start"), F.col("_next_t").alias("end")))


def merged_intervals(commands: DataFrame, key: str, ts: str, duration_ms: str, id_col: str) -> DataFrame:
    """Union of each key's ``[ts, ts + duration)`` intervals as disjoint intervals."""
    iv = commands.select(F.col(key), F.col(ts).alias("start"), plus_ms(ts, F.col(duration_ms)).alias("end"),
                         F.col(id_col).alias("_id"))
    first = ordered_scan(iv, ["start", "end", "_id"], [Running("max", "end", "_prev_end", inclusive=False)],
                         keys=[key])
    flagged = first.withColumn(
        "_group_start", F.when(F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end")), F.col("start")))
    second = ordered_scan(flagged.drop("_prev_end"), ["start", "end", "_id"],
                          [Running("max", "_group_start", "_group")], keys=[key])
    return second.groupBy(key, "_group").agg(F.max("end").alias("end")).withColumnRenamed("_group", "start")


def level_episodes(samples: DataFrame, ts: str, id_col: str, level: str, high: str = "HIGH") -> DataFrame:
    """Intervals ``[start, end)`` in which the latest sample (over all samples) has level ``high``.

    Samples are ordered by ``(ts, id)``; the interval of a run of high samples
    ends at the next sample with another level; ``end`` is null for a run that
    lasts to the end of input (there is at most one such run).
    """
    tagged = samples.select(F.col(ts).alias("_t"), F.col(id_col).alias("_id"), F.col(level).alias("_level"))
    tagged = tagged.withColumn("_low_t", F.when(F.col("_level") != high, F.col("_t")))
    scanned = ordered_scan(tagged, ["_t", "_id"], [Running("min", "_low_t", "_next_low", inclusive=False)],
                           descending=True)
    return (scanned.where(F.col("_level") == high).groupBy("_next_low")
            .agg(F.min("_t").alias("start")).withColumnRenamed("_next_low", "end")
            .select("start", "end"))
