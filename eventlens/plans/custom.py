"""Jobs that run caller-supplied Python over whole tables, with Arrow batches.

Each job pairs a user function with the operator that runs it at scale, and
each has a Column-only counterpart elsewhere in the library that gives the same
rows; the tests hold them to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import MICROS_PER_MS
from eventlens.operators import udfs
from eventlens.operators.ordered_folds import fold_in_order, smoothing
from eventlens.sources.tables import load

# ---------------------------------------------------------------------------
# Scalar function and predicate


def to_fahrenheit(celsius: pd.Series) -> pd.Series:
    return celsius * 9.0 / 5.0 + 32.0


def hotter_than_body(fahrenheit: pd.Series) -> pd.Series:
    return fahrenheit > 98.6


def udf_map_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings in Fahrenheit (a vectorised map), kept when above body temperature (a vectorised predicate)."""
    df = load(spark, base_dir, "readings", ["reading_id", "sensor_id", "ts", "temperature"])
    mapped = df.withColumn("temperature_f", udfs.map_column(to_fahrenheit, "temperature", T.DoubleType()))
    return udfs.filter_rows(mapped, hotter_than_body, "temperature_f") \
        .select("reading_id", "sensor_id", "ts", "temperature_f")


# ---------------------------------------------------------------------------
# Zero or more rows per row

# Funnel stages implied by each action kind: a click implies the browse before it.
FUNNEL = {"browse": ["browse"], "click": ["browse", "click"], "cart": ["browse", "click", "cart"]}


def funnel_stages(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per funnel stage an action implies; kinds are trimmed and lower-cased, others give nothing."""
    kinds = pdf["action"].str.strip().str.lower()
    stages = kinds.map(lambda k: FUNNEL.get(k, []))
    out = pdf.assign(stage=stages).explode("stage").dropna(subset=["stage"])
    return out[["action_id", "user_id", "ts", "stage"]]


def stages_of(action: str) -> Iterator[tuple[str]]:
    """The funnel stages of one action, for use in SQL."""
    return ((stage,) for stage in FUNNEL.get(action.strip().lower(), []))


def udtf_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each web action expanded into the funnel stages it implies (browse, click, cart)."""
    df = load(spark, base_dir, "user_actions")
    return udfs.flat_map(df, funnel_stages, "action_id long, user_id string, ts timestamp, stage string")


# ---------------------------------------------------------------------------
# Accumulator per key and window


def _mean_add(rows: pd.DataFrame, keys: list) -> pd.DataFrame:
    """Partial (sum, count) per key of one batch."""
    part = rows.groupby(keys, sort=False, dropna=False)["temperature"].agg(["sum", "count"])
    return part.reset_index().rename(columns={"sum": "total", "count": "n"})


def _mean_merge(partials: pd.DataFrame, keys: list) -> pd.DataFrame:
    return partials.groupby(keys, sort=False, dropna=False, as_index=False)[["total", "n"]].sum()


def _mean_result(merged: pd.DataFrame) -> pd.DataFrame:
    return merged.assign(avg_temperature=merged["total"] / merged["n"],
                         reading_count=merged["n"])[["sensor_id", "window_us", "avg_temperature", "reading_count"]]


MEAN_ACCUMULATOR = udfs.Accumulator(_mean_add, {"total": "double", "n": "bigint"}, _mean_merge, _mean_result)


def udaf_fold(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Mean temperature per sensor and arrival window from a (sum, count) accumulator."""
    df = load(spark, base_dir, "readings").where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    us = F.unix_micros("arrival")
    keyed = df.select("sensor_id", (us - F.pmod(us, F.lit(size_ms * MICROS_PER_MS))).alias("window_us"),
                      "temperature")
    schema = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("window_us", T.LongType()),
                           T.StructField("avg_temperature", T.DoubleType()),
                           T.StructField("reading_count", T.LongType())])
    folded = udfs.fold(keyed, ["sensor_id", "window_us"], MEAN_ACCUMULATOR, schema)
    return folded.select("sensor_id", F.timestamp_micros("window_us").alias("window_start"),
                         F.timestamp_micros(F.col("window_us") + size_ms * MICROS_PER_MS).alias("window_end"),
                         "avg_temperature", "reading_count")


# ---------------------------------------------------------------------------
# Function over all rows of a window


def extremes(key, start, end, rows: dict[str, np.ndarray]) -> dict:
    t = rows["temperature"]
    return {"sensor_id": key, "window_start": start, "window_end": end,
            "min_temperature": np.fmin.reduce(t), "max_temperature": np.fmax.reduce(t)}


def window_apply(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Lowest and highest temperature per sensor and arrival window, from a function given all its rows."""
    df = load(spark, base_dir, "readings").where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return udfs.window_apply(df.select("sensor_id", "arrival", "temperature"), "sensor_id", "arrival", size_ms,
                             extremes, "sensor_id string, window_start timestamp, window_end timestamp, "
                                       "min_temperature double, max_temperature double")


# ---------------------------------------------------------------------------
# Per-key state and timers over two inputs


class SwitchGate:
    """Per-sensor gate: a command opens it and sets a timer that closes it; readings pass while open.

    Rows of one sensor arrive in ``(time, rank)`` order, commands (rank 1)
    before readings (rank 2) at equal times. A timer due at or before a row's
    time fires first; any expiry closes the gate. So a reading passes if no timer
    has fired since the last command. The state is the time of the last command, that of the last
    timer that fired, and the times of those still pending.
    """

    NEVER = -1 << 63

    def __init__(self, opened: int = NEVER, closed: int = NEVER, pending: Sequence[int] = ()):
        self.opened, self.closed, self.pending = opened, closed, np.array(pending, dtype=np.int64)

    def state(self) -> tuple[int, int, list[int]]:
        return int(self.opened), int(self.closed), self.pending.tolist()

    def process(self, rows: pd.DataFrame) -> pd.DataFrame:
        command = (rows["_rank"] == 1).to_numpy()
        times = rows["_t"].to_numpy()
        ends = times[command] + rows["duration_ms"].to_numpy()[command].astype(np.int64) * MICROS_PER_MS
        opens = np.append(self.opened, times[command])
        closes = np.append(self.closed, np.sort(np.append(self.pending, ends)))
        last = lambda events, at: events[np.searchsorted(events, at, "right") - 1]
        opened, closed = last(opens, times[~command]), last(closes, times[~command])
        fired = np.searchsorted(closes, times[-1], "right")
        self.opened, self.closed, self.pending = opens[-1], closes[fired - 1], closes[fired:]
        return rows[~command][(opened > self.NEVER) & (opened >= closed)]


def keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """The switch gate written as per-key state with timers over commands and readings."""
    commands = load(spark, base_dir, "switch_commands").where(
        F.col("duration_ms").isNotNull() & (F.col("duration_ms") > 0))
    readings = load(spark, base_dir, "readings").where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    tagged = commands.select("sensor_id", F.unix_micros("ts").alias("_t"), F.lit(1).alias("_rank"),
                             F.col("command_id").alias("_id"), "duration_ms",
                             F.lit(None).cast("long").alias("reading_id"), F.lit(None).cast("timestamp").alias("ts"),
                             F.lit(None).cast("double").alias("temperature"),
                             F.lit(None).cast("timestamp").alias("arrival")) \
        .unionByName(readings.select("sensor_id", F.unix_micros("ts").alias("_t"), F.lit(2).alias("_rank"),
                                     F.col("reading_id").alias("_id"), F.lit(None).cast("long").alias("duration_ms"),
                                     "reading_id", "ts", "temperature", "arrival"))
    schema = "sensor_id string, _t long, _rank int, _id long, duration_ms long, reading_id long, ts timestamp, " \
             "temperature double, arrival timestamp"
    out = udfs.keyed_process(tagged, "sensor_id", ["_t", "_rank", "_id"], SwitchGate, schema)
    return out.select("reading_id", "sensor_id", "ts", "temperature", "arrival")


# ---------------------------------------------------------------------------
# Fold that depends on the order of the rows


def smoothed_temperature(spark: SparkSession, base_dir: str, weight: float = 0.2) -> DataFrame:
    """Exponentially smoothed temperature after each reading of a sensor, in order of time."""
    df = load(spark, base_dir, "readings", ["reading_id", "sensor_id", "ts", "temperature"]).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return fold_in_order(df, "sensor_id", ["ts", "reading_id"], smoothing("temperature", weight), "smoothed_temperature")
