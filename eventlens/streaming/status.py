"""A table of current states, kept up to date by a job that runs on.

Every micro-batch folds what has arrived into one partial per key, with an accumulator
of the caller, and merges it with the table of the micro-batch before. The two last tables
take turns in two folders, so what is stored grows with the keys and not with the
micro-batches, and one that is repeated after a failure finds the same table as before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.udfs import Accumulator, fold_partials
from eventlens.sources.sinks import run_folder
from eventlens.sources.tables import load
from eventlens.streaming.io import is_idle, path_exists, run_on, table_stream


def current_states(spark: SparkSession, out: str) -> DataFrame | None:
    """The table after the last complete micro-batch, or None before the first."""
    found = [spark.read.parquet(path) for path in (f"{out}/current-0", f"{out}/current-1") if path_exists(spark, f"{path}/_SUCCESS")]
    clocks = [table.agg(F.max("batch_id")).first()[0] for table in found]
    complete = [(clock, table) for clock, table in zip(clocks, found) if clock is not None]
    return max(complete, key=lambda pair: pair[0])[1].where("is_row").drop("batch_id", "is_row") if complete else None


def keep_current(spark: SparkSession, stream: DataFrame, keys: Sequence[str], accumulator: Accumulator, out: str,
                 **running: Any) -> DataFrame | None:
    """Keep one row per key with the partial of all its rows, and return the table; ``running`` goes to ``run_on``.

    Rows may come in any order; ``accumulator.merge`` must not depend on it.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id:
            before = spark.read.parquet(f"{out}/current-{(batch_id - 1) % 2}").where("is_row")
        now = fold_partials(batch, keys, accumulator, before).withColumn("is_row", F.lit(True))
        clock = spark.range(1).select(F.lit(False).alias("is_row"))  # tells the batch even if there is no row
        now.unionByName(clock, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out}/current-{batch_id % 2}")

    run_on(stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/_checkpoint"), **running)
    return current_states(spark, out)


def _merged(partials: pd.DataFrame, keys: list) -> pd.DataFrame:
    """Join counts, means, squared deviations and last readings without loss of precision."""
    groups = partials.groupby(keys, sort=False, dropna=False)
    count = groups["n"].transform("sum")
    mean = (partials["mean"] * partials["n"]).groupby([partials[k] for k in keys], sort=False, dropna=False).transform("sum") / count
    spread = partials["squares"] + partials["n"] * (partials["mean"] - mean) ** 2
    joined = partials.assign(mean=mean, squares=spread).groupby(keys, sort=False, dropna=False).agg(
        n=("n", "sum"), mean=("mean", "first"), squares=("squares", "sum")).reset_index()
    last = partials.sort_values(["last_us", "last_id"]).drop_duplicates(keys, keep="last")
    return joined.merge(last[[*keys, "last_us", "last_id", "last_temperature"]], on=keys, how="left")


READING_STATISTICS = Accumulator(
    add=lambda rows, keys: _merged(rows[keys].assign(
        n=1, mean=rows["temperature"], squares=0.0, last_us=rows["us"], last_id=rows["reading_id"],
        last_temperature=rows["temperature"]), keys),
    state={"n": "bigint", "mean": "double", "squares": "double", "last_us": "bigint", "last_id": "bigint",
           "last_temperature": "double"},
    merge=_merged,
    result=lambda merged: pd.DataFrame({
        "sensor_id": merged["sensor_id"], "reading_count": merged["n"], "last_us": merged["last_us"],
        "last_temperature": merged["last_temperature"], "mean_temperature": merged["mean"],
        "stddev_temperature": np.sqrt(merged["squares"] / merged["n"])}))

READING_RESULTS = ("sensor_id string, reading_count bigint, last_us bigint, last_temperature double, "
                   "mean_temperature double, stddev_temperature double")


def sensor_status_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         accumulator: Accumulator = READING_STATISTICS, every_ms: int = 3_000,
                         stop: Callable[[Any], bool] = is_idle, report: Callable[[Any], None] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per known sensor with its latest reading and statistics, from readings taken up as they arrive.

    Runs until ``stop(query)``, by default until all readings at hand are in. No reading is too late, and one that
    comes after newer ones does not replace them. A caller's ``accumulator`` gets ``sensor_id``, ``us``,
    ``reading_id`` and ``temperature``, and its result has the columns of ``READING_RESULTS``.
    """
    out = out_dir or run_folder(spark, "sensor_status_stream")
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "site"])
    readings = (
        table_stream(spark, base_dir, "readings", max_files_per_trigger)
        .where("ts is not null and temperature is not null and not isnan(temperature)").dropDuplicates(["reading_id"])
        .join(sensors.select("sensor_id"), "sensor_id", "left_semi")
        .select("sensor_id", F.unix_micros("ts").alias("us"), "reading_id", "temperature"))
    states = keep_current(spark, readings, ["sensor_id"], accumulator, out, stop=stop, every_ms=every_ms, report=report)
    finished = (
        spark.createDataFrame([], READING_RESULTS) if states is None  # nothing has arrived yet
        else states.mapInPandas(lambda frames: map(accumulator.result, frames), READING_RESULTS))
    return sensors.join(finished, "sensor_id", "left").select(
        "sensor_id", "site", F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
        F.timestamp_micros("last_us").alias("last_ts"), "last_temperature", "mean_temperature", "stddev_temperature")


# The same result as sensor_status_stream
SENSOR_STATUS_STREAM_SQL = """
WITH heard AS (
    SELECT DISTINCT reading_id, sensor_id, ts, temperature FROM readings
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT s.sensor_id, s.site, count(r.reading_id) AS reading_count, max(r.ts) AS last_ts,
       arg_max(r.temperature, (r.ts, r.reading_id)) FILTER (r.reading_id IS NOT NULL) AS last_temperature,
       avg(r.temperature) AS mean_temperature, stddev_pop(r.temperature) AS stddev_temperature
FROM sensors s LEFT JOIN heard r USING (sensor_id) GROUP BY ALL
"""
