"""Streaming jobs over stored tables replayed as file streams.

Each job reads the table's files as a stream with a fixed schema, checkpoints
its progress under its output folder, writes restart-safe sinks, runs until the
available input is processed, and returns the written result as a batch
DataFrame. Running a job again with the same ``out_dir`` continues from the
checkpoint, so new files are processed once and old ones are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import plus_ms
from eventlens.operators import windows
from eventlens.plans.readings import cold_side_output
from eventlens.plans.text import tokens
from eventlens.plans.ticks import parse_ticks
from eventlens.sources.sinks import run_folder
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.io import (END_OF_INPUT, MARKER_KEY, batch_writer, read_batches, run_and_close, run_to_end,
                                    table_stream)
from eventlens.streaming.latest import latest_rows, latest_writer

READING_COLUMNS = ["reading_id", "sensor_id", "ts", "temperature", "arrival"]


def _folder(spark, job, out_dir):
    return out_dir or run_folder(spark, job)


def reading_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest readings as a stream: keep each reading_id once, quarantine rows without sensor or time.

    Valid rows (``sensor_id`` and ``ts`` present) go to ``clean``, the others to
    ``quarantine``, both with all five columns as stored. De-duplication keeps
    the seen ids in the state store (RocksDB spills it to disk), so copies that
    arrive in different micro-batches are still caught.
    """
    out = _folder(spark, "reading_ingest", out_dir)
    stream = table_stream(spark, base_dir, "readings", max_files_per_trigger).dropDuplicates(["reading_id"])
    valid = F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
    writer = batch_writer({
        "clean": (f"{out}/clean", lambda b: b.where(valid)),
        "quarantine": (f"{out}/quarantine", lambda b: b.where(~valid)),
    })
    run_to_end(stream.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/_checkpoint"))
    return read_batches(spark, f"{out}/clean", SCHEMAS["readings"]).select(*READING_COLUMNS)


READING_INGEST_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, temperature, arrival FROM readings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
"""


def tick_parse_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse tick lines arriving as a stream; good ticks to ``ticks``, bad lines to ``quarantine``."""
    out = _folder(spark, "tick_parse_stream", out_dir)
    parsed = parse_ticks(table_stream(spark, base_dir, "tick_lines", max_files_per_trigger))
    writer = batch_writer({
        "ticks": (f"{out}/ticks", lambda b: b.where("good").select("line_id", "source", "arrival", "key", "ts")),
        "quarantine": (f"{out}/quarantine",
                       lambda b: b.where(~F.col("good")).select("line_id", "source", "arrival", "value")),
    })
    run_to_end(parsed.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/_checkpoint"))
    ticks = read_batches(spark, f"{out}/ticks")
    return ticks.select("line_id", "source", "arrival", "key", "ts")


def word_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, fold_every: int = 20) -> DataFrame:
    """Running word totals over text lines arriving as files.

    Each micro-batch stores the words whose totals changed, and every
    ``fold_every`` of them are folded into a table with one row per word.
    """
    out = _folder(spark, "word_count_stream", out_dir)
    counts = (tokens(table_stream(spark, base_dir, "text_lines", max_files_per_trigger))
              .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count")))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(latest_writer(out, ["word"], fold_every))
               .option("checkpointLocation", f"{out}/_checkpoint"))
    return latest_rows(spark, out, ["word"])


def cold_reading_side_output_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream readings to a main sink and cold-reading messages to a side sink, from the same micro-batch."""
    out = _folder(spark, "cold_reading_side_output_stream", out_dir)
    stream = table_stream(spark, base_dir, "readings", max_files_per_trigger).dropDuplicates(["reading_id"])
    writer = batch_writer({
        "main": (f"{out}/main", lambda b: b),
        "side": (f"{out}/side", lambda b: cold_side_output(b)[1]),
    })
    run_to_end(stream.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/_checkpoint"))
    side = read_batches(spark, f"{out}/side")
    return side.select("reading_id", "sensor_id", "ts", "temperature", "message")


def arrival_window_stream(spark: SparkSession, base_dir: str, job: str, partial: dict, merged: dict,
                          out_dir: str | None = None, size_ms: int = 5_000,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor tumbling-window aggregates on the arrival clock, whatever the order of the files.

    Each micro-batch stores its part of every window it touches (``partial``:
    name to aggregate over readings), and reading the result merges the parts
    (``merged``: name to aggregate over them). So no reading is ever too late.
    Copies are recognised by ``reading_id`` across micro-batches; the ids seen stay in the state store.
    """
    out = _folder(spark, job, out_dir)
    kept = (table_stream(spark, base_dir, "readings", max_files_per_trigger)
            .where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
            .dropDuplicates(["reading_id"]))
    parts = [column.alias(name) for name, column in partial.items()]
    writer = batch_writer({
        "parts": (f"{out}/parts", lambda b: windows.window_aggregate(b, "sensor_id", "arrival", size_ms, *parts))})
    run_to_end(kept.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/_checkpoint"))
    return read_batches(spark, f"{out}/parts").groupBy("sensor_id", "window_start", "window_end").agg(
        *[column.alias(name) for name, column in merged.items()])


def window_avg_temperature_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  size_ms: int = 5_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-sensor 5 s mean and count on the arrival clock, from readings read as a stream."""
    return arrival_window_stream(
        spark, base_dir, "window_avg_temperature_stream",
        {"total": F.sum(F.col("temperature").cast(windows.EXACT)), "n": F.count(F.lit(1))},
        {"avg_temperature": F.sum("total").cast("double") / F.sum("n"), "reading_count": F.sum("n")},
        out_dir, size_ms, max_files_per_trigger)


def window_min_max_temperature_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                      size_ms: int = 5_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor 5 s arrival-window extremes from readings read as a stream."""
    return arrival_window_stream(
        spark, base_dir, "window_min_max_temperature_stream",
        {"low": F.min("temperature"), "high": F.max("temperature")},
        {"min_temperature": F.min("low"), "max_temperature": F.max("high")},
        out_dir, size_ms, max_files_per_trigger)


def window_min_temperature_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  size_ms: int = 5_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor 5 s arrival-window minimum with the window's first reading's ts, from a reading stream."""
    return arrival_window_stream(
        spark, base_dir, "window_min_temperature_stream",
        {"low": F.min("temperature"), "first": F.min(F.struct("arrival", "reading_id", "ts"))},
        {"min_temperature": F.min("low"), "first_ts": F.min("first")["ts"]},
        out_dir, size_ms, max_files_per_trigger)


def tick_window_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             size_ms: int = 5_000, delay_ms: int = 5_000,
                             max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Ticks per key and event-time window on a tick-line stream; rows of closed windows are dropped.

    Spark advances the watermark between micro-batches, so with larger batches
    fewer rows count as late than in the row-by-row batch definition.
    """
    out = _folder(spark, "tick_window_count_stream", out_dir)
    arriving = table_stream(spark, base_dir, "tick_lines", max_files_per_trigger)

    def build(markers: DataFrame) -> DataFrame:
        parsed = parse_ticks(arriving.unionByName(markers))
        marker_ts = F.when(F.col("key") == F.lit(MARKER_KEY), F.to_timestamp(F.lit(END_OF_INPUT)))
        ticks = parsed.where("good").withColumn("ts", F.coalesce(marker_ts, F.col("ts"))).where(
            plus_ms("ts", size_ms).isNotNull() & plus_ms("ts", -int(size_ms)).isNotNull())
        return (ticks.withWatermark("ts", f"{int(delay_ms)} milliseconds")
                .groupBy("key", F.window("ts", f"{int(size_ms)} milliseconds"))
                .agg(F.count(F.lit(1)).alias("tick_count"))
                .select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "tick_count"))

    return run_and_close(spark, out, build, "tick_lines", "arrival", "key", finish,
                         marker=lambda folder: _tick_marker(spark, folder))


def _tick_marker(spark, folder):
    row = spark.createDataFrame([(-1, "marker", None, f"{MARKER_KEY} 0")], SCHEMAS["tick_lines"])
    row = row.withColumn("arrival", F.to_timestamp(F.lit(END_OF_INPUT)))
    row.write.mode("append").parquet(folder)
