"""Readings judged by a level that a second stream sets for all of them.

Levels and readings may arrive in any order. Both are stored by the hour of their
event time, and an outline keeps the last level of every hour. A level that arrives late
can only matter until the next one, so it opens the hours up to there and no others.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_of
from eventlens.operators.routing import level_of
from eventlens.operators.scan import Running, ordered_scan
from eventlens.sources.sinks import run_folder
from eventlens.streaming.io import read_batches, run_to_end, table_stream

HOUR_MS = 3_600_000
LEVELS = "id bigint, ts timestamp, level string"
READINGS = "id bigint, ts timestamp, sensor_id string, temperature double"
DECISIONS = "id bigint, ts timestamp, sensor_id string, temperature double, level string"


@dataclass(frozen=True)
class Changes:
    """What a micro-batch makes it necessary to judge."""

    again: list[int]
    """Hours whose stored readings may now meet another level."""
    new: list[int]
    """Other hours with new readings."""
    levels: list[int]
    """Those of all these hours that have levels of their own."""
    before: list[tuple[int, str]]
    """Hour and the level it starts with."""


def find_changes(outline: Iterable[Row]) -> Changes:
    """Follow every new level to the next hour that has levels, given one row per hour."""
    changes, level, is_new = Changes([], [], [], []), None, False
    for hour in sorted(outline, key=lambda row: row.hour):
        open_again = hour.has_readings and (is_new or hour.new_levels)
        if open_again or hour.new_readings:
            (changes.again if open_again else changes.new).append(hour.hour)
            if hour.last:
                changes.levels.append(hour.hour)
            if level:
                changes.before.append((hour.hour, level))
        if hour.last:
            level, is_new = hour.last.level, hour.new_levels
    return changes


def store_by_hour(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch to a table kept by hour. One that runs again replaces what it wrote."""
    (rows.withColumn("hour", bucket_of("ts", HOUR_MS)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .repartitionByRange("hour", "ts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch_id").parquet(path))


def read_hours(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    """Stored rows of some hours; no other folder is looked at."""
    schema += ", hour bigint, batch_id bigint"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{folder}" for folder in folders))


def judge_by_level(readings: DataFrame, levels: DataFrame, before: DataFrame) -> DataFrame:
    """Add to each reading the latest ``level`` at its time, null if there was none.

    All have a column ``hour``; ``before`` has the level that each hour starts with.
    """
    start = F.timestamp_micros(F.try_multiply("hour", F.lit(HOUR_MS * 1000)))
    events = (
        before.select("hour", start.alias("ts"), F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"), "level")
        .unionByName(levels.select("hour", "ts", F.lit(1).alias("rank"), "id", "level"))
        .unionByName(readings.select("hour", "ts", F.lit(2).alias("rank"), "id", "sensor_id", "temperature"), True))
    latest = ordered_scan(events, ["ts", "rank", "id"], [Running("last", "level", "latest")], keys=["hour"])
    return latest.where("rank = 2").select("id", "ts", "sensor_id", "temperature", F.col("latest").alias("level"))


def smoke_alert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, threshold: float = 0.8) -> DataFrame:
    """Alerts on readings above 0 degrees taken while smoke is high, with smoke samples as a second stream.

    A sample that arrives after the readings it applies to revises them. The
    result takes the last decision on each reading.
    """
    out = out_dir or run_folder(spark, "smoke_alert_stream")
    samples = table_stream(spark, base_dir, "smoke_samples", max_files_per_trigger).where("smoke is not null").select(
        F.col("sample_id").alias("id"), "ts", level_of("smoke", threshold).alias("level"))
    readings = (
        table_stream(spark, base_dir, "readings", max_files_per_trigger)
        .where("sensor_id is not null and ts is not null and temperature > 0")
        .select(F.col("reading_id").alias("id"), "ts", "sensor_id", "temperature"))

    def outline_of(batch: DataFrame, batch_id: int) -> list[Row]:
        """Add the batch to the outline and return it: one row per hour, however many rows there are."""
        is_level = F.col("level").isNotNull()
        outline = batch.groupBy(bucket_of("ts", HOUR_MS).alias("hour")).agg(
            F.max(F.when(is_level, F.struct("ts", "id", "level"))).alias("last"),
            F.bool_or(~is_level).alias("has_readings"),
            F.bool_or(is_level).alias("new_levels"), F.bool_or(~is_level).alias("new_readings"))
        if batch_id:
            earlier = spark.read.parquet(f"{out}/outline-{(batch_id - 1) % 2}")
            outline = outline.unionByName(
                earlier.withColumns({"new_levels": F.lit(False), "new_readings": F.lit(False)})
            ).groupBy("hour").agg(F.max("last").alias("last"), *(
                F.bool_or(name).alias(name) for name in ("has_readings", "new_levels", "new_readings")))
        path = f"{out}/outline-{batch_id % 2}"
        outline.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).collect()

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store_by_hour(batch.where("level is not null").select("id", "ts", "level"), f"{out}/levels", batch_id)
            store_by_hour(batch.where("level is null").drop("level"), f"{out}/readings", batch_id)
            changes = find_changes(outline_of(batch, batch_id))
            changed_from = batch.where("level is not null").agg(F.min(F.unix_micros("ts"))).first()[0]
        finally:
            batch.unpersist()
        stored = read_hours(spark, f"{out}/readings", READINGS, [
            *(f"hour={hour}" for hour in changes.again), *(f"hour={hour}/batch_id={batch_id}" for hour in changes.new)])
        affected = stored.where(
            (F.col("batch_id") == batch_id) | (F.unix_micros("ts") >= F.lit(changed_from).cast("bigint")))
        levels = read_hours(spark, f"{out}/levels", LEVELS, [f"hour={hour}" for hour in changes.levels])
        judge_by_level(
            affected.drop("batch_id").distinct(), levels.drop("batch_id").distinct(),
            spark.createDataFrame(changes.before, "hour bigint, level string"),
        ).write.mode("overwrite").parquet(f"{out}/decisions/batch_id={batch_id}")

    run_to_end(samples.unionByName(readings, allowMissingColumns=True).writeStream.foreachBatch(judge)
               .option("checkpointLocation", f"{out}/_checkpoint"))
    decisions = read_batches(spark, f"{out}/decisions", spark.createDataFrame([], DECISIONS).schema)
    last = decisions.groupBy("id").agg(
        F.max(F.struct("batch_id", "level", "sensor_id", "ts", "temperature")).alias("last"))
    return last.where("last.level = 'HIGH'").select(
        F.col("id").alias("reading_id"), "last.sensor_id", "last.ts", "last.temperature",
        F.concat(F.lit("smoke is high at sensor "), F.col("last.sensor_id")).alias("message"))
