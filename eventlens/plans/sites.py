"""Reports over the known sensors (``sensors``) and their sites.

A reading is valid when it has a time and its sensor is known under exactly its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS, window_start
from eventlens.operators.periods import active_periods, silences
from eventlens.plans import alerts
from eventlens.sources.sinks import run_folder, write_and_read, write_table
from eventlens.sources.tables import load, read_table

HOUR_MS = 3_600_000


def site_hourly_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per site and hour: sensors, readings, temperatures, and smoke and rising-temperature alerts.

    Writes readings that are not valid to a quarantine table, and returns the
    report as written. Sensors without a site form one group.
    """
    out = out_dir or run_folder(spark, "site_hourly_report")
    sensors = read_table(spark, base_dir, "sensors", ["sensor_id", "site"]).withColumn("known", F.lit(True))
    readings = load(spark, base_dir, "readings").join(sensors, "sensor_id", "left")
    valid = F.col("ts").isNotNull() & F.col("known").isNotNull()
    write_table(readings.where(~valid).drop("site", "known"), f"{out}/quarantine")

    def hour(ts: str):
        return window_start(ts, HOUR_MS).alias("hour_start")

    # one row per sensor and hour first, so that a busy site is spread over many tasks
    measured = readings.where(valid).groupBy("site", hour("ts"), "sensor_id").agg(
        F.count("*").alias("reading_count"), F.min("temperature").alias("low"), F.max("temperature").alias("high"),
        F.sum("temperature").alias("total"), F.count("temperature").alias("measured"))

    def alert_counts(found: DataFrame, ts: str, name: str) -> DataFrame:
        counts = found.groupBy("sensor_id", hour(ts)).agg(F.count("*").alias(name))
        return counts.join(sensors, "sensor_id").select("site", "hour_start", name)

    parts = (
        measured
        .unionByName(alert_counts(alerts.smoke_temperature_alert(spark, base_dir), "ts", "smoke"), True)
        .unionByName(alert_counts(alerts.rising_temperature_alert(spark, base_dir), "alert_ts", "rising"), True))
    report = parts.groupBy("site", "hour_start").agg(
        F.count("sensor_id").alias("sensor_count"),
        F.coalesce(F.sum("reading_count"), F.lit(0)).alias("reading_count"),
        F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_temperature"),
        F.coalesce(F.sum("smoke"), F.lit(0)).alias("smoke_alert_count"),
        F.coalesce(F.sum("rising"), F.lit(0)).alias("rising_alert_count"))
    return write_and_read(report, f"{out}/report")


def sensor_outages(spark: SparkSession, base_dir: str, silence_ms: int = 10_000) -> DataFrame:
    """Every time in which a known sensor sent nothing for ``silence_ms`` or more.

    An outage is open, with no end, if the sensor is still silent at the latest reading of all
    known sensors, or if it never sent anything.
    """
    sensors = read_table(spark, base_dir, "sensors", ["sensor_id"])
    heard = read_table(spark, base_dir, "readings", ["sensor_id", "ts"]).where("ts is not null").join(
        sensors, "sensor_id", "left_semi")
    silence_us = int(silence_ms) * MICROS_PER_MS
    latest = heard.agg(F.unix_micros(F.max("ts"))).scalar()
    found = sensors.join(silences(active_periods(heard, "sensor_id", "ts", silence_us), "sensor_id"), "sensor_id", "left")
    still_silent = F.coalesce(latest - F.unix_micros("silent_from") >= silence_us, F.lit(True))
    return found.where(F.col("silent_until").isNotNull() | still_silent).select(
        "sensor_id", "silent_from", "silent_until",
        F.expr(f"(unix_micros(silent_until) - unix_micros(silent_from)) div {MICROS_PER_MS}").alias("silent_ms"))


SENSOR_OUTAGES_SQL = """
WITH heard AS (
  SELECT DISTINCT sensor_id, ts FROM readings JOIN sensors USING (sensor_id) WHERE ts IS NOT NULL
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS later FROM heard
)
SELECT sensor_id, ts AS silent_from, later AS silent_until, (epoch_us(later) - epoch_us(ts)) // 1000 AS silent_ms
FROM n WHERE epoch_us(coalesce(later, (SELECT max(ts) FROM heard))) - epoch_us(ts) >= 10000000
UNION ALL
SELECT sensor_id, NULL, NULL, NULL FROM sensors WHERE sensor_id NOT IN (SELECT sensor_id FROM heard)
"""
