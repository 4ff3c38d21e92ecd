"""Alerts and gates over readings: smoke level, switch commands and timers.

* The smoke level is keyless control state: at a reading's time it is the level
  of the latest smoke sample at or before it (samples with equal times go by
  ``sample_id``), ``LOW`` before any sample.
* Switch commands open a sensor's gate for ``duration_ms``; readings pass only
  while the gate is open.
* Rising-temperature alerts and periodic counts are per-sensor timer chains in
  ``(ts, reading_id)`` order with ``ts`` as the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import plus_ms
from eventlens.operators import gates, routing, timers
from eventlens.operators.scan import Running, ordered_scan
from eventlens.sources.sinks import run_folder, write_and_read
from eventlens.sources.tables import distinct_rows, load

HIGH_ABOVE = 0.8
ALERT_ABOVE = 0.0


def _readings(spark, base_dir):
    df = load(spark, base_dir, "readings")
    return df.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())


def smoke_levels(spark: SparkSession, base_dir: str, threshold: float = HIGH_ABOVE) -> DataFrame:
    """Smoke samples with a level: ``HIGH`` when smoke is strictly above ``threshold``."""
    samples = load(spark, base_dir, "smoke_samples").where(F.col("smoke").isNotNull())
    return samples.withColumn("level", routing.level_of("smoke", threshold))


def smoke_level_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """The HIGH/LOW level stream that drives the smoke alert; samples without a signal are left out."""
    return smoke_levels(spark, base_dir).select("sample_id", "ts", "smoke", "level")


SMOKE_LEVEL_CLASSIFY_SQL = """
SELECT DISTINCT ON (sample_id) sample_id, ts, smoke, CASE WHEN smoke > 0.8 THEN 'HIGH' ELSE 'LOW' END AS level
FROM smoke_samples WHERE smoke IS NOT NULL
"""


def smoke_alerts(readings: DataFrame, levels: DataFrame, above: float = ALERT_ABOVE) -> DataFrame:
    """Readings strictly above ``above`` taken while the latest level is HIGH, with a message."""
    episodes = gates.level_episodes(levels, "ts", "sample_id", "level")
    warm = readings.where(F.col("temperature") > F.lit(float(above)))
    hit = gates.rows_inside(warm, episodes, "ts")
    return hit.select("reading_id", "sensor_id", "ts", "temperature",
                      F.concat(F.lit("smoke is high at sensor "), F.col("sensor_id")).alias("message"))


def smoke_temperature_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on each reading above 0 degrees taken while the latest smoke level is HIGH."""
    return smoke_alerts(_readings(spark, base_dir), smoke_levels(spark, base_dir))


SMOKE_TEMPERATURE_ALERT_SQL = """
WITH s AS (
  SELECT ts, arg_max(CASE WHEN smoke > 0.8 THEN 'HIGH' ELSE 'LOW' END, sample_id) AS level
  FROM (SELECT DISTINCT ON (sample_id) * FROM smoke_samples WHERE smoke IS NOT NULL) GROUP BY ts
), r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
), j AS (
  SELECT r.*, s.level FROM r ASOF LEFT JOIN s ON r.ts >= s.ts
)
SELECT reading_id, sensor_id, ts, temperature, 'smoke is high at sensor ' || sensor_id AS message
FROM j WHERE level = 'HIGH' AND temperature > 0
"""


def smoke_episodes(spark: SparkSession, base_dir: str, out_dir: str | None = None, gap_ms: int = 600_000) -> DataFrame:
    """High smoke levels at most ``gap_ms`` apart merged into episodes, with the temperature alerts of each.

    An alert belongs to the latest episode that began before it. Returns the report as written.
    """
    order = ["ts", "sample_id"]
    high = smoke_levels(spark, base_dir).where("level = 'HIGH'").select(*order, "smoke")
    after = ordered_scan(high, order, [Running("max", "ts", "previous", inclusive=False)])
    opens = F.coalesce(F.col("ts") > plus_ms("previous", gap_ms), F.lit(True))
    members = ordered_scan(after.withColumn("opening", F.when(opens, F.struct(*order))), order,
                           [Running("max", "opening", "episode")])
    episodes = members.groupBy("episode").agg(
        F.max("ts").alias("last_ts"), F.count("*").alias("high_count"), F.max("smoke").alias("peak_smoke"))
    raised = smoke_temperature_alert(spark, base_dir).select(
        "ts", F.lit(1).alias("rank"), F.col("reading_id").alias("id"), "sensor_id", "temperature")
    begun = episodes.select("episode.ts", F.lit(0).alias("rank"), F.col("episode.sample_id").alias("id"),
                            F.col("episode").alias("begun"))
    placed = ordered_scan(begun.unionByName(raised, allowMissingColumns=True), ["ts", "rank", "id"],
                          [Running("max", "begun", "episode")]).where("rank = 1")
    alerts = placed.groupBy("episode").agg(
        F.count("*").alias("alert_count"), F.count_distinct("sensor_id").alias("sensor_count"),
        F.max("temperature").alias("max_temperature"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    report = episodes.join(alerts, "episode", "left").select(
        F.col("episode.sample_id").alias("first_sample_id"), F.col("episode.ts").alias("first_ts"), "last_ts",
        "high_count", "peak_smoke", none("alert_count"), none("sensor_count"), "max_temperature")
    return write_and_read(report, f"{out_dir or run_folder(spark, 'smoke_episodes')}/report")


SMOKE_EPISODES_SQL = "WITH alerts AS (" + SMOKE_TEMPERATURE_ALERT_SQL + """
), high AS (
  SELECT DISTINCT sample_id, ts, smoke FROM smoke_samples WHERE smoke > 0.8
), opened AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 10 MINUTE, true) AS opens FROM high WINDOW w AS (ORDER BY ts, sample_id)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (ORDER BY ts, sample_id ROWS UNBOUNDED PRECEDING) AS episode FROM opened
), episodes AS (
  SELECT episode, arg_min(sample_id, (ts, sample_id)) AS first_sample_id, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) AS high_count, max(smoke) AS peak_smoke
  FROM numbered GROUP BY episode
), raised AS (
  SELECT episode, count(*) AS alert_count, count(DISTINCT sensor_id) AS sensor_count, max(temperature) AS max_temperature
  FROM alerts ASOF JOIN episodes ON alerts.ts >= episodes.first_ts GROUP BY episode
)
SELECT first_sample_id, first_ts, last_ts, high_count, peak_smoke, coalesce(alert_count, 0) AS alert_count,
       coalesce(sensor_count, 0) AS sensor_count, max_temperature
FROM episodes LEFT JOIN raised USING (episode)
"""


def _commands(spark, base_dir):
    return load(spark, base_dir, "switch_commands").where(
        F.col("duration_ms").isNotNull() & (F.col("duration_ms") > 0))


def sensor_switch_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrive while their sensor's switch is open; any command's expiry closes it."""
    intervals = gates.gate_open_intervals(_commands(spark, base_dir), "sensor_id", "ts", "duration_ms", "command_id")
    return _readings_inside(spark, base_dir, intervals)


def _readings_inside(spark, base_dir, intervals):
    """Readings in an interval of their sensor; copies are removed last, when few rows are left to shuffle."""
    readings = load(spark, base_dir, "readings", dedup=False).where(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return distinct_rows(gates.rows_inside(readings, intervals, "ts", key="sensor_id"), "reading_id")


_GATE_BASE_SQL = """
WITH c AS (
  SELECT DISTINCT ON (command_id) * FROM switch_commands WHERE duration_ms IS NOT NULL AND duration_ms > 0
), r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
)
"""

SENSOR_SWITCH_GATE_SQL = _GATE_BASE_SQL + """
, ev AS (
  SELECT sensor_id, ts AS t, 1 AS rnk, 1 AS is_open, CAST(NULL AS BIGINT) AS reading_id FROM c
  UNION ALL
  SELECT sensor_id, ts + to_milliseconds(duration_ms) AS t, 0 AS rnk, 0 AS is_open, NULL FROM c
  UNION ALL
  SELECT sensor_id, ts AS t, 2 AS rnk, NULL AS is_open, reading_id FROM r
), st AS (
  SELECT *, last_value(is_open IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY t, rnk
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
  FROM ev
)
SELECT r.reading_id, r.sensor_id, r.ts, r.temperature, r.arrival
FROM r JOIN st ON r.reading_id = st.reading_id WHERE st.rnk = 2 AND st.state = 1
"""


def sensor_switch_gate_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings inside the union of their sensor's command intervals ``[ts, ts + duration)``."""
    intervals = gates.merged_intervals(_commands(spark, base_dir), "sensor_id", "ts", "duration_ms", "command_id")
    return _readings_inside(spark, base_dir, intervals)


SENSOR_SWITCH_GATE_EXTENDED_SQL = _GATE_BASE_SQL + """
SELECT reading_id, sensor_id, ts, temperature, arrival FROM r
WHERE EXISTS (SELECT 1 FROM c WHERE c.sensor_id = r.sensor_id AND c.ts <= r.ts
              AND r.ts < c.ts + to_milliseconds(c.duration_ms))
"""


def rising_temperature_alert(spark: SparkSession, base_dir: str, delay_ms: int = 1_000) -> DataFrame:
    """Alert when a sensor's temperature has not dropped for ``delay_ms`` after rising; re-arms."""
    return timers.rising_alerts(_readings(spark, base_dir), "sensor_id", "ts", "reading_id", "temperature",
                                delay_ms, rearm=True)


def rising_temperature_alert_once(spark: SparkSession, base_dir: str, delay_ms: int = 1_000) -> DataFrame:
    """Rising-temperature alert that fires once per run of non-falling readings."""
    return timers.rising_alerts(_readings(spark, base_dir), "sensor_id", "ts", "reading_id", "temperature",
                                delay_ms, rearm=False)


def periodic_reading_count(spark: SparkSession, base_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per sensor, a count of all readings so far, reported by a timer ``delay_ms`` after it was set."""
    readings = load(spark, base_dir, "readings").where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return timers.periodic_counts(readings, "sensor_id", "ts", "reading_id", delay_ms)


def sensor_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert table: smoke-level temperature alerts and rising-temperature alerts, written together."""
    smoke = smoke_temperature_alert(spark, base_dir).select(
        F.lit("smoke").alias("kind"), "sensor_id", F.col("ts").alias("alert_ts"), "reading_id")
    rising = rising_temperature_alert(spark, base_dir).select(
        F.lit("rising").alias("kind"), "sensor_id", "alert_ts", F.lit(None).cast("bigint").alias("reading_id"))
    folder = out_dir or run_folder(spark, "sensor_alerts")
    return write_and_read(smoke.unionByName(rising), f"{folder}/alerts")


def name_co_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two inputs, one output: each sensor name twice and each account name once, nothing joined."""
    sensors = load(spark, base_dir, "sensors", ["name"], dedup=False)
    accounts = load(spark, base_dir, "accounts", ["name"], dedup=False)
    return routing.repeat_each(sensors, "name", 2).unionByName(routing.repeat_each(accounts, "name", 1))


NAME_CO_FLAT_MAP_SQL = """
SELECT name FROM sensors UNION ALL SELECT name FROM sensors UNION ALL SELECT name FROM accounts
"""
