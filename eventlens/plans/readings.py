"""Jobs over the temperature feed (``readings``).

Readings carry ``reading_id, sensor_id, ts, temperature, arrival``; repeated
deliveries of one ``reading_id`` are copies and count once. Arrival order is
``(arrival, reading_id)``. Each job is a function of ``(spark, base_dir)``.
The ``*_SQL`` constants state the same results in plain SQL over the tables as
views, and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS
from eventlens.operators import routing, running, watermarks, windows
from eventlens.operators.udfs import rich_map
from eventlens.sources.sinks import run_folder, write_and_read, write_table
from eventlens.sources.tables import load

ARRIVAL_ORDER = ["arrival", "reading_id"]
WINDOW_MS = 5_000
COLD_BELOW = 32.0
HUB_SENSOR = "sn-hub-0001"


def readings(spark: SparkSession, base_dir: str, *required: str, columns=None) -> DataFrame:
    """Readings with each id once and ``required`` columns not null."""
    df = load(spark, base_dir, "readings", columns)
    for c in required:
        df = df.where(F.col(c).isNotNull())
    return df


# ---------------------------------------------------------------------------
# Projections and filters

def sensor_id_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading mapped to its sensor id; equal ids from different readings all stay."""
    return readings(spark, base_dir, columns=["reading_id", "sensor_id"]).select("sensor_id")


SENSOR_ID_PROJECTION_SQL = """
SELECT sensor_id FROM (SELECT DISTINCT ON (reading_id) reading_id, sensor_id FROM readings)
"""


def positive_temperature_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings strictly above zero degrees; zero, negative and null temperatures drop out."""
    return readings(spark, base_dir).where(F.col("temperature") > 0)


POSITIVE_TEMPERATURE_FILTER_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, temperature, arrival
FROM readings WHERE temperature > 0
"""


def single_sensor_filter(spark: SparkSession, base_dir: str, sensor_id: str = HUB_SENSOR) -> DataFrame:
    """Readings of one sensor, compared exactly (case and spaces matter)."""
    return readings(spark, base_dir).where(F.col("sensor_id") == F.lit(sensor_id))


SINGLE_SENSOR_FILTER_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, temperature, arrival
FROM readings WHERE sensor_id = 'sn-hub-0001'
"""


def cold_side_output(df: DataFrame, below: float = COLD_BELOW):
    """``(main, side)``: every reading, and a message for each one strictly below ``below``."""
    message = F.concat(F.lit("cold reading from sensor "), F.coalesce(F.col("sensor_id"), F.lit("(none)")))
    return routing.side_output(df, F.col("temperature") < F.lit(float(below)), message,
                               ["reading_id", "sensor_id", "ts", "temperature"])


def cold_reading_side_output(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all readings to a main table and cold-reading messages to a side table.

    Returns the side table. Null temperature is not cold. The side table is
    derived from the written main table, so the input is de-duplicated once.
    """
    out = out_dir or run_folder(spark, "cold_reading_side_output")
    write_table(readings(spark, base_dir), f"{out}/main")
    _, side = cold_side_output(spark.read.parquet(f"{out}/main"))
    return write_and_read(side, f"{out}/side")


COLD_READING_SIDE_OUTPUT_SQL = """
SELECT reading_id, sensor_id, ts, temperature,
       'cold reading from sensor ' || coalesce(sensor_id, '(none)') AS message
FROM (SELECT DISTINCT ON (reading_id) * FROM readings) WHERE temperature < 32
"""


def add_one_per_task(df: DataFrame) -> DataFrame:
    """``temperature + 1`` per reading, through a map with per-task set-up and tear-down."""
    def opened():
        return {"rows": 0}

    def add_one(pdf, context):
        context["rows"] += len(pdf)
        return pdf.assign(temperature_plus_one=pdf["temperature"] + 1.0)[["reading_id", "temperature_plus_one"]]

    def closed(context):
        context.clear()

    return rich_map(df.select("reading_id", "temperature"), add_one,
                    "reading_id long, temperature_plus_one double", opened, closed)


def rich_map_add_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's temperature plus one (null stays null), computed batch-wise per task."""
    return add_one_per_task(readings(spark, base_dir, columns=["reading_id", "temperature"]))


RICH_MAP_ADD_ONE_SQL = """
SELECT reading_id, temperature + 1 AS temperature_plus_one
FROM (SELECT DISTINCT ON (reading_id) reading_id, temperature FROM readings)
"""


# ---------------------------------------------------------------------------
# Processing-time tumbling windows (clock = arrival)

def _window_readings(spark, base_dir):
    return readings(spark, base_dir, "sensor_id", "ts", "temperature")


def window_min_temperature(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Lowest temperature per sensor and arrival window, stamped with the window's first reading's ts."""
    return windows.window_aggregate(
        _window_readings(spark, base_dir), "sensor_id", "arrival", size_ms,
        F.min("temperature").alias("min_temperature"),
        windows.first_in_order("ts", *ARRIVAL_ORDER).alias("first_ts"))


_WINDOW_BASE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
), w AS (
  SELECT *, epoch_us(arrival) - (epoch_us(arrival) % 5000000) AS wus FROM r
)
"""

WINDOW_MIN_TEMPERATURE_SQL = _WINDOW_BASE_SQL + """
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       min(temperature) AS min_temperature,
       first(ts ORDER BY arrival, reading_id) AS first_ts
FROM w GROUP BY sensor_id, wus
"""


def window_avg_temperature(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Mean temperature and reading count per sensor and arrival window."""
    return windows.window_aggregate(
        _window_readings(spark, base_dir), "sensor_id", "arrival", size_ms,
        windows.exact_mean("temperature").alias("avg_temperature"),
        F.count(F.lit(1)).alias("reading_count"))


WINDOW_AVG_TEMPERATURE_SQL = _WINDOW_BASE_SQL + """
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS avg_temperature,
       count(*) AS reading_count
FROM w GROUP BY sensor_id, wus
"""


def window_min_max_temperature(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """True lowest and highest temperature with the bounds, per sensor and arrival window."""
    return windows.window_aggregate(
        _window_readings(spark, base_dir), "sensor_id", "arrival", size_ms,
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))


WINDOW_MIN_MAX_TEMPERATURE_SQL = _WINDOW_BASE_SQL + """
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM w GROUP BY sensor_id, wus
"""


def window_min_max_labelled(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window extremes per sensor, with the bounds as a ``start:<ms>,end:<ms>`` label."""
    df = window_min_max_temperature(spark, base_dir, size_ms)
    return windows.labelled(df).select("sensor_id", "window_label", "min_temperature", "max_temperature")


WINDOW_MIN_MAX_LABELLED_SQL = _WINDOW_BASE_SQL + """
SELECT sensor_id,
       'start:' || CAST(wus // 1000 AS VARCHAR) || ',end:' || CAST((wus + 5000000) // 1000 AS VARCHAR)
         AS window_label,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM w GROUP BY sensor_id, wus
"""


# ---------------------------------------------------------------------------
# Keyed running aggregates in arrival order

def _running_readings(spark, base_dir):
    return readings(spark, base_dir, "sensor_id", "ts", "temperature")


def running_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, its sensor's highest temperature so far and the first reading's ts."""
    df = running.running_fold(_running_readings(spark, base_dir), "sensor_id", ARRIVAL_ORDER,
                              {"ts": "first", "temperature": "max"})
    return df.select("reading_id", "sensor_id", "first_ts", F.col("max_temperature"))


RUNNING_MAX_TEMPERATURE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
)
SELECT reading_id, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id) AS first_ts,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM r
"""


def running_reduce_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-by-field running fold per sensor: first timestamp and maximum temperature."""
    return running_max_temperature(spark, base_dir)


RUNNING_REDUCE_READING_SQL = RUNNING_MAX_TEMPERATURE_SQL


def running_max_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each reading, the whole reading holding its sensor's highest temperature so far.

    A tie keeps the earlier reading in arrival order.
    """
    df = running.running_argmax(_running_readings(spark, base_dir), "sensor_id", ARRIVAL_ORDER, "temperature",
                                {"max_reading_id": "reading_id", "max_ts": "ts",
                                 "max_temperature": "temperature"})
    return df.select("reading_id", "sensor_id", "max_reading_id", "max_ts", "max_temperature")


RUNNING_MAX_READING_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
), best AS (
  SELECT reading_id, sensor_id,
         max({'t': temperature, 'a': -epoch_us(arrival), 'i': -reading_id, 'id': reading_id, 'ts': ts})
           OVER (PARTITION BY sensor_id ORDER BY arrival, reading_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM r
)
SELECT reading_id, sensor_id, b.id AS max_reading_id, b.ts AS max_ts, b.t AS max_temperature FROM best
"""


def sensor_max_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: highest temperature, first reading's ts in arrival order, and reading count."""
    df = running.final_max_with_first(_running_readings(spark, base_dir), "sensor_id", "temperature", "ts",
                                      ARRIVAL_ORDER)
    return df.select("sensor_id", "max_temperature", "first_ts", F.col("row_count").alias("reading_count"))


SENSOR_MAX_FINAL_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM readings
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
)
SELECT sensor_id, max(temperature) AS max_temperature,
       first(ts ORDER BY arrival, reading_id) AS first_ts, count(*) AS reading_count
FROM r GROUP BY sensor_id
"""


# ---------------------------------------------------------------------------
# Watermarks and late data (watermark over all sensors, in arrival order)

def watermark_trace(spark: SparkSession, base_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """The watermark each reading meets, with a ``delay_ms`` out-of-orderness allowance."""
    df = readings(spark, base_dir, "ts", columns=["reading_id", "sensor_id", "ts", "arrival"])
    return watermarks.with_watermark(df, "ts", ARRIVAL_ORDER, delay_ms) \
        .select("reading_id", "sensor_id", "ts", "arrival", "watermark")


_WATERMARK_BASE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE ts IS NOT NULL),
m AS (
  SELECT *, max(ts) OVER (ORDER BY arrival, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM r
)
"""

WATERMARK_TRACE_SQL = _WATERMARK_BASE_SQL + """
SELECT reading_id, sensor_id, ts, arrival, max_before - INTERVAL 10001 MILLISECOND AS watermark FROM m
"""


def late_rows(spark: SparkSession, base_dir: str, delay_ms: int = 0) -> DataFrame:
    """Readings with their watermark and a ``late`` flag (own ts strictly behind the watermark)."""
    df = readings(spark, base_dir, "ts")
    wm = watermarks.with_watermark(df, "ts", ARRIVAL_ORDER, delay_ms)
    return wm.withColumn("late", watermarks.row_is_late("ts", "watermark"))


def late_row_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag readings behind the watermark; late ones form a side table, the rest the main table.

    The flagged readings are written once, partitioned by ``late``: the
    ``late=false`` folder is the main table and ``late=true`` the side table.
    """
    flagged = late_rows(spark, base_dir)
    out = out_dir or run_folder(spark, "late_row_split")
    cols = ["reading_id", "sensor_id", "ts", "temperature", "arrival", "late"]
    flagged.select(*cols).write.partitionBy("late").parquet(f"{out}/readings")
    written = spark.read.parquet(f"{out}/readings").withColumn("late", F.col("late").cast("boolean"))
    return written.select("reading_id", "sensor_id", "ts", "arrival", "late")


LATE_ROW_SPLIT_SQL = _WATERMARK_BASE_SQL + """
SELECT reading_id, sensor_id, ts, arrival,
       coalesce(ts < max_before - INTERVAL 1 MILLISECOND, false) AS late FROM m
"""


def reading_disorder_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, how many arrived behind the watermark, and the worst lag in ms."""
    flagged = late_rows(spark, base_dir)
    behind_ms = F.floor((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(MICROS_PER_MS)).cast("bigint")
    return (flagged.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.count(F.when(F.col("late"), 1)).alias("late_count"),
                 F.max(F.when(F.col("late"), behind_ms)).alias("max_behind_ms")))


READING_DISORDER_AUDIT_SQL = _WATERMARK_BASE_SQL + """
, f AS (
  SELECT *, max_before - INTERVAL 1 MILLISECOND AS wm,
         coalesce(ts < max_before - INTERVAL 1 MILLISECOND, false) AS late FROM m
)
SELECT sensor_id, count(*) AS reading_count, count(*) FILTER (WHERE late) AS late_count,
       max(CASE WHEN late THEN (epoch_us(wm) - epoch_us(ts)) // 1000 END) AS max_behind_ms
FROM f WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def _window_lateness(spark, base_dir, size_ms=WINDOW_MS):
    df = readings(spark, base_dir, "sensor_id", "ts")
    wm = watermarks.with_watermark(df, "ts", ARRIVAL_ORDER, 0)
    return (windows.with_window(wm, "ts", size_ms)
            .withColumn("late", watermarks.window_is_closed("ts", size_ms, "watermark")))


def late_window_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time readings counted per sensor and event-time window; readings of closed windows set aside.

    The flagged readings are written once, partitioned by ``late`` (the
    ``late=true`` folder is the side table of late readings, unchanged); the
    window counts are built from the on-time folder and written as a table,
    which is returned.
    """
    flagged = _window_lateness(spark, base_dir)
    out = out_dir or run_folder(spark, "late_window_split")
    flagged.select("reading_id", "sensor_id", "ts", "temperature", "arrival", "late") \
        .write.partitionBy("late").parquet(f"{out}/readings")
    on_time = spark.read.parquet(f"{out}/readings").where(~F.col("late").cast("boolean"))
    counts = windows.window_aggregate(on_time, "sensor_id", "ts", WINDOW_MS, F.count(F.lit(1)).alias("reading_count"))
    return write_and_read(counts, f"{out}/counts")


_WINDOW_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL),
m AS (
  SELECT *, max(ts) OVER (ORDER BY arrival, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MILLISECOND AS wm,
         epoch_us(ts) - (epoch_us(ts) % 5000000) AS wus
  FROM r
), f AS (
  SELECT *, coalesce(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000 - 1000) <= wm,
                     false) AS late
  FROM m
)
"""

LATE_WINDOW_SPLIT_SQL = _WINDOW_LATENESS_SQL + """
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       count(*) AS reading_count
FROM f WHERE NOT late GROUP BY sensor_id, wus
"""


def sensor_window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and event-time window: on-time and late counts, and on-time temperature statistics."""
    flagged = _window_lateness(spark, base_dir)
    on_temp = F.when(~F.col("late"), F.col("temperature"))
    return flagged.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.when(~F.col("late"), 1)).alias("on_time_count"),
        F.count(F.when(F.col("late"), 1)).alias("late_count"),
        F.min(on_temp).alias("min_temperature"),
        F.max(on_temp).alias("max_temperature"),
        windows.exact_mean(on_temp).alias("avg_temperature"))


SENSOR_WINDOW_REPORT_SQL = _WINDOW_LATENESS_SQL + """
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       count(*) FILTER (WHERE NOT late) AS on_time_count,
       count(*) FILTER (WHERE late) AS late_count,
       min(temperature) FILTER (WHERE NOT late) AS min_temperature,
       max(temperature) FILTER (WHERE NOT late) AS max_temperature,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) FILTER (WHERE NOT late) AS DOUBLE)
         / count(temperature) FILTER (WHERE NOT late) AS avg_temperature
FROM f GROUP BY sensor_id, wus
"""


def late_window_updates(spark: SparkSession, base_dir: str, size_ms: int = WINDOW_MS,
                        delay_ms: int = 5_000, lateness_ms: int = 5_000) -> DataFrame:
    """Per-sensor event-time window counts that fire on close and again for each allowed late reading."""
    df = readings(spark, base_dir, "sensor_id", "ts", columns=["reading_id", "sensor_id", "ts", "arrival"])
    fired = watermarks.window_firings(df, "sensor_id", "ts", ARRIVAL_ORDER, size_ms, delay_ms, lateness_ms)
    return fired.select("sensor_id", "window_start", "window_end", "firing", "label", "reading_count")


LATE_WINDOW_UPDATES_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL),
m AS (
  SELECT *, epoch_us(max(ts) OVER (ORDER BY arrival, reading_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5001000 AS wm,
         epoch_us(ts) - (epoch_us(ts) % 5000000) AS wus
  FROM r
), kept AS (
  SELECT *, (wm IS NULL OR wm < wus + 5000000 - 1000) AS on_time,
         row_number() OVER (PARTITION BY sensor_id, wus ORDER BY arrival, reading_id) AS i
  FROM m WHERE wm IS NULL OR wm < wus + 5000000 - 1000 + 5000000
), late_rank AS (
  SELECT *, sum(CASE WHEN NOT on_time AND i >= 2 THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id, wus ORDER BY arrival, reading_id) AS late_upto
  FROM kept
)
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       1 AS firing, 'first' AS label,
       greatest(1, count(*) FILTER (WHERE on_time)) AS reading_count
FROM late_rank GROUP BY sensor_id, wus
UNION ALL
SELECT sensor_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       CAST(1 + late_upto AS INTEGER) AS firing, 'update result' AS label, i AS reading_count
FROM late_rank WHERE NOT on_time AND i >= 2
"""
