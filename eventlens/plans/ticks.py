"""Jobs over raw gateway tick lines (``tick_lines``).

A tick line is ``"<key> <epoch seconds>"``. It splits on single spaces with
trailing empty pieces removed; piece 0 is the key as is, piece 1 must be an
optionally signed decimal integer that fits 64 bits, and further pieces are
ignored. Other lines are bad and go to a quarantine table. Arrival order is
``(arrival, line_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_pieces, strict_long
from eventlens.functions.time import plus_ms
from eventlens.operators import watermarks, windows
from eventlens.sources.sinks import run_folder, write_and_read, write_table
from eventlens.sources.tables import load

ARRIVAL_ORDER = ["arrival", "line_id"]
# Largest |seconds| whose microseconds fit a 64-bit timestamp.
MAX_ABS_SECONDS = 9_223_372_036_854


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Add ``key``, ``seconds``, ``ts`` and a ``good`` flag to raw tick lines."""
    pieces = split_pieces("value")
    seconds = strict_long(F.get(pieces, 1))
    parsed = (lines.withColumn("_pieces", pieces)
              .withColumn("key", F.get(F.col("_pieces"), 0))
              .withColumn("seconds", F.when(F.size("_pieces") >= 2, seconds)))
    good = F.col("seconds").isNotNull() & F.col("seconds").between(-MAX_ABS_SECONDS, MAX_ABS_SECONDS)
    return (parsed.withColumn("good", F.coalesce(good, F.lit(False)))
            .withColumn("ts", F.when(F.col("good"), F.timestamp_seconds(F.col("seconds"))))
            .drop("_pieces"))


def good_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed good tick lines: ``line_id, source, arrival, key, ts``."""
    parsed = parse_ticks(load(spark, base_dir, "tick_lines"))
    return parsed.where("good").select("line_id", "source", "arrival", "key", "ts")


def tick_line_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse tick lines into keyed event-time ticks; write bad lines to a quarantine table.

    Returns the table of parsed ticks.
    """
    parsed = parse_ticks(load(spark, base_dir, "tick_lines"))
    out = out_dir or run_folder(spark, "tick_line_parse")
    write_table(parsed.where(~F.col("good")).select("line_id", "source", "arrival", "value"),
                f"{out}/quarantine")
    return write_and_read(parsed.where("good").select("line_id", "source", "arrival", "key", "ts"),
                          f"{out}/ticks")


_GOOD_TICKS_SQL = """
WITH p AS (
  SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS raw FROM tick_lines
), q AS (
  SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
                 ELSE raw END AS pieces
  FROM p
), g AS (
  SELECT line_id, source, arrival, pieces[1] AS key,
         CASE WHEN len(pieces) >= 2 AND regexp_full_match(pieces[2], '[+-]?[0-9]+')
              THEN TRY_CAST(pieces[2] AS BIGINT) END AS seconds
  FROM q
), good AS (
  SELECT line_id, source, arrival, key,
         TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(seconds * 1000000) AS ts
  FROM g WHERE seconds IS NOT NULL
)
"""

TICK_LINE_PARSE_SQL = _GOOD_TICKS_SQL + "SELECT line_id, source, arrival, key, ts FROM good"


def tick_source_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of the two gateways' parsed tick streams; duplicates stay."""
    ticks = good_ticks(spark, base_dir).select("line_id", "source", "key", "ts")
    return ticks.where(F.col("source") == "gw-a").unionByName(ticks.where(F.col("source") == "gw-b"))


TICK_SOURCE_UNION_SQL = _GOOD_TICKS_SQL + """
SELECT line_id, source, key, ts FROM good WHERE source = 'gw-a'
UNION ALL
SELECT line_id, source, key, ts FROM good WHERE source = 'gw-b'
"""


def event_time_followup(spark: SparkSession, base_dir: str, offset_ms: int = 10_000) -> DataFrame:
    """One follow-up per key and time ``ts + offset``; requests for the same key and time merge.

    A tick whose follow-up lies beyond the last time that a timestamp can hold gets none.
    """
    ticks = good_ticks(spark, base_dir)
    return ticks.select("key", plus_ms("ts", offset_ms).alias("fire_ts")).where("fire_ts is not null").distinct()


EVENT_TIME_FOLLOWUP_SQL = _GOOD_TICKS_SQL + """
SELECT DISTINCT key, ts + INTERVAL 10 SECOND AS fire_ts FROM good
"""


def processing_time_followup(spark: SparkSession, base_dir: str, offset_ms: int = 10_000) -> DataFrame:
    """One follow-up per key and time ``arrival + offset``, clocked by arrival."""
    ticks = good_ticks(spark, base_dir)
    return ticks.select("key", plus_ms("arrival", offset_ms).alias("fire_ts")).distinct()


PROCESSING_TIME_FOLLOWUP_SQL = _GOOD_TICKS_SQL + """
SELECT DISTINCT key, arrival + INTERVAL 10 SECOND AS fire_ts FROM good
"""


def tick_window_count(spark: SparkSession, base_dir: str, size_ms: int = 5_000,
                      delay_ms: int = 5_000) -> DataFrame:
    """Ticks per key and event-time window, dropping rows whose window closed under the watermark.

    Windows whose bounds no timestamp can hold are left out.
    """
    ticks = good_ticks(spark, base_dir)
    wm = watermarks.with_watermark(ticks, "ts", ARRIVAL_ORDER, delay_ms)
    kept = wm.where(~watermarks.window_is_closed("ts", size_ms, "watermark"))
    counts = windows.window_aggregate(kept, "key", "ts", size_ms, F.count(F.lit(1)).alias("tick_count"))
    return counts.where("window_start is not null and window_end is not null")


TICK_WINDOW_COUNT_SQL = _GOOD_TICKS_SQL + """
, m AS (
  SELECT *, epoch_us(max(ts) OVER (ORDER BY arrival, line_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5001000 AS wm,
         epoch_us(ts) - (epoch_us(ts) % 5000000) AS wus
  FROM good
)
SELECT key,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(wus + 5000000) AS window_end,
       count(*) AS tick_count
FROM m WHERE wm IS NULL OR wus + 5000000 - 1000 > wm
GROUP BY key, wus
"""


def union_watermark_trace(spark: SparkSession, base_dir: str, delay_ms: int = 0) -> DataFrame:
    """Per good tick line, the watermark of the two-gateway union: the smaller gateway watermark."""
    ticks = good_ticks(spark, base_dir)
    traced = watermarks.with_source_watermarks(ticks, "ts", ARRIVAL_ORDER, "source", ["gw-a", "gw-b"], delay_ms)
    return traced.select("line_id", "source", "key", "ts", "watermark")


UNION_WATERMARK_TRACE_SQL = _GOOD_TICKS_SQL + """
, m AS (
  SELECT *,
    max(CASE WHEN source = 'gw-a' THEN ts END) OVER (ORDER BY arrival, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ma,
    max(CASE WHEN source = 'gw-b' THEN ts END) OVER (ORDER BY arrival, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM good
)
SELECT line_id, source, key, ts,
       CASE WHEN ma IS NULL OR mb IS NULL THEN NULL
            ELSE least(ma, mb) - INTERVAL 1 MILLISECOND END AS watermark
FROM m
"""
