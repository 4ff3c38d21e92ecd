"""Per-key streaming jobs: timers, gates and event sequences.

Every job is a ``KeyLogic`` run by ``in_time_order``: Spark keeps its state and timers, and
readings or events behind their key's progress go to the table ``late`` below ``out_dir``.
Results equal those of the batch jobs if ``delay_ms`` covers the disorder of the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS
from eventlens.operators.timers import periodic_chain, rising_chain
from eventlens.plans.custom import SwitchGate
from eventlens.sources.sinks import run_folder
from eventlens.streaming.io import MARKER_KEY, table_stream
from eventlens.streaming.keyed import KeyLogic, in_time_order, run_keyed, window_apply_stream


class RisingAlerts(KeyLogic):
    """An alert once a value has not dropped for ``alert_ms`` after rising."""

    memory = "previous double, due bigint, marked boolean"

    def __init__(self, alert_ms: int, rearm: bool):
        self.wait, self.rearm = int(alert_ms) * MICROS_PER_MS, rearm

    def rows(self, key, memory, rows):
        alerts, memory = rising_chain(rows["ts"], rows["temperature"].astype(float), memory or (None, None, False),
                                      self.wait, self.rearm)
        return memory, {"alert_ts": alerts}

    def due(self, memory):
        return memory[1]

    def timer(self, key, memory, now):
        previous, due, marked = memory
        return (previous, None, marked and not self.rearm), {"alert_ts": [due]}


class PeriodicCounts(KeyLogic):
    """The count of all rows so far, ``period_ms`` after a row that found no timer pending."""

    memory = "count bigint, due bigint"

    def __init__(self, period_ms: int):
        self.period = int(period_ms) * MICROS_PER_MS

    def rows(self, key, memory, rows):
        fired, memory = periodic_chain(rows["ts"], memory or (0, None), self.period)
        return memory, self._reports(fired)

    def due(self, memory):
        return memory[1]

    def timer(self, key, memory, now):
        count, due = memory
        return (count, None), self._reports([(due, count)])

    def _reports(self, fired):
        return {"fire_ts": [due for due, _ in fired], "reading_count": [int(count) for _, count in fired]}


class FailedTriples(KeyLogic):
    """Three adjacent failures within ``within_ms``; remembers the last two events."""

    memory = "login_id array<bigint>, ip array<string>, event_type array<string>, ts array<bigint>"
    names = ["login_id", "ip", "event_type", "ts"]

    def __init__(self, within_ms: int):
        self.within = int(within_ms) * MICROS_PER_MS

    def rows(self, key, memory, rows):
        before = dict(zip(self.names, memory)) if memory else {name: [] for name in self.names}
        events = {name: np.array([*before[name], *rows[name].tolist()], dtype=object) for name in self.names}
        ts, failed = events["ts"].astype("int64"), events["event_type"] == "fail"
        first = np.flatnonzero(failed[:-2] & failed[1:-1] & failed[2:] & (ts[2:] - ts[:-2] < self.within))
        found = {"first_ts": ts[first], "third_ts": ts[first + 2]}
        for i, place in enumerate(("first", "second", "third")):
            found |= {f"{place}_id": events["login_id"][first + i].astype("int64"), f"ip{i + 1}": events["ip"][first + i]}
        return tuple(events[name][-2:].tolist() for name in self.names), found


class OrderAttempts(KeyLogic):
    """The outcome of each create from its next event, or a timeout after ``within_ms``."""

    memory = "create_id bigint, create_ts bigint"

    def __init__(self, within_ms: int):
        self.within = int(within_ms) * MICROS_PER_MS

    def rows(self, key, memory, rows):
        ids, times, types = rows["event_id"], rows["ts"], rows["event_type"]
        if memory:
            ids, times = np.append(memory[0], ids), np.append(memory[1], times)
            types = np.append(np.array(["create"], dtype=object), types)
        create = np.flatnonzero(types[:-1] == "create")
        outcome = np.where(times[create + 1] - times[create] >= self.within, "timed_out",
                           np.where(types[create + 1] == "pay", "matched", "broken"))
        last = (int(ids[-1]), int(times[-1])) if types[-1] == "create" else None
        return last, self._outcomes(ids[create], times[create], outcome)

    def due(self, memory):
        return memory[1] + self.within

    def timer(self, key, memory, now):
        return None, self._outcomes([memory[0]], [memory[1]], ["timed_out"])

    def _outcomes(self, ids, times, outcomes):
        return {"create_id": ids, "create_ts": times, "outcome": outcomes}


def _over_table(spark, out, arriving, condition, key, order, delay_ms, logic, results, table, finish) -> DataFrame:
    """Run ``logic`` over the rows of one streamed table that meet ``condition``."""
    def build(markers: DataFrame) -> DataFrame:
        rows = arriving.unionByName(markers).where(condition)
        return in_time_order(rows, [key], "ts", [order], delay_ms, logic, results)

    return run_keyed(spark, out, build, table, "ts", key, finish)


def rising_alert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, alert_ms: int = 1_000,
                        delay_ms: int = 600_000, rearm: bool = True,
                        max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Rising-temperature alerts on a reading stream; timers fire as the watermark reaches them."""
    return _over_table(
        spark, out_dir or run_folder(spark, "rising_alert_stream"),
        table_stream(spark, base_dir, "readings", max_files_per_trigger),
        "sensor_id is not null and ts is not null and temperature is not null", "sensor_id", "reading_id", delay_ms,
        RisingAlerts(alert_ms, rearm), "sensor_id string, alert_ts timestamp", "readings", finish)


def periodic_reading_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  period_ms: int = 5_000, delay_ms: int = 600_000,
                                  max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Per-sensor periodic counts on a reading stream, timers fired by the watermark."""
    return _over_table(
        spark, out_dir or run_folder(spark, "periodic_reading_count_stream"),
        table_stream(spark, base_dir, "readings", max_files_per_trigger),
        "sensor_id is not null and ts is not null", "sensor_id", "reading_id", delay_ms,
        PeriodicCounts(period_ms), "sensor_id string, fire_ts timestamp, reading_count bigint", "readings", finish)


TRIPLES = ("user_id string, first_id bigint, second_id bigint, third_id bigint, ip1 string, ip2 string, ip3 string, "
           "first_ts timestamp, third_ts timestamp")


def failed_login_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, within_ms: int = 5_000,
                        delay_ms: int = 600_000, max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Three adjacent failed logins within ``within_ms`` on a login-event stream."""
    return _over_table(
        spark, out_dir or run_folder(spark, "failed_login_stream"),
        table_stream(spark, base_dir, "login_events", max_files_per_trigger), "ts is not null", "user_id", "login_id",
        delay_ms, FailedTriples(within_ms), TRIPLES, "login_events", finish)


def failed_login_repeats_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, within_ms: int = 5_000,
                                delay_ms: int = 30 * 86_400_000, max_files_per_trigger: int | None = None,
                                finish: bool = True) -> DataFrame:
    """Three successive failures of a user within ``within_ms``, whatever else lies between them, on a stream.

    ``delay_ms`` must cover the disorder of the events. The default takes up to a month, and a user's failures
    stay in the state for as long.
    """
    matches = _over_table(
        spark, out_dir or run_folder(spark, "failed_login_repeats_stream"),
        table_stream(spark, base_dir, "login_events", max_files_per_trigger),
        f"event_type = 'fail' or user_id = '{MARKER_KEY}'", "user_id", "login_id",
        delay_ms, FailedTriples(within_ms), TRIPLES, "login_events", finish)
    return matches.select("user_id", "first_id", F.array("first_id", "second_id", "third_id").alias("login_ids"),
                          "first_ts", F.col("third_ts").alias("last_ts"))


def order_timeout_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, within_ms: int = 5_000,
                         delay_ms: int = 600_000, max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Every order create classified on a stream; timeouts are fired by event-time timers."""
    return _over_table(
        spark, out_dir or run_folder(spark, "order_timeout_stream"),
        table_stream(spark, base_dir, "order_events", max_files_per_trigger), "ts is not null", "order_id", "event_id",
        delay_ms, OrderAttempts(within_ms), "order_id string, create_id bigint, create_ts timestamp, outcome string",
        "order_events", finish)


class GateLogic(KeyLogic):
    """Passes readings (rank 2) while a command (rank 1) has the gate open."""

    memory = "opened bigint, closed bigint, pending array<bigint>"

    def rows(self, key, memory, rows):
        gate = SwitchGate(*(memory or ()))
        passed = gate.process(pd.DataFrame(rows).rename(columns={"ts": "_t", "rank": "_rank"})).rename(
            columns={"_t": "ts", "id": "reading_id"})
        return gate.state(), passed


def commands_and_readings(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None):
    """Switch commands (rank 1) and readings (rank 2) as one stream; takes the end markers of the readings."""
    commands = (
        table_stream(spark, base_dir, "switch_commands", max_files_per_trigger).where("duration_ms > 0")
        .select("sensor_id", "ts", F.lit(1).alias("rank"), F.col("command_id").alias("id"), "duration_ms",
                F.lit(None).cast("double").alias("temperature"), F.col("ts").alias("arrival")))
    arriving = table_stream(spark, base_dir, "readings", max_files_per_trigger)

    def both(markers: DataFrame) -> DataFrame:
        readings = arriving.unionByName(markers).where("sensor_id is not null and ts is not null").select(
            "sensor_id", "ts", F.lit(2).alias("rank"), F.col("reading_id").alias("id"),
            F.lit(0).cast("bigint").alias("duration_ms"), "temperature", "arrival")
        return commands.unionByName(readings)

    return both


def sensor_switch_gate_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              delay_ms: int = 600_000, max_files_per_trigger: int | None = None,
                              finish: bool = True) -> DataFrame:
    """Gate a reading stream by a second stream of switch commands; expiries close gates."""
    both = commands_and_readings(spark, base_dir, max_files_per_trigger)
    return run_keyed(
        spark, out_dir or run_folder(spark, "sensor_switch_gate_stream"),
        lambda markers: in_time_order(
            both(markers), ["sensor_id"], "ts", ["rank", "id"], delay_ms, GateLogic(),
            "reading_id bigint, sensor_id string, ts timestamp, temperature double, arrival timestamp"),
        "readings", "ts", "sensor_id", finish)


class CommandYields(KeyLogic):
    """Counts the readings (rank 2) during each command (rank 1) and reports the command when it expires."""

    memory = ("command_id array<bigint>, ts array<bigint>, expires array<bigint>, reading_count array<bigint>, "
              "first_reading_ts array<bigint>")
    names = ["command_id", "ts", "expires", "reading_count", "first_reading_ts"]

    def rows(self, key, memory, rows):
        is_command = rows["rank"] == 1
        readings = rows["ts"][~is_command]
        if memory is None and not is_command.any():
            return None, None
        begun = pd.DataFrame(rows)[is_command]
        commands = pd.concat([self._running(memory), pd.DataFrame({
            "command_id": begun["id"], "ts": begun["ts"], "expires": begun["ts"] + begun["duration_ms"] * MICROS_PER_MS,
            "reading_count": 0, "first_reading_ts": None})], ignore_index=True)
        first, after = (np.searchsorted(readings, commands[name].to_numpy("int64")) for name in ("ts", "expires"))
        opening = (after > first) & (commands["reading_count"] == 0).to_numpy()
        commands["reading_count"] += after - first
        commands.loc[opening, "first_reading_ts"] = readings[first[opening]]
        return self._kept(commands), None

    def due(self, memory):
        return min(memory[2])

    def timer(self, key, memory, now):
        commands = self._running(memory)
        over = commands["expires"] <= now
        return self._kept(commands[~over]), commands[over]

    def _running(self, memory):
        return pd.DataFrame(dict(zip(self.names, memory or [[]] * len(self.names))), dtype=object).astype(
            dict.fromkeys(self.names[:4], "int64"))

    def _kept(self, commands):
        return tuple(commands[name].tolist() for name in self.names) if len(commands) else None


def command_yield_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         delay_ms: int = 600_000, max_files_per_trigger: int | None = None,
                         finish: bool = True) -> DataFrame:
    """What each switch command's sensor sent until the command expired, reported as the watermark passes that time."""
    both = commands_and_readings(spark, base_dir, max_files_per_trigger)
    return run_keyed(
        spark, out_dir or run_folder(spark, "command_yield_stream"),
        lambda markers: in_time_order(
            both(markers), ["sensor_id"], "ts", ["rank", "id"], delay_ms, CommandYields(),
            "command_id bigint, sensor_id string, ts timestamp, reading_count bigint, first_reading_ts timestamp"),
        "readings", "ts", "sensor_id", finish)


# The same result as command_yield_stream if no row is late
COMMAND_YIELD_STREAM_SQL = """
WITH commands AS (SELECT DISTINCT command_id, sensor_id, ts, duration_ms FROM switch_commands WHERE duration_ms > 0),
     heard AS (SELECT DISTINCT reading_id, sensor_id, ts FROM readings)
SELECT c.command_id, c.sensor_id, c.ts, count(r.ts) AS reading_count, min(r.ts) AS first_reading_ts
FROM commands c LEFT JOIN heard r
  ON r.sensor_id = c.sensor_id AND r.ts >= c.ts AND r.ts < c.ts + to_milliseconds(c.duration_ms)
GROUP BY ALL
"""


def spikes(sensor_id: str, start: int, end: int, readings: dict[str, np.ndarray], threshold: float = 1.0) -> dict | None:
    """Readings more than ``threshold`` away from the median of their window."""
    temperatures = readings["temperature"]
    if len(temperatures) == 1:
        return None
    ranked, middle = np.sort(temperatures), len(temperatures) // 2
    median = ranked[middle] if len(ranked) % 2 else (ranked[middle - 1] + ranked[middle]) / 2
    deviation = np.round(temperatures - median, 6)
    found = np.abs(deviation) > threshold
    if not found.any():
        return None
    return {name: readings[name][found] for name in ("reading_id", "ts", "temperature")} | {
        "window_start": np.full(found.sum(), start), "median_temperature": np.full(found.sum(), median),
        "deviation": deviation[found]}


def temperature_spikes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, size_ms: int = 5_000,
                              delay_ms: int = 600_000, max_files_per_trigger: int | None = None,
                              finish: bool = True, function=spikes) -> DataFrame:
    """Readings that stand out from the others of their sensor and event-time window, found by a window function."""
    arriving = table_stream(spark, base_dir, "readings", max_files_per_trigger)

    def build(markers: DataFrame) -> DataFrame:
        readings = arriving.unionByName(markers).where(
            "sensor_id is not null and ts is not null and temperature is not null and not isnan(temperature)")
        return window_apply_stream(
            readings.drop("arrival"), "sensor_id", "ts", ["reading_id"], size_ms, delay_ms, function,
            "reading_id bigint, sensor_id string, ts timestamp, temperature double, window_start timestamp, "
            "median_temperature double, deviation double")

    return run_keyed(spark, out_dir or run_folder(spark, "temperature_spikes_stream"), build, "readings", "ts",
                     "sensor_id", finish)


# The same result as temperature_spikes_stream if no row is late
TEMPERATURE_SPIKES_STREAM_SQL = """
WITH heard AS (
    SELECT DISTINCT reading_id, sensor_id, ts, temperature, time_bucket(INTERVAL 5 SECOND, ts) AS window_start
    FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
), compared AS (
    SELECT *, median(temperature) OVER (PARTITION BY sensor_id, window_start) AS median_temperature FROM heard
)
SELECT *, round(temperature - median_temperature, 6) AS deviation FROM compared
WHERE abs(round(temperature - median_temperature, 6)) > 1
"""
