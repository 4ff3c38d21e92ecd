"""Streams in which a micro-batch continues from what the one before has left.

``run_carrying`` gives every micro-batch the state its predecessor wrote, and
writes its outputs and its own state to folders named after it. A micro-batch
that is repeated after a failure so finds the same state and rewrites the same rows.
Within a micro-batch, rows are judged one by one in order of arrival. The results
therefore equal those of the batch jobs for any cut of the input in which
earlier micro-batches hold the earlier arrivals.

Copies of a reading are recognised by its id across micro-batches. The ids seen are kept as a table, as a state store
takes far longer to look up every row and holds all ids in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.time import plus_ms
from eventlens.operators import joins, watermarks, windows
from eventlens.operators.scan import Running, ordered_scan
from eventlens.plans.readings import ARRIVAL_ORDER
from eventlens.plans.ticks import UNION_WATERMARK_TRACE_SQL, parse_ticks
from eventlens.sources.sinks import run_folder
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.io import read_batches, run_to_end, table_stream

Step = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def run_carrying(spark: SparkSession, stream: DataFrame, out: str, state_schema: str, step: Step,
                 once: Sequence[str] = ()) -> None:
    """Run ``step(batch, state)`` over each micro-batch of what is available.

    ``step`` returns the tables to write under ``out``; the one named ``state`` goes to the next micro-batch.
    Rows that agree in the columns ``once`` are copies and reach ``step`` once, also if they come in several micro-batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = (spark.read.schema(state_schema).parquet(f"{out}/state/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], state_schema))
        rows = _first_seen(spark, batch, batch_id, f"{out}/seen", once) if once else batch
        rows.persist()
        try:
            for name, table in step(rows, before).items():
                table.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
            if once:
                rows.select(*once).write.mode("overwrite").parquet(f"{out}/seen/batch_id={batch_id}")
        finally:
            rows.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint"))


def _first_seen(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, once: Sequence[str]) -> DataFrame:
    """The rows of a micro-batch without copies of each other or of rows in earlier ones.

    Of the table of what was seen, only the part in the range of this micro-batch is read.
    """
    # grouping by fractions would turn -0.0 into 0.0
    fractions = [name for name, kind in batch.dtypes if kind == "double"]
    rows = batch.groupBy(*(name for name in batch.columns if name not in fractions)).agg(
        F.count("*"), *(F.first(name).alias(name) for name in fractions)).select(*batch.columns)
    if not batch_id:
        return rows
    first = F.col(once[0])
    lowest, highest = batch.agg(F.min(first), F.max(first)).first()
    seen = read_batches(spark, folder).where((F.col("batch_id") < batch_id) & (
        first.isNull() | first.between(F.lit(lowest), F.lit(highest)))).select(*(F.col(c).alias(f"seen_{c}") for c in once))
    is_copy = reduce(and_, (F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in once))
    return rows.join(seen, is_copy, "left_anti")


def last_state(spark: SparkSession, out: str) -> DataFrame:
    """The state after the last micro-batch, which must hold at least one row."""
    states = spark.read.parquet(f"{out}/state")
    return states.where(F.col("batch_id") == states.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def _latest(*tables: DataFrame) -> int | None:
    """The largest value of the first columns, which are timestamps, in microseconds."""
    found = [table.agg(F.max(F.unix_micros(table.columns[0]))).first()[0] for table in tables]
    return max((us for us in found if us is not None), default=None)


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _readings(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None, *required: str) -> DataFrame:
    stream = table_stream(spark, base_dir, "readings", max_files_per_trigger)
    return stream.dropna(subset=list(required))


def _with_watermark(batch: DataFrame, latest: int | None, delay_ms: int = 0) -> DataFrame:
    """The watermark each reading meets, given the ``latest`` time of earlier micro-batches."""
    met = watermarks.with_watermark(batch, "ts", ARRIVAL_ORDER, delay_ms)
    return met.withColumn("watermark", F.greatest("watermark", plus_ms(_time(latest), -(int(delay_ms) + 1))))


def running_temperature_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One result per arriving reading: its sensor's count, first timestamp and hottest reading so far.

    The state is one row per sensor. A tie keeps the earlier reading.
    """
    out = out_dir or run_folder(spark, "running_temperature_stream")

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        now = ordered_scan(batch, ARRIVAL_ORDER, [
            Running("count", None, "reading_count"), Running("first", "ts", "first_ts"),
            Running("argmax", "temperature", "hottest", payload={"max_temperature": "temperature",
                                                                 "max_reading_id": "reading_id"}),
        ], keys=["sensor_id"]).drop("ts", "temperature")
        hotter = F.coalesce(F.col("now.max_temperature") > F.col("before.max_temperature"), F.lit(True))
        results = now.alias("now").join(before.alias("before"), "sensor_id", "left").select(
            "now.reading_id", "sensor_id", "now.arrival",
            (F.col("now.reading_count") + F.coalesce("before.reading_count", F.lit(0))).alias("reading_count"),
            F.coalesce("before.first_ts", "now.first_ts").alias("first_ts"),
            *(F.when(hotter, F.col(f"now.{name}")).otherwise(F.col(f"before.{name}")).alias(name)
              for name in ("max_temperature", "max_reading_id")))
        latest = results.groupBy("sensor_id").agg(F.max_by(
            F.struct("reading_count", "first_ts", "max_temperature", "max_reading_id"), "reading_count").alias("last"))
        state = latest.select("sensor_id", "last.*").unionByName(before.join(latest, "sensor_id", "left_anti"))
        return {"results": results.drop("arrival"), "state": state}

    run_carrying(spark, _readings(spark, base_dir, max_files_per_trigger, "sensor_id", "ts", "temperature"), out,
                 "sensor_id string, reading_count bigint, first_ts timestamp, max_temperature double, "
                 "max_reading_id bigint", step, ["reading_id"])
    return read_batches(spark, f"{out}/results").drop("batch_id")


def late_row_split_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Route readings behind the watermark to a late table and the rest to the main table."""
    out = out_dir or run_folder(spark, "late_row_split_stream")

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        flagged = _with_watermark(batch, _latest(before)).withColumn("late", watermarks.row_is_late())
        rows = flagged.select(*batch.columns, "late")
        return {"main": rows.where("not late").drop("late"), "late": rows.where("late").drop("late"),
                "state": spark.range(1).select(_time(_latest(before, batch.select("ts"))).alias("latest"))}

    run_carrying(spark, _readings(spark, base_dir, max_files_per_trigger, "ts"), out, "latest timestamp", step,
                 ["reading_id"])
    main, late = (read_batches(spark, f"{out}/{name}", SCHEMAS["readings"]).withColumn("late", F.lit(name == "late"))
                  for name in ("main", "late"))
    return main.unionByName(late).select("reading_id", "sensor_id", "ts", "arrival", "late")


def late_window_split_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, size_ms: int = 5_000,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time readings per sensor and event-time window; readings of closed windows go to a late table."""
    out = out_dir or run_folder(spark, "late_window_split_stream")

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        met = _with_watermark(batch, _latest(before))
        closed = watermarks.window_is_closed("ts", size_ms)
        return {"late": met.where(closed).select(*batch.columns),
                "counts": windows.window_aggregate(met.where(~closed), "sensor_id", "ts", size_ms,
                                                   F.count("*").alias("reading_count")),
                "state": spark.range(1).select(_time(_latest(before, batch.select("ts"))).alias("latest"))}

    run_carrying(spark, _readings(spark, base_dir, max_files_per_trigger, "sensor_id", "ts"), out,
                 "latest timestamp", step, ["reading_id"])
    return read_batches(spark, f"{out}/counts").groupBy("sensor_id", "window_start", "window_end").agg(
        F.sum("reading_count").alias("reading_count"))


def late_window_updates_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               size_ms: int = 5_000, delay_ms: int = 5_000, lateness_ms: int = 5_000,
                               max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Per-sensor window counts that fire when the window closes and again for each allowed late reading.

    The state holds the windows that late readings may still join. With ``finish``, windows that are
    still open are returned as if the input ended now, but they are not written as fired.
    """
    out = out_dir or run_folder(spark, "late_window_updates_stream")
    window = ["sensor_id", "window_start", "window_end"]

    def closed(latest: int | None, extra_ms: int = 0) -> Column:
        last = plus_ms("window_end", extra_ms - 1)
        return F.coalesce(last <= plus_ms(_time(latest), -(int(delay_ms) + 1)), F.lit(False))

    def firings(df: DataFrame, firing: Column | int, count: str) -> DataFrame:
        number = firing if isinstance(firing, Column) else F.lit(firing)
        return df.select(*window, number.cast("int").alias("firing"),
                         F.when(number == 1, "first").otherwise("update result").alias("label"),
                         F.col(count).cast("bigint").alias("reading_count"))

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        was, now = _latest(before), _latest(before, batch.select("ts"))
        pending = before.where("sensor_id is not null").drop("latest")
        met = windows.with_window(_with_watermark(batch, was, delay_ms), "ts", size_ms)
        joined = met.where(~watermarks.window_is_closed("ts", size_ms, lateness_ms=lateness_ms)).select(
            *window, *ARRIVAL_ORDER, (~watermarks.window_is_closed("ts", size_ms)).cast("int").alias("in_time"))
        rows = Window.partitionBy(*window)
        # on-time readings of a window all arrive before its late ones
        late = (
            joined.withColumn("place", F.row_number().over(rows.orderBy(*ARRIVAL_ORDER)))
            .withColumn("on_time_now", F.sum("in_time").over(rows)).where("in_time = 0")
            .join(pending, window, "left")
            .withColumn("place", F.col("place") + F.coalesce("readings", F.lit(0)))
            .withColumn("on_time", F.col("on_time_now") + F.coalesce("on_time", F.lit(0))))
        updates = firings(late, F.col("place") - F.greatest("on_time", F.lit(1)) + 1, "place")
        all_windows = pending.unionByName(
            joined.groupBy(*window).agg(F.sum("in_time").alias("on_time"), F.count("*").alias("readings"))
        ).groupBy(*window).agg(F.sum("on_time").alias("on_time"), F.sum("readings").alias("readings"))
        closing = all_windows.where((F.col("on_time") > 0) & closed(now) & ~closed(was))
        clock = spark.range(1).select(_time(now).alias("latest"))
        return {"firings": firings(closing, 1, "on_time").unionByName(updates),
                "state": clock.unionByName(all_windows.where(~closed(now, lateness_ms)), allowMissingColumns=True)}

    run_carrying(spark, _readings(spark, base_dir, max_files_per_trigger, "sensor_id", "ts"), out,
                 "latest timestamp, sensor_id string, window_start timestamp, window_end timestamp, "
                 "on_time bigint, readings bigint", step, ["reading_id"])
    fired = read_batches(spark, f"{out}/firings").drop("batch_id")
    if not finish:
        return fired
    state = last_state(spark, out)
    still_open = state.where(F.col("sensor_id").isNotNull() & (F.col("on_time") > 0) & ~closed(_latest(state)))
    return fired.unionByName(firings(still_open, 1, "on_time"))


def _followups(spark: SparkSession, base_dir: str, out: str, clock: str, offset_ms: int, delay_ms: int,
               max_files_per_trigger: int | None, finish: bool) -> DataFrame:
    """One follow-up per key and time ``clock + offset_ms``, written once the clock minus ``delay_ms`` reaches it.

    Requests for the same key and time merge, also across micro-batches. The
    state holds those still to come; with ``finish`` they are returned too, as if the input ended now.
    """
    ticks = parse_ticks(table_stream(spark, base_dir, "tick_lines", max_files_per_trigger)).where("good")
    requests = ticks.select(plus_ms(clock, offset_ms).alias("fire_ts"), "key").where("fire_ts is not null")

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        # the row without a key tells how far the clock has come
        reached = _latest(before.where("key is null"),
                          batch.select(plus_ms("fire_ts", -(int(offset_ms) + int(delay_ms)))))
        waiting = before.where("key is not null").unionByName(batch)
        due = F.col("fire_ts") <= _time(reached)
        clock_row = spark.range(1).select(_time(reached).alias("fire_ts"), F.lit(None).cast("string").alias("key"))
        return {"followups": waiting.where(due).select("key", "fire_ts"),
                "state": waiting.where(~due).unionByName(clock_row)}

    run_carrying(spark, requests, out, "fire_ts timestamp, key string", step, ["key", "fire_ts"])
    fired = read_batches(spark, f"{out}/followups").drop("batch_id")
    return fired.unionByName(last_state(spark, out).where("key is not null")) if finish else fired


def event_time_followup_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               offset_ms: int = 10_000, delay_ms: int = 1,
                               max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Follow-ups ``offset_ms`` after each tick's own time, fired by the watermark ``delay_ms`` behind the latest tick."""
    return _followups(spark, base_dir, out_dir or run_folder(spark, "event_time_followup_stream"), "ts",
                      offset_ms, delay_ms, max_files_per_trigger, finish)


def processing_time_followup_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                    offset_ms: int = 10_000, max_files_per_trigger: int | None = None,
                                    finish: bool = True) -> DataFrame:
    """Follow-ups ``offset_ms`` after each tick's arrival, fired once the arrival clock reaches them."""
    return _followups(spark, base_dir, out_dir or run_folder(spark, "processing_time_followup_stream"), "arrival",
                      offset_ms, 0, max_files_per_trigger, finish)


def _click_browse_pairs(spark: SparkSession, base_dir: str, out: str, reach_ms: int, delay_ms: int,
                        max_files_per_trigger: int | None, join: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write the pairs that ``join(clicks, browses)`` finds, each once, whichever side arrives last.

    The state holds the actions that one still to come may be paired with, for which the two lie at most ``reach_ms``
    apart. Actions more than ``delay_ms`` behind the latest one of earlier micro-batches go to the table ``late``.
    """
    actions = (table_stream(spark, base_dir, "user_actions", max_files_per_trigger)
               .where("action in ('click', 'browse')")
               .select("ts", "action_id", "user_id", "action"))

    def side(rows: DataFrame, action: str) -> DataFrame:
        return rows.where(F.col("action") == action).select(
            "user_id", *(F.col(name).alias(f"{action}_{short}") for name, short in
                         (("action_id", "id"), ("ts", "ts"), ("is_new", "is_new"))))

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        reached = plus_ms(_time(_latest(before)), -int(delay_ms))
        is_late = F.coalesce(F.col("ts") < reached, F.lit(False))
        known = batch.where(~is_late).withColumn("is_new", F.lit(True)).unionByName(
            before.withColumn("is_new", F.lit(False)))
        pairs = join(side(known, "click"), side(known, "browse")).where("click_is_new or browse_is_new")
        still_open = plus_ms("ts", int(reach_ms) + int(delay_ms)) >= _time(_latest(before, batch))
        return {"pairs": pairs.drop("click_is_new", "browse_is_new"), "late": batch.where(is_late),
                "state": known.where(still_open).drop("is_new")}

    run_carrying(spark, actions, out, "ts timestamp, action_id bigint, user_id string, action string", step,
                 ["action_id"])


def interval_join_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         lookback_ms: int = 600_000, delay_ms: int = 60_000,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair each click with the same user's browses in the ``lookback_ms`` up to it, on an action stream."""
    out = out_dir or run_folder(spark, "interval_join_stream")
    _click_browse_pairs(spark, base_dir, out, lookback_ms, delay_ms, max_files_per_trigger, lambda clicks, browses:
                        joins.interval_join(clicks, browses, "user_id", "click_ts", "browse_ts", -int(lookback_ms), 0))
    return read_batches(spark, f"{out}/pairs").select("click_id", "browse_id", "user_id", "click_ts", "browse_ts")


def window_join_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, size_ms: int = 5_000,
                       delay_ms: int = 60_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click-browse pairs per user and tumbling event-time window on an action stream."""
    out = out_dir or run_folder(spark, "window_join_stream")
    _click_browse_pairs(spark, base_dir, out, size_ms, delay_ms, max_files_per_trigger, lambda clicks, browses:
                        joins.window_join(clicks, browses, "user_id", "click_ts", "browse_ts", size_ms))
    return read_batches(spark, f"{out}/pairs").select(
        "user_id", "window_start", "window_end", "click_id", "browse_id", "click_ts", "browse_ts")


def gateway_report_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, size_ms: int = 5_000,
                          gateways: tuple[str, str] = ("gw-a", "gw-b"),
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """On-time lines of two gateways, and late ones of both, per key and event-time window.

    The watermark is the smaller of the gateways' own, so the slower one holds back the windows of
    both. The state is the latest time of each. Late lines go to a side table; windows whose bounds no timestamp can hold are left out.
    """
    out = out_dir or run_folder(spark, "gateway_report_stream")
    columns = ["line_id", "source", "arrival", "key", "ts"]
    first, second = (
        parse_ticks(table_stream(spark, base_dir, "tick_lines", max_files_per_trigger).where(F.col("source") == gateway))
        .where("good").select(*columns) for gateway in gateways)

    def step(batch: DataFrame, before: DataFrame) -> dict[str, DataFrame]:
        # the latest lines so far come before all lines of the batch
        earlier = before.select(F.lit(0).cast("bigint").alias("line_id"), "source", _time(0).alias("arrival"),
                                F.lit(None).cast("string").alias("key"), "ts")
        lines = earlier.unionByName(batch)
        met = windows.with_window(watermarks.with_source_watermarks(
            lines, "ts", ["arrival", "line_id"], "source", list(gateways)), "ts", size_ms).where("key is not null")
        judged = met.withColumn("late", watermarks.window_is_closed("ts", size_ms))
        on_time = lambda gateway: F.count_if(~F.col("late") & (F.col("source") == gateway))
        return {"late": judged.where("late").select(*columns),
                "counts": judged.where("window_start is not null and window_end is not null")
                .groupBy("key", "window_start", "window_end").agg(
                    on_time(gateways[0]).alias("gw_a_count"), on_time(gateways[1]).alias("gw_b_count"),
                    F.count_if("late").alias("late_count")),
                "state": lines.groupBy("source").agg(F.max("ts").alias("ts"))}

    run_carrying(spark, first.unionByName(second), out, "source string, ts timestamp", step)
    return read_batches(spark, f"{out}/counts").groupBy("key", "window_start", "window_end").agg(
        *(F.sum(name).alias(name) for name in ("gw_a_count", "gw_b_count", "late_count")))


# The same result as gateway_report_stream
GATEWAY_REPORT_STREAM_SQL = UNION_WATERMARK_TRACE_SQL.replace("SELECT line_id, source, key, ts,", """
, traced AS (SELECT line_id, source, key, ts,""") + """
), placed AS (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM traced
), judged AS (
    SELECT *, coalesce(window_start + INTERVAL 4999 MILLISECOND <= watermark, false) AS late FROM placed
)
SELECT key, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       count(*) FILTER (NOT late AND source = 'gw-a') AS gw_a_count,
       count(*) FILTER (NOT late AND source = 'gw-b') AS gw_b_count, count(*) FILTER (late) AS late_count
FROM judged GROUP BY ALL
"""
