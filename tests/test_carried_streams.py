"""Streams that carry state equal their batch forms across micro-batches, a stop and a restart."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.plans import readings, ticks
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import carried
from tests.oracle import assert_same_rows, spark_rows
from tests.test_streaming import _stream_twice


@pytest.mark.parametrize("stream_job,batch_job,table", [
    (carried.late_row_split_stream, readings.late_row_split, "readings"),
    (carried.late_window_split_stream, readings.late_window_split, "readings"),
    (carried.late_window_updates_stream, readings.late_window_updates, "readings"),
    (carried.event_time_followup_stream, ticks.event_time_followup, "tick_lines"),
    (carried.processing_time_followup_stream, ticks.processing_time_followup, "tick_lines"),
], ids=lambda x: getattr(x, "__name__", x))
def test_equals_batch(spark, data_root, scratch, stream_job, batch_job, table):
    base, got = _stream_twice(spark, data_root, scratch, table, stream_job)
    want = batch_job(spark, base)
    assert want.count() > 0
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), stream_job.__name__)


def test_running_results(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "readings", carried.running_temperature_stream)
    first = readings.running_max_temperature(spark, base)
    hottest = readings.running_max_reading(spark, base).select("reading_id", "max_reading_id")
    want = first.join(hottest, "reading_id")
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "running_temperature_stream")
    last = got.groupBy("sensor_id").agg(F.max("reading_count").alias("n"), F.count("*").alias("rows"))
    assert last.where("n <> rows").count() == 0


def test_a_window_fires_when_it_closes(spark, scratch):
    """One reading in each micro-batch; the window of the first two closes with the third."""
    start = datetime(2025, 6, 2)
    out = f"{scratch}/out"
    counts = []
    for i, second in enumerate([1, 2, 11, 3, 30, 4]):
        spark.createDataFrame([(i, "s", start + timedelta(seconds=second), 20.0, start + timedelta(seconds=60 + i))],
                              SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{scratch}/readings.parquet")
        fired = carried.late_window_updates_stream(spark, scratch, out, finish=False)
        counts.append(sorted((r["window_start"].second, r["firing"], r["reading_count"]) for r in fired.collect()))
    closed, updated = (0, 1, 2), (0, 2, 3)
    assert counts == [[], [], [closed], [closed, updated], [closed, updated, (10, 1, 1)], [closed, updated, (10, 1, 1)]]


@pytest.mark.parametrize("job", [carried.late_window_updates_stream, carried.running_temperature_stream])
def test_copies_are_found_without_a_state_store(spark, scratch, job):
    """A store of all ids would fill the memory; a copy in a later micro-batch must still not count."""
    start, out = datetime(2025, 6, 2), f"{scratch}/out"
    for ids in ([0, 1, 1], [1, 2], [0]):  # readings made up for the test
        spark.createDataFrame([(i, "s", start + timedelta(milliseconds=i), 20.0, start + timedelta(seconds=i)) for i in ids],
                              SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{scratch}/readings.parquet")
        results = job(spark, scratch, out)
    assert results.agg(F.max("reading_count")).first()[0] == 3
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_removing_copies_leaves_values_alone(spark, scratch):
    batch = spark.createDataFrame([(1, -0.0), (1, -0.0), (2, 0.5)], "reading_id long, temperature double")
    rows = carried._first_seen(spark, batch, 0, f"{scratch}/seen", ["reading_id"]).collect()
    assert sorted((row.reading_id, str(row.temperature)) for row in rows) == [(1, "-0.0"), (2, "0.5")]
