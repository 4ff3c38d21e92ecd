"""Jobs that keep current rows, and reports over two inputs, at any cut of the input."""

import os

import pytest

from eventlens.plans import ticks
from eventlens.streaming import carried, jobs, status
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_streaming import _deliver, _split, _stream_twice


def test_sensor_status_takes_up_files_that_arrive_meanwhile(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    files = _split(spark, src, os.path.join(scratch, "staging"), "readings", 4)[::-1]  # the latest come first
    base = os.path.join(scratch, "input")
    spark.read.parquet(f"{src}/sensors.parquet").write.parquet(f"{base}/sensors.parquet")
    dest, out = os.path.join(base, "readings.parquet"), os.path.join(scratch, "out")
    _deliver(files[:1], dest, 0)
    reports = []

    def report(progress):
        if not reports:
            _deliver(files[1:3], dest, 1)
        reports.append(progress)

    def all_in(query):
        return sum(p["numInputRows"] > 0 for p in reports) >= 3

    status.sensor_status_stream(spark, base, out, every_ms=200, stop=all_in, report=report, max_files_per_trigger=1)
    assert len(reports) >= 3
    _deliver(files[3:], dest, 3)
    got = spark_rows(status.sensor_status_stream(spark, base, out, every_ms=200))
    con = duck(src)
    assert_same_rows(got, duck_rows(con, status.SENSOR_STATUS_STREAM_SQL), "sensor_status_stream")
    assert {name for name in os.listdir(out) if name.startswith("current")} == {"current-0", "current-1"}


def test_gateway_report_after_a_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "tick_lines", carried.gateway_report_stream)
    want = duck_rows(duck(os.path.join(data_root, "sf0.001")), carried.GATEWAY_REPORT_STREAM_SQL)
    assert_same_rows(spark_rows(got), want, "gateway_report_stream")
    assert spark.read.parquet(os.path.join(scratch, "out", "late")).count() == sum(row[-1] for row in want[1])


@pytest.mark.parametrize("job,times", [
    (ticks.event_time_followup, 3), (ticks.tick_window_count, None), (ticks.union_watermark_trace, 4),
    (carried.event_time_followup_stream, 3), (carried.gateway_report_stream, None), (jobs.tick_window_count_stream, None),
], ids=lambda x: getattr(x, "__name__", ""))
def test_first_and_last_legal_second(spark, scratch, job, times):
    # lines made up for the test
    lines = [(i, f"gw-{'ab'[i % 2]}", f"k {second}") for i, second in enumerate(
        [1_750_000_000, 1_750_000_001, -9_223_372_036_854, 9_223_372_036_854])]
    spark.createDataFrame(lines, "line_id bigint, source string, value string").selectExpr(
        "line_id", "source", "timestamp_seconds(1750000000 + line_id) arrival", "value").write.parquet(f"{scratch}/tick_lines.parquet")
    found = job(spark, scratch)
    count = found.count()
    assert count == times if times else count >= 1
