"""Stateful streams equal their batch forms when the watermark delay covers the disorder."""

import os

import pytest
from pyspark.sql import Row

from eventlens.plans import alerts, logins, orders
from eventlens.streaming import control, stateful
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_streaming import _stream_twice

CASES = [
    (stateful.rising_alert_stream, alerts.rising_temperature_alert, "readings"),
    (stateful.periodic_reading_count_stream, alerts.periodic_reading_count, "readings"),
    (stateful.failed_login_stream, logins.failed_login_triples, "login_events"),
]


@pytest.mark.parametrize("stream_job,batch_job,table", CASES, ids=lambda x: getattr(x, "__name__", x))
def test_single_pass_equals_batch(spark, data_root, scratch, stream_job, batch_job, table):
    base = os.path.join(data_root, "sf0.001")
    got = stream_job(spark, base, out_dir=os.path.join(scratch, "out"))
    want = batch_job(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), stream_job.__name__)


def test_order_outcomes_equal_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    got = stateful.order_timeout_stream(spark, base, out_dir=os.path.join(scratch, "out"))
    want = orders.order_attempt_outcome(spark, base, out_dir=os.path.join(scratch, "batch"))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "order_timeout_stream")


def test_rising_alerts_across_batches_and_restart(spark, data_root, scratch):
    # a watermark delay longer than the data's span keeps every row in order across micro-batches
    base, got = _stream_twice(spark, data_root, scratch, "readings", stateful.rising_alert_stream,
                              first={"delay_ms": 10 ** 10},
                              second={"delay_ms": 10 ** 10})
    want = alerts.rising_temperature_alert(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "rising_alert_stream")


def test_switch_gate_stream_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    got = stateful.sensor_switch_gate_stream(spark, base, out_dir=os.path.join(scratch, "out"))
    want = alerts.sensor_switch_gate(spark, base)
    assert want.count() > 0
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "sensor_switch_gate_stream")


@pytest.mark.parametrize("files", [1, 4])
def test_smoke_alerts_do_not_depend_on_the_files(spark, data_root, scratch, files):
    for table in ("readings", "smoke_samples"):
        spark.read.parquet(os.path.join(data_root, "sf0.01", f"{table}.parquet")).repartition(files) \
            .write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got = control.smoke_alert_stream(spark, scratch, out_dir=os.path.join(scratch, "out"), max_files_per_trigger=1)
    want = alerts.smoke_temperature_alert(spark, scratch)
    assert want.count() > 0
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "smoke_alert_stream")


def test_a_late_level_opens_only_the_hours_it_changes():
    def hour(number, level=None, readings=True, new_levels=False, new_readings=False):
        return Row(hour=number, last=level and Row(level=level), has_readings=readings, new_levels=new_levels,
                   new_readings=new_readings)

    outline = [hour(9, "HIGH"), hour(1, "LOW"), hour(2, "HIGH", new_levels=True), hour(3), hour(4, readings=False), hour(5, "LOW"),
               hour(6), hour(7, new_readings=True)]
    changes = control.find_changes(outline)
    assert (changes.again, changes.new, changes.levels) == ([2, 3, 5], [7], [2, 5])
    assert changes.before == [(2, "LOW"), (3, "HIGH"), (5, "HIGH"), (7, "LOW")]


def test_failed_login_repeats_in_any_order_and_after_a_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "login_events", stateful.failed_login_repeats_stream)
    want = logins.failed_login_repeats(spark, base)
    assert want.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(want), "failed_login_repeats_stream")


@pytest.mark.parametrize("job,sql,scale", [
    (stateful.command_yield_stream, stateful.COMMAND_YIELD_STREAM_SQL, "sf0.01"),
    (stateful.temperature_spikes_stream, stateful.TEMPERATURE_SPIKES_STREAM_SQL, "sf0.001"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_new_logic_matches_sql(spark, data_root, scratch, job, sql, scale):
    base = os.path.join(data_root, scale)
    got = spark_rows(job(spark, base, out_dir=os.path.join(scratch, "out")))
    assert got[1]
    assert_same_rows(got, duck_rows(duck(base), sql), job.__name__)


def test_every_row_of_a_disordered_stream_is_used_or_late(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "order_events", stateful.order_timeout_stream, overlapping=True)
    late = spark.read.parquet(os.path.join(scratch, "out", "late"))
    assert 0 < late.count()
    events = spark.read.parquet(os.path.join(base, "order_events.parquet")).distinct()
    on_time = os.path.join(scratch, "on_time")
    # a late copy of an event that was used changes nothing
    seen = got.select("create_id")
    late_only = late.select("event_id").distinct().join(seen, late.event_id == seen.create_id, "left_anti")
    events.join(late_only, "event_id", "left_anti").write.parquet(f"{on_time}/order_events.parquet")
    want = orders.order_attempt_outcome(spark, on_time, out_dir=os.path.join(scratch, "batch"))
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "order_timeout_stream")
