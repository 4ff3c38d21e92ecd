"""Keyed streams keep their state in few partitions, as opening each one takes time in every micro-batch."""

import os

import pytest

from eventlens.streaming import keyed, stateful

LOGINS = """select id as login_id, concat('u', id % 50) as user_id, '192.0.2.1' as ip, 'fail' as event_type,
    timestamp_millis(1750000000000 + id) as ts from range(500)"""
READINGS = """select id as reading_id, concat('s', id % 50) as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    id / 100 as temperature, timestamp_millis(1750000000000 + id) as arrival from range(500)"""
COMMANDS = """select id as command_id, concat('s', id) as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    60000L as duration_ms from range(50)"""


@pytest.mark.parametrize("job,tables", [
    (stateful.failed_login_stream, {"login_events": LOGINS}),
    (stateful.periodic_reading_count_stream, {"readings": READINGS}),
    (stateful.rising_alert_stream, {"readings": READINGS}),
    (stateful.sensor_switch_gate_stream, {"readings": READINGS, "switch_commands": COMMANDS}),
    (stateful.failed_login_repeats_stream, {"login_events": LOGINS}),
])
def test_state_has_few_partitions(spark, scratch, monkeypatch, job, tables):
    monkeypatch.setattr(keyed, "FEWEST_TASKS", 1)
    for name, sql in tables.items():  # rows made up for the test
        spark.sql(sql).write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        job(spark, scratch, out_dir=os.path.join(scratch, "out"), finish=False)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = spark.read.format("state-metadata").load(os.path.join(scratch, "out", "_checkpoint"))
    assert {row.numPartitions for row in state.collect()} == {3 * spark.sparkContext.defaultParallelism}
