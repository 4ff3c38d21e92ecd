import os

import pytest

from eventlens.streaming import stateful
from eventlens.streaming.keyed import KEY_GROUPS

ORDERS = """select id as event_id, concat('o', id) as order_id, 'create' as event_type,
    timestamp_millis(1750000000000 + id) as ts from range(3000)"""
READINGS = """select id as reading_id, concat('s', id % 3000) as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    id / 100 as temperature, timestamp_millis(1750000000000 + id) as arrival from range(6000)"""
COMMANDS = """select id as command_id, concat('s', id) as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    60000L as duration_ms from range(3000)"""

LOGINS = """select id as login_id, concat('u', id % 3000) as user_id, '192.0.2.1' as ip, 'fail' as event_type,
    timestamp_millis(1750000000000 + id div 10) as ts from range(9000)"""


@pytest.mark.parametrize("job,tables,count", [
    (stateful.command_yield_stream, {"readings": READINGS, "switch_commands": COMMANDS}, 3000),
    (stateful.order_timeout_stream, {"order_events": ORDERS}, 3000),
    (stateful.periodic_reading_count_stream, {"readings": READINGS}, 3000),
    (stateful.temperature_spikes_stream, {"readings": READINGS}, 4000),
    (stateful.rising_alert_stream, {"readings": READINGS}, 3000),
    (stateful.sensor_switch_gate_stream, {"readings": READINGS, "switch_commands": COMMANDS}, 6000),
    (stateful.failed_login_stream, {"login_events": LOGINS}, 3000),
    (stateful.failed_login_repeats_stream, {"login_events": LOGINS}, 3000),
])
def test_many_keys_share_few_states(spark, scratch, job, tables, count):
    """Each call to the state is slow, so their number must not grow with that of the keys."""
    for name, sql in tables.items():  # rows made up for the test
        spark.sql(sql).write.parquet(f"{scratch}/{name}.parquet")
    out = os.path.join(scratch, "out")
    assert job(spark, scratch, out_dir=out).count() == count
    waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{out}/_checkpoint")
    assert 0 < waiting.select("key").distinct().count() <= KEY_GROUPS
