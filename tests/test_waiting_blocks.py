"""Rows that wait in a stream's state are packed into blocks and read again in order of time."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from eventlens.streaming import keyed, stateful

ORDERS = """select id as event_id, 'o' as order_id, 'create' as event_type,
    timestamp_millis(1750000000000 + id) as ts from range(5000)"""
READINGS = """select id as reading_id, 's' as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    id / 100 as temperature, timestamp_millis(1750000000000 + id) as arrival from range(5000)"""
COMMANDS = """select id as command_id, 't' as sensor_id, timestamp_millis(1750000000000 + id) as ts,
    60000L as duration_ms from range(0)"""
LOGINS = """select id as login_id, 'u' as user_id, '192.0.2.1' as ip, 'fail' as event_type,
    timestamp_millis(1750000000000 + id) as ts from range(5000)"""


@pytest.mark.parametrize("job,tables", [
    (stateful.order_timeout_stream, {"order_events": ORDERS}),
    (stateful.periodic_reading_count_stream, {"readings": READINGS}),
    (stateful.temperature_spikes_stream, {"readings": READINGS}),
    (stateful.rising_alert_stream, {"readings": READINGS}),
    (stateful.sensor_switch_gate_stream, {"readings": READINGS, "switch_commands": COMMANDS}),
    (stateful.failed_login_stream, {"login_events": LOGINS}),
    (stateful.failed_login_repeats_stream, {"login_events": LOGINS}),
])
def test_a_key_with_many_rows_waits_in_blocks(spark, scratch, job, tables):
    for name, sql in tables.items():  # rows made up for the test
        spark.sql(sql).write.parquet(f"{scratch}/{name}.parquet")
    out = os.path.join(scratch, "out")
    job(spark, scratch, out_dir=out, finish=False)
    waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{out}/_checkpoint")
    sizes = [len(keyed._unpacked(row.user_map_value.block)) for row in waiting.collect()]
    assert sum(sizes) == 5000 and max(sizes) <= keyed.BLOCK_ROWS


class _States(dict):
    """A map state in memory."""
    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.__delitem__


def test_a_large_group_is_read_in_parts_that_follow_each_other(monkeypatch):
    monkeypatch.setattr(keyed, "BLOCK_ROWS", 10)
    monkeypatch.setattr(keyed, "ROWS_PACKED", 100)
    monkeypatch.setattr(keyed, "ROWS_TOGETHER", 100)
    rows = pd.DataFrame({"key": "a", "ts": np.random.default_rng(1).permutation(1000), "key_group": 7})
    batches = keyed.pa.Table.from_pandas(rows).to_batches(max_chunksize=50)
    columns = T.StructType.fromDDL("key string, ts bigint")
    processor = keyed._InOrder(keyed.KeyLogic(), columns, ["key"], ["ts"], "ts", [])
    processor.waiting, woken = _States(), []
    processor._wake = woken.append
    for packed in keyed._in_blocks("ts")(iter(batches)):
        processor._hold(list(zip(packed["first"].to_pylist(), packed["block"].to_pylist())))
    parts = [sorted(part["ts"]) for part in processor._release(899)]
    assert len(parts) > 3 and max(map(len, parts)) <= 300
    assert sum(parts, []) == list(range(900))
    assert woken[-1] == 900 and sum(len(keyed._unpacked(block)) for block, in processor.waiting.values()) == 100


def test_many_groups_wait_in_few_blocks():
    rows = keyed.pa.table({"ts": np.arange(900_000), "key_group": np.arange(900_000) % 512})
    packed = list(keyed._in_blocks("ts")(iter(rows.to_batches(max_chunksize=10_000))))
    assert sum(map(len, packed)) == 512
