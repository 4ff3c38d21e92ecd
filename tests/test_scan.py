"""The ordered scan against a sequential loop, with slots of a few rows."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import types as T

from eventlens.operators.scan import Running, ordered_scan

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("t", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])


def _rows(seed, n=300):
    rnd = random.Random(seed)
    base = datetime(2025, 6, 2)
    rows = []
    for i in range(n):
        k = rnd.choice(["hot"] * 6 + ["a", "b", "c"])
        v = rnd.choice([None, 1.0, 2.0, 2.0, -3.5, 7.0, rnd.uniform(-10, 10)])
        ts = None if rnd.random() < 0.05 else base + timedelta(milliseconds=rnd.randint(0, 5000))
        rows.append((k, rnd.randint(0, 40), i, v, ts))
    return rows


def _expected(rows, keyed):
    order = sorted(rows, key=lambda r: ((r[0],) if keyed else ()) + (r[1], r[2]))
    out = {}
    state = {}
    for r in order:
        key = r[0] if keyed else None
        st = state.setdefault(key, {"max": None, "last": None, "count": 0, "first": r[4],
                                    "best": None, "sum": 0.0})
        excl_max = st["max"]
        if r[4] is not None:
            st["max"] = r[4] if st["max"] is None else max(st["max"], r[4])
        excl_last = st["last"]
        if r[3] is not None:
            st["last"] = r[3]
        st["count"] += 1
        st["sum"] += r[3] or 0.0
        if r[3] is not None and (st["best"] is None or r[3] > st["best"][0]):
            st["best"] = (r[3], r[2])
        out[r[2]] = (excl_max, st["max"], excl_last, st["count"], st["first"],
                     st["best"][1] if st["best"] else None, round(st["sum"], 6))
    return out


@pytest.mark.parametrize("keyed", [False, True])
def test_scan_matches_sequential_loop(spark, keyed):
    rows = _rows(7 if keyed else 11)
    df = spark.createDataFrame(rows, SCHEMA)
    specs = [
        Running("max", "ts", "max_before", inclusive=False),
        Running("max", "ts", "max_incl"),
        Running("last", "v", "last_before", inclusive=False),
        Running("count", None, "n"),
        Running("first", "ts", "first_ts"),
        Running("argmax", "v", "best", payload={"best_id": "id"}),
        Running("sum", "v", "total"),
    ]
    got = ordered_scan(df, ["t", "id"], specs, keys=["k"] if keyed else [], slot_bits=2).collect()
    want = _expected(rows, keyed)
    assert len(got) == len(rows)
    for r in got:
        got_row = (r.max_before, r.max_incl, r.last_before, r.n, r.first_ts, r.best_id, round(r.total, 6))
        assert got_row == want[r.id], r


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_descending_scan_sees_later_rows_only(spark, keys):
    rows = [("a", t, i, None, None) for i, t in enumerate([5, -9, 5, 1 << 40, -(1 << 40), 0, None])]
    later = Running("min", "t", "next_t", inclusive=False)
    got = ordered_scan(spark.createDataFrame(rows, SCHEMA), ["t", "id"], [later], keys, descending=True, slot_bits=1)
    assert {r.id: r.next_t for r in got.collect()} == {
        3: None, 2: 1 << 40, 0: 5, 5: 5, 1: 0, 4: -9, 6: -(1 << 40)}


def test_scan_results_survive_coalesce_and_union(spark, data_root):
    from eventlens.plans import readings

    trace = readings.watermark_trace(spark, os.path.join(data_root, "sf0.001"))
    want = sorted(map(str, trace.collect()))
    assert sorted(map(str, trace.coalesce(2).collect())) == want
    assert sorted(map(str, trace.union(trace).collect())) == sorted(want + want)


def test_odd_tick_lines_are_bad_and_do_no_harm(spark):
    from eventlens.plans.ticks import parse_ticks

    lines = ["k -9223372036854775808", "k 12\n", "k 12", "k 9223372036854775808", "k -12"]
    rows = parse_ticks(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert [r.good for r in rows] == [False, False, True, False, True]
