"""Timer chains against sequential models, on small made-up readings with ties and exact deadlines."""

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import types as T

from eventlens.operators.timers import periodic_counts, rising_alerts, rising_chain

SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])
BASE = datetime(2025, 6, 2)


def _at(ms):
    return BASE + timedelta(milliseconds=ms)


def _model_rising(rows, delay, rearm):
    out = []
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    for k, items in by_key.items():
        items.sort()
        prev, due, armed = None, None, False
        for t, _, v in items:
            if due is not None and due <= t:
                out.append((k, due))
                due = None
                if rearm:
                    armed = False
            if prev is not None and v < prev:
                due, armed = None, False
            elif prev is not None and not armed:
                due, armed = t + delay, True
            prev = v
        if due is not None:
            out.append((k, due))
    return sorted(out)


def _model_periodic(rows, delay):
    out = []
    by_key = {}
    for k, t, i, _ in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, items in by_key.items():
        items.sort()
        count, due = 0, None
        for t, _ in items:
            if due is not None and due <= t:
                out.append((k, due, count))
                due = None
            if due is None:
                due = t + delay
            count += 1
        if due is not None:
            out.append((k, due, count))
    return sorted(out)


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    t = {k: 0 for k in "abc"}
    for i in range(n):
        k = rnd.choice("aaabbc")
        t[k] += rnd.choice([0, 100, 300, 500, 1000, 1000, 1200, 5000])
        rows.append((k, t[k], i, float(rnd.choice([1, 2, 2, 3, 0, -1, 5]))))
    rnd.shuffle(rows)
    return rows


def _df(spark, rows):
    return spark.createDataFrame([(k, _at(t), i, v) for k, t, i, v in rows], SCHEMA)


def _ms(dt):
    return int(round((dt - BASE).total_seconds() * 1000))


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("parts", [1, 7, 40])
@pytest.mark.parametrize("rearm", [True, False])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rising_alerts_match_model(spark, small_batches, rearm, seed, parts):
    rows = _random_rows(seed)
    got = rising_alerts(_df(spark, rows), "sensor_id", "ts", "reading_id", "temperature", 1000, rearm,
                        num_partitions=parts).collect()
    assert sorted((r.sensor_id, _ms(r.alert_ts)) for r in got) == _model_rising(rows, 1000, rearm)


@pytest.mark.parametrize("parts", [1, 7, 40])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_periodic_counts_match_model(spark, small_batches, seed, parts):
    rows = _random_rows(seed)
    got = periodic_counts(_df(spark, rows), "sensor_id", "ts", "reading_id", 5000, num_partitions=parts).collect()
    assert sorted((r.sensor_id, _ms(r.fire_ts), r.reading_count) for r in got) == _model_periodic(rows, 5000)


def test_rising_fixture(spark):
    # every 300 ms from 0: 1, 2, 2, 3, 4, 5, 6, 7, 8, 1; 1 s timers
    values = [1, 2, 2, 3, 4, 5, 6, 7, 8, 1]
    rows = [("s", 300 * i, i, float(v)) for i, v in enumerate(values)]
    rearm = rising_alerts(_df(spark, rows), "sensor_id", "ts", "reading_id", "temperature", 1000, True).collect()
    once = rising_alerts(_df(spark, rows), "sensor_id", "ts", "reading_id", "temperature", 1000, False).collect()
    assert sorted(_ms(r.alert_ts) for r in rearm) == [1300, 2500]
    assert sorted(_ms(r.alert_ts) for r in once) == [1300]


def test_periodic_fixture(spark):
    rows = [("s", t, i, 0.0) for i, t in enumerate([0, 1000, 4000, 6000, 7000])]
    got = periodic_counts(_df(spark, rows), "sensor_id", "ts", "reading_id", 5000, num_partitions=3).collect()
    assert sorted((_ms(r.fire_ts), r.reading_count) for r in got) == [(5000, 3), (11000, 5)]


@pytest.mark.parametrize("rearm", [True, False])
@pytest.mark.parametrize("seed", [4, 5])
def test_long_timers_across_many_partitions(spark, small_batches, rearm, seed):
    rows = _random_rows(seed, n=600)
    got = rising_alerts(_df(spark, rows), "sensor_id", "ts", "reading_id", "temperature", 3000, rearm,
                        num_partitions=40).collect()
    assert sorted((r.sensor_id, _ms(r.alert_ts)) for r in got) == _model_rising(rows, 3000, rearm)
    counts = periodic_counts(_df(spark, rows), "sensor_id", "ts", "reading_id", 2000, num_partitions=40).collect()
    assert sorted((r.sensor_id, _ms(r.fire_ts), r.reading_count) for r in counts) == _model_periodic(rows, 2000)


def test_chains_do_not_depend_on_the_running_task(spark, data_root):
    from eventlens.plans import alerts

    base = os.path.join(data_root, "sf0.001")
    rising = alerts.rising_temperature_alert(spark, base)
    want = sorted(map(tuple, rising.collect()))
    assert want and sorted(map(tuple, rising.coalesce(2).collect())) == want
    assert sorted(map(tuple, rising.limit(0).union(rising).collect())) == want
    twice = sorted(map(tuple, rising.union(rising).collect()))
    assert twice == sorted(want + want)


def test_rising_chain_looks_up_all_deadlines_at_once(monkeypatch):
    """A search per timer takes longer than all other work on a key."""
    searches = []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args: searches.append(args) or search(*args))
    times = np.arange(0, 1_000, 10)
    alerts, _ = rising_chain(times, times.astype(float), (None, None, False), 15, True)
    assert len(alerts) == 49 and not searches
