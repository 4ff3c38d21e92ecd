"""Per-key timer chains: rising-value alerts and periodic counts.

Each deadline depends on the one before it, so no fixed window frame fits.
Rows are range-partitioned and sorted on ``(key, ts, id)``, so a hot key is
spread over several partitions, and each task streams its rows in Arrow batches
with a constant-size state per key (see ``_keyed_chains`` for how a chain
crosses partitions exactly). The chain is followed with ``searchsorted`` jumps
from deadline to deadline, so the Python work is per timer, not per row. A
timer due at ``t`` fires before a row at ``t``; timers still pending at the end
of input fire then.
"""

from __future__ import annotations

import bisect
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.functions.time import MICROS_PER_MS
from eventlens.session import checkpoint_dir

# Column that holds the stored partition of each row while the chains are followed
PARTITION = "__partition"

ENTRIES = pa.schema([("pid", pa.int32()), ("entering", pa.binary()), ("ends", pa.bool_())])


def partition_of(batch: pa.RecordBatch) -> int:
    """Number of the stored partition that a batch comes from.

    The number of the running task would not do: a union or coalesce changes it.
    """
    return batch.column(PARTITION)[0].as_py()


def _key_runs(batch: pa.RecordBatch, key: str):
    keys = batch.column(batch.schema.get_field_index(key))
    n = batch.num_rows
    change = np.zeros(n, dtype=bool)
    change[0] = True
    if n > 1:
        change[1:] = pc.fill_null(pc.not_equal(keys.slice(1), keys.slice(0, n - 1)), True).to_numpy(
            zero_copy_only=False)
    starts = np.flatnonzero(change)
    ends = np.r_[starts[1:], n]
    for s, e in zip(starts, ends):
        yield keys[int(s)].as_py(), int(s), int(e)


def _micros(batch, col):
    return pc.cast(batch.column(batch.schema.get_field_index(col)), pa.int64()).to_numpy(zero_copy_only=False)


def periodic_chain(t: np.ndarray, state, d: int):
    """Advance a periodic-count timer chain over one key's sorted times ``t``.

    ``state`` is ``(count, due)``: rows counted so far and the pending due time
    (or ``None``). Returns ``([(due, count), ...] fired, new state)``.
    """
    count, due = state
    n = len(t)
    fired = []
    i = None
    if due is None:
        i = 0 if n else None
    else:
        f = int(t.searchsorted(due))
        if f < n:
            fired.append((due, count + f))
            i = f
    while i is not None:
        due = int(t[i]) + d
        f = int(t.searchsorted(due))
        if f < n:
            fired.append((due, count + f))
            i = f
        else:
            i = None
    return fired, (count + n, due)


def _rising_plan(t: np.ndarray, v: np.ndarray, prev, d: int):
    """Per-row arrays of a rising chain: eligible setters, the next drop and setter, and where a timer set here fires."""
    n = len(t)
    before = np.empty(n)
    before[0] = np.nan if prev is None else prev
    before[1:] = v[:-1]
    has_prev = ~np.isnan(before)
    drop = has_prev & (v < before)
    elig = has_prev & ~drop
    idx = np.arange(n)
    next_drop = np.r_[np.minimum.accumulate(np.where(drop, idx, n)[::-1])[::-1], n]
    next_elig = np.r_[np.minimum.accumulate(np.where(elig, idx, n)[::-1])[::-1], n]
    return elig, next_drop, next_elig, t.searchsorted(t + d)


def rising_chain(t: np.ndarray, v: np.ndarray, state, d: int, rearm: bool, plan=None,
                 visited: list | None = None, stop_at: set | None = None):
    """Advance a rising-value alert chain over one key's sorted times ``t`` and values ``v``.

    ``state`` is ``(previous value or None, pending due or None, marked)``.
    Returns ``([due, ...] alerts, new state)``. Once a timer is set at row ``s``
    the chain's state depends on ``s`` alone, so ``visited`` collects the rows
    where timers were set and ``stop_at`` ends the run (new state ``None``) on
    reaching one of them. ``plan`` reuses ``_rising_plan`` arrays for this
    ``t``, ``v``, previous value and ``d``.
    """
    prev, due, marked = state
    n = len(t)
    alerts = []
    if n == 0:
        return alerts, state
    elig, next_drop, next_elig, fires = plan if plan is not None else _rising_plan(t, v, prev, d)

    def after_drop(j):
        return int(next_elig[j + 1]) if j < n else n

    def after_fire(f):
        """Next setter after a timer fired at row ``f``, and whether the chain stays marked."""
        if rearm:
            return (f if elig[f] else after_drop(f)), False
        kk = int(next_drop[f])
        return (after_drop(kk), False) if kk < n else (n, True)

    if due is not None:
        f = int(np.searchsorted(t, due, "left"))
        kd = int(next_drop[0])
        if f < n and f <= kd:
            alerts.append(due)
            due = None
            setter, marked = after_fire(f)
        elif kd < n:
            due, marked = None, False
            setter = after_drop(kd)
        else:
            setter = n
    elif marked:
        kd = int(next_drop[0])
        setter = after_drop(kd) if kd < n else n
        if kd < n:
            marked = False
    else:
        setter = int(next_elig[0])
    while setter < n:
        if stop_at is not None and setter in stop_at:
            return alerts, None
        if visited is not None:
            visited.append(setter)
        due = int(t[setter]) + d
        marked = not rearm
        f = int(fires[setter])
        kd = int(next_drop[setter + 1])
        if f < n and f <= kd:
            alerts.append(due)
            due = None
            setter, marked = after_fire(f)
        elif kd < n:
            due, marked = None, False
            setter = after_drop(kd)
        else:
            setter = n
    return alerts, (float(v[-1]), due, marked)


class _PeriodicChain:
    """Periodic-count chain for ``_keyed_chains``."""

    def __init__(self, d: int):
        self.d = d

    def fresh(self):
        return (0, None)

    def step(self, key, t, v, state):
        fired, state = periodic_chain(t, state, self.d)
        return [(key, due, c) for due, c in fired], state

    def end(self, key, state):
        return [(key, state[1], state[0])] if state[1] is not None else []

    def exit_map(self, t, v):
        """Exit due of a single-key partition for every way a pending timer can enter it."""
        n = len(t)
        m = min(n - 1, int(np.searchsorted(t, t[0] + self.d, "left")))
        on_ref, i = {}, 0
        while True:
            on_ref[i] = True
            nxt = int(np.searchsorted(t, t[i] + self.d, "left"))
            if nxt >= n:
                ref_exit = int(t[i]) + self.d
                break
            i = nxt
        exits = []
        for f in range(m + 1):
            i = f
            while i not in on_ref:
                nxt = int(np.searchsorted(t, t[i] + self.d, "left"))
                if nxt >= n:
                    break
                i = nxt
            exits.append(ref_exit if i in on_ref else int(t[i]) + self.d)
        return {"n": n, "thresholds": t[: m + 1].tolist(), "exits": exits, "all_rows": m == n - 1}

    def apply(self, summary, state):
        count, due = state
        if due is None:
            return (count + summary["n"], summary["exits"][0])
        f = bisect.bisect_left(summary["thresholds"], due)
        if f < len(summary["thresholds"]):
            return (count + summary["n"], summary["exits"][f])
        if not summary["all_rows"]:
            raise AssertionError("pending timer later than one delay after the partition start")
        return (count + summary["n"], due)


class _RisingChain:
    """Rising-value alert chain for ``_keyed_chains``."""

    def __init__(self, d: int, rearm: bool):
        self.d, self.rearm = d, rearm

    def fresh(self):
        return (None, None, False)

    def step(self, key, t, v, state):
        alerts, state = rising_chain(t, v, state, self.d, self.rearm)
        return [(key, due) for due in alerts], state

    def end(self, key, state):
        return [(key, state[1])] if state[1] is not None else []

    def exit_map(self, t, v):
        """Exit (due, marked) of a single-key partition for every way its chain can be entered.

        Entries differ only in the previous value's effect on the first row and in
        which of the first rows a pending timer lands on. One reference chain per
        case is run in full; other entries stop as soon as they reach a row where
        the reference set a timer, since from there on the chains are the same.
        """
        n = len(t)
        m = min(n - 1, int(np.searchsorted(t, t[0] + self.d, "left")))
        pending_marked = not self.rearm
        tables = {}
        for drop0 in (False, True):
            prev = float(v[0]) + (1.0 if drop0 else 0.0)
            plan = _rising_plan(t, v, prev, self.d)
            visited = []
            _, ref = rising_chain(t, v, (prev, None, False), self.d, self.rearm, plan=plan, visited=visited)
            ref_exit, ref_rows = (ref[1], ref[2]), set(visited)

            def exit_of(state):
                _, out = rising_chain(t, v, state, self.d, self.rearm, plan=plan, stop_at=ref_rows)
                return ref_exit if out is None else (out[1], out[2])

            beyond = int(t[-1]) + 1
            after_beyond = exit_of((prev, beyond, pending_marked))
            tables[drop0] = {
                "none": ref_exit,
                "none_marked": exit_of((prev, None, True)),
                "due": [exit_of((prev, int(t[f]), pending_marked)) for f in range(m + 1)],
                "pass": after_beyond[0] == beyond,
                "beyond": after_beyond,
            }
        _, fresh = rising_chain(t, v, (None, None, False), self.d, self.rearm)
        return {"thresholds": t[: m + 1].tolist(), "all_rows": m == n - 1, "v0": float(v[0]),
                "v_last": float(v[-1]), "fresh": (fresh[1], fresh[2]), "tables": tables}

    def apply(self, summary, state):
        prev, due, marked = state
        if prev is None:
            return (summary["v_last"], *summary["fresh"])
        table = summary["tables"][summary["v0"] < prev]
        if due is None:
            return (summary["v_last"], *table["none_marked" if marked else "none"])
        f = bisect.bisect_left(summary["thresholds"], due)
        if f < len(summary["thresholds"]):
            return (summary["v_last"], *table["due"][f])
        if not summary["all_rows"]:
            raise AssertionError("pending timer later than one delay after the partition start")
        if table["pass"]:
            return (summary["v_last"], due, marked)
        return (summary["v_last"], *table["beyond"])


def _entry_states(batches, chain):
    """The state in which each partition takes over its first key, and whether its last key ends there.

    Rows are sorted by key and partition, and only the state of the current key is held.
    """
    key, state, waiting = None, None, None  # waiting: the partition that last handed on the key
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["key"] != key:
                if waiting is not None:
                    found.append({"pid": waiting, "entering": None, "ends": True})
                key, state, waiting = row["key"], None, None
            elif waiting is not None:
                found.append({"pid": waiting, "entering": None, "ends": False})
            if state is not None:
                found.append({"pid": row["pid"], "entering": pickle.dumps(state), "ends": None})
            waiting = row["pid"] if row["gives"] else None
            if row["gives"]:
                blob = pickle.loads(row["blob"])
                state = chain.apply(blob, chain.fresh() if state is None else state) if row["single"] else blob
        yield pa.RecordBatch.from_pylist(found, schema=ENTRIES)
    if waiting is not None:
        yield pa.RecordBatch.from_pylist([{"pid": waiting, "entering": None, "ends": True}], schema=ENTRIES)


def _keyed_chains(df: DataFrame, key: str, ts: str, id_col: str, value: str | None, chain,
                  out_schema: T.StructType, num_partitions: int | None = None) -> DataFrame:
    """Run a per-key timer chain over rows range-partitioned on ``(key, ts, id)``.

    A hot key spans several partitions. A chain's state where it enters a
    partition is only known after the partitions before it, but a pending timer
    can only land on one of the partition's first rows (those less than one
    delay after its start). So each partition that holds a single key reports
    its exit state for each of those few ways in. The reports of a key are then chained
    in order, one at a time, and every partition runs from its exact
    entry state. Partitions holding several keys start their later keys fresh.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, ts, id_col] + ([value] if value else [])
    sort = [key, ts, id_col]
    ordered = (df.select(*cols).repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)
               .withColumn(PARTITION, F.spark_partition_id())
               .checkpoint(eager=True))
    summary_schema = T.StructType([T.StructField("pid", T.IntegerType()), T.StructField("rows", T.LongType()),
                                   T.StructField("single", T.BooleanType()),
                                   T.StructField("first_key", T.StringType()),
                                   T.StructField("last_key", T.StringType()),
                                   T.StructField("blob", T.BinaryType())])

    def arrays(batch):
        t = _micros(batch, ts)
        v = (batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False).astype(float)
             if value else None)
        return t, v

    def summarize(batches):
        pid, first_key, single, rows = -1, None, True, 0
        held_t, held_v = [], []
        current, state = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pid = partition_of(batch)
            rows += batch.num_rows
            t_all, v_all = arrays(batch)
            for k, s, e in _key_runs(batch, key):
                if first_key is None:
                    first_key = k
                if single and k == first_key:
                    held_t.append(t_all[s:e])
                    held_v.append(v_all[s:e] if v_all is not None else None)
                    continue
                single = False
                if k != current:
                    current, state = k, chain.fresh()
                _, state = chain.step(k, t_all[s:e], v_all[s:e] if v_all is not None else None, state)
        if first_key is None:
            row = {"pid": pid, "rows": 0, "single": True, "first_key": None, "last_key": None, "blob": None}
        elif single:
            t = np.concatenate(held_t)
            v = np.concatenate(held_v) if value else None
            row = {"pid": pid, "rows": rows, "single": True, "first_key": first_key, "last_key": first_key,
                   "blob": pickle.dumps(chain.exit_map(t, v))}
        else:
            row = {"pid": pid, "rows": rows, "single": False, "first_key": first_key, "last_key": current,
                   "blob": pickle.dumps(state)}
        yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(summary_schema))

    # a partition takes over its first key and hands on its last one
    reports = ordered.mapInArrow(summarize, summary_schema).where("rows > 0")
    links = reports.select(F.col("last_key").alias("key"), "pid", F.lit(True).alias("gives"), "single", "blob").unionByName(
        reports.where("not single").select(F.col("first_key").alias("key"), "pid", F.lit(False).alias("gives"), "single",
                                           F.lit(None).cast("binary").alias("blob")))
    links_in_order = links.repartition("key").sortWithinPartitions("key", "pid")
    entries = (
        links_in_order.mapInArrow(lambda batches: _entry_states(batches, chain), "pid int, entering binary, ends boolean")
        .groupBy("pid").agg(F.max("entering").alias("entering"), F.max("ends").alias("ends")))
    # one row per partition, so small enough for every task; only a partition's first row carries it
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    started = ordered.join(F.broadcast(entries.withColumnRenamed("pid", PARTITION)), PARTITION, "left").select(
        *cols, F.when(is_first, F.col("entering")).alias("entering"), F.when(is_first, F.col("ends")).alias("ends"))

    def run(batches):
        entering, ends = None, True
        current, state, started = None, None, False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if current is None:
                blob, ends = (batch.column(name)[0].as_py() for name in ("entering", "ends"))
                entering = pickle.loads(blob) if blob else None
            t_all, v_all = arrays(batch)
            out = []
            for k, s, e in _key_runs(batch, key):
                if k != current:
                    if current is not None:
                        out.extend(chain.end(current, state))
                    current = k
                    state = entering if (not started and entering is not None) else chain.fresh()
                    started = True
                emitted, state = chain.step(k, t_all[s:e], v_all[s:e] if v_all is not None else None, state)
                out.extend(emitted)
            if out:
                yield _batch(out, out_schema)
        if current is not None and ends:
            tail = chain.end(current, state)
            if tail:
                yield _batch(tail, out_schema)

    return started.mapInArrow(run, out_schema)


def periodic_counts(df: DataFrame, key: str, ts: str, id_col: str, delay_ms: int,
                    num_partitions: int | None = None) -> DataFrame:
    """Counts reported by a timer set ``delay_ms`` after a row that finds none pending.

    At each row, a pending timer due at or before the row's time fires first and
    reports how many of the key's rows came before this one. Then, if no timer
    is pending, one is set at ``ts + delay``. The count is never reset. Result:
    ``key, fire_ts, reading_count``.
    """
    d = int(delay_ms) * MICROS_PER_MS
    if d <= 0:
        raise ValueError("delay_ms must be positive")
    out_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("fire_ts", T.TimestampType()),
                               T.StructField("reading_count", T.LongType())])
    return _keyed_chains(df, key, ts, id_col, None, _PeriodicChain(d), out_schema, num_partitions)


def rising_alerts(df: DataFrame, key: str, ts: str, id_col: str, value: str, delay_ms: int,
                  rearm: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Alerts when a key's value has not dropped for ``delay_ms`` after it rose or held.

    Per key in ``(ts, id)`` order, at each row: a pending timer due at or before
    the row's time fires (an alert at its due time). Then a row below its
    predecessor cancels the pending timer; otherwise, if there is a predecessor
    and no timer is pending, one is set at ``ts + delay``. With ``rearm=False`` a
    fired timer stays marked, so only a drop lets a new timer be set. Result:
    ``key, alert_ts``.
    """
    d = int(delay_ms) * MICROS_PER_MS
    if d <= 0:
        raise ValueError("delay_ms must be positive")
    out_schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("alert_ts", T.TimestampType())])
    return _keyed_chains(df, key, ts, id_col, value, _RisingChain(d, rearm), out_schema, num_partitions)


def _batch(rows, schema: T.StructType) -> pa.RecordBatch:
    cols = list(zip(*rows))
    arrays = [pa.array(list(cols[0]), type=pa.string()),
              pa.array(list(cols[1]), type=pa.int64()).cast(pa.timestamp("us", tz="UTC"))]
    for extra in cols[2:]:
        arrays.append(pa.array(list(extra), type=pa.int64()))
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)
