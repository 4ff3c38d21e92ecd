"""Per-key logic of the caller on streams, with state and timers kept by Spark.

``in_time_order`` runs a ``KeyLogic`` over the rows of each key. Keys are dealt by hash
into ``KEY_GROUPS`` groups, and each group is one key of Spark's ``transformWithState``, as
every call to its state costs far more than the few rows of most keys. A typed value state
holds what the logic remembers of the group's keys, and a map state the rows that still
wait. They are packed into blocks of consecutive times before they reach the state, as handing
them over one by one takes far longer than all other work on them. Spark's event-time timers wake
a group when the watermark passes the next row or deadline of one of its keys. It then reads its
blocks in order of time, so that only a part of a large group is in memory.

Two inputs are handled as one: tag their rows, union them, and put the tag in ``order``.

No row is lost without a trace. A row that comes after its group has been taken past its
time leaves with ``is_late`` set, and ``run_keyed`` writes it to a table ``late``. A group
without any state counts as taken up to the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from eventlens.functions.time import MICROS_PER_MS, bucket_of, window_end
from eventlens.streaming.io import run_and_close

WINDOWS_TOGETHER = 1_000
KEY_GROUPS = 512  # a checkpoint only fits the number it was begun with
BLOCK_ROWS = 2_000
ROWS_PACKED = 1_000_000  # rows that are packed in one go; fewer leave a group with more and smaller blocks
ROWS_TOGETHER = 400_000  # rows of a group that are read in one go
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASKS_PER_CORE, FEWEST_TASKS = 3, 32

Columns = Mapping[str, Sequence]
Answer = tuple[tuple | None, Columns | None]


class KeyLogic:
    """What to do with one key's rows; all times are epoch microseconds.

    Rows are given and returned as columns: arrays, or a data frame, by name. Those returned
    always have the same columns; the key's own are added to them.

    ``memory`` declares, as columns, what is kept between calls. It is None at first, and
    a key whose memory is None leaves no state behind.
    """

    memory = "nothing boolean"

    def rows(self, key: tuple, memory: tuple | None, rows: dict[str, np.ndarray]) -> Answer:
        """Take rows in order of time; return the new memory and the rows to emit."""
        raise NotImplementedError

    def due(self, memory: tuple) -> int | None:
        """When ``timer`` must be called if no row comes before."""
        return None

    def timer(self, key: tuple, memory: tuple, now: int) -> Answer:
        """The watermark has reached ``now``, which is at or after ``due``."""
        return memory, None


def _packed(rows: pa.Table) -> bytes:
    block = pa.BufferOutputStream()
    with pa.ipc.new_stream(block, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(rows)
    return block.getvalue().to_pybytes()


def _unpacked(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _in_blocks(waits: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack rows into blocks of one group, each with the time of its first row."""
    def blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).sort_by([("key_group", "ascending"), (waits, "ascending")])
        groups, times, rows = rows["key_group"].to_numpy(), rows[waits].to_numpy(), rows.drop_columns("key_group")
        begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist()
        starts = [start for begin, end in zip(begins, [*begins[1:], len(groups)]) for start in range(begin, end, BLOCK_ROWS)]
        packed = [_packed(rows[start:end]) for start, end in zip(starts, [*starts[1:], len(groups)])]
        return pa.RecordBatch.from_pydict({"key_group": groups[starts], "first": times[starts], "block": packed})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= ROWS_PACKED:
                yield blocks(held)
                held, count = [], 0
        if count:
            yield blocks(held)

    return pack


class _InOrder(StatefulProcessor):
    def __init__(self, logic: KeyLogic, columns: T.StructType, keys: list[str], order: list[str], waits: str,
                 results: list[str]):
        self.logic, self.keys, self.order, self.waits, self.results = logic, keys, order, waits, results
        self.names = columns.names
        arrays = lambda fields, prefix="": [f"{prefix}{f.name} array<{f.dataType.simpleString()}>" for f in fields]
        remembered = [*arrays((columns[key] for key in keys), "key_"), *arrays(T.StructType.fromDDL(logic.memory))]
        self.memories, self.nothing = ", ".join(["done bigint", *remembered]), [()] * len(remembered)

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "first bigint, number bigint", "block binary")
        self.kept = handle.getValueState("kept", self.memories)

    def _wake(self, micros: int) -> None:
        self.handle.registerTimer(-(-int(micros) // MICROS_PER_MS))

    def _answer(self, rows: pd.DataFrame, is_late: bool) -> pd.DataFrame:
        absent = dict.fromkeys(name for name in self.results if name not in rows)
        return rows.assign(**absent | {"is_late": is_late})[self.results]

    def _hold(self, blocks: list[tuple[int, bytes]]) -> None:
        """Store blocks, each with its first time, and wake the group at the earliest."""
        number = max((number for _, number in self.waiting.keys()), default=0)
        for number, (first, block) in enumerate(blocks, number + 1):
            self.waiting.updateValue((first, number), (block,))
        self._wake(min(first for first, _ in blocks))

    def _block(self, rows: pa.Table) -> tuple[int, bytes]:
        return pc.min(rows[self.waits]).as_py(), _packed(rows)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = self.kept.get()
        done = kept[0] if kept else timerValues.getCurrentWatermarkInMs() * MICROS_PER_MS
        for frame in rows:
            blocks = []
            for first, block in zip(frame["first"].tolist(), frame["block"]):
                if first > done:
                    blocks.append((first, block))
                    continue
                arrived = _unpacked(block)
                is_late = pc.less_equal(arrived[self.waits], done)
                yield self._answer(arrived.filter(is_late).to_pandas().add_prefix("late_"), True)
                in_time = arrived.filter(pc.invert(is_late))
                if len(in_time):
                    blocks.append(self._block(in_time))
            if blocks:
                self._hold(blocks)

    def _release(self, now: int) -> Iterator[pd.DataFrame]:
        """Take the rows up to ``now`` out of the state, in parts that follow each other in time."""
        blocks = sorted(self.waiting.keys())
        ready = [block for block in blocks if block[0] <= now]
        read, fresh = [], 0
        for block, (following, _) in zip(ready, [*ready[1:], (now + 1, 0)]):
            read.append(_unpacked(self.waiting.getValue(block)[0]))
            self.waiting.removeKey(block)
            fresh += len(read[-1])
            if fresh >= ROWS_TOGETHER or block == ready[-1]:
                rows = pa.concat_tables(read)
                is_ready = pc.less(rows[self.waits], following)
                read, fresh = [rows.filter(pc.invert(is_ready))], 0
                if len(read[0]) < len(rows):
                    yield rows.filter(is_ready).to_pandas()
        if len(blocks) > len(ready):
            self._wake(blocks[len(ready)][0])
        if read and len(read[0]):
            self._hold([self._block(read[0])])

    def _by_key(self, rows: pd.DataFrame) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
        """Each key with its rows in order, copies left out."""
        numbers = rows.groupby(self.keys, sort=False, dropna=False).ngroup().to_numpy()
        places = [numbers, *(rows[name].to_numpy() for name in self.order)]
        sort = np.lexsort(places[::-1])
        changes = [np.append(True, place[sort][1:] != place[sort][:-1]) for place in places]
        is_first = np.logical_or.reduce(changes)
        columns = {name: rows[name].to_numpy()[sort][is_first] for name in self.names}
        starts = np.flatnonzero(changes[0][is_first]).tolist()
        for start, end in zip(starts, [*starts[1:], int(is_first.sum())]):
            yield (tuple(columns[key][start] for key in self.keys),
                   {name: column[start:end] for name, column in columns.items()})

    def _emitted(self, found: list[tuple[tuple, Columns]]) -> pd.DataFrame:
        lengths = [len(rows[next(iter(rows))]) for _, rows in found]
        columns = {name: np.concatenate([rows[name] for _, rows in found]) for name in found[0][1]}
        for name, values in zip(self.keys, zip(*(key for key, _ in found))):
            columns[name] = np.repeat(np.array(values, dtype=object), lengths)
        return self._answer(pd.DataFrame(columns), False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * MICROS_PER_MS
        kept = self.kept.get()
        if kept and kept[0] >= now:
            return  # another timer has brought the group this far
        parts = len(self.keys) + 1
        memories = dict(zip(zip(*kept[1:parts]), zip(*kept[parts:]))) if kept else {}
        found: list[tuple[tuple, Columns]] = []

        def take(key: tuple, answer: Answer) -> None:
            memory, emitted = answer
            if memory is None:
                memories.pop(key, None)
            else:
                memories[key] = memory
            if emitted is not None and len(emitted[next(iter(emitted))]):
                found.append((key, emitted))

        for rows in self._release(now):
            for key, part in self._by_key(rows):
                take(key, self.logic.rows(key, memories.get(key), part))
            if found:
                yield self._emitted(found)
                found.clear()
        for key, memory in list(memories.items()):
            due = self.logic.due(memory)
            if due is not None and due <= now:
                take(key, self.logic.timer(key, memory, now))
        deadlines = [due for due in map(self.logic.due, memories.values()) if due is not None]
        if deadlines:
            self._wake(min(deadlines))
        if memories or self.waiting.exists():
            columns = zip(*((*key, *memory) for key, memory in memories.items())) if memories else self.nothing
            self.kept.update((now, *map(list, columns)))
        else:
            self.kept.clear()
        if found:
            yield self._emitted(found)

    def close(self) -> None:
        pass


def _plain(schema: T.StructType) -> T.StructType:
    """The schema with times as epoch microseconds."""
    return T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema])


def in_time_order(stream: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], delay_ms: int,
                  logic: KeyLogic, results: str, waits_for: str | None = None) -> DataFrame:
    """Run ``logic`` over each key's rows in the order of ``ts`` and ``order``.

    Rows reach it once the watermark, ``delay_ms`` behind the latest ``ts``, has passed them, or has passed the
    column ``waits_for``. Rows that agree in ``ts`` and ``order`` are copies and count once.
    Returns the columns of ``results``, then ``is_late`` and, for late rows, those of the input with the prefix
    ``late_``. Columns of whole numbers or times must not hold nulls, as pandas can't tell them apart.
    """
    columns, found = stream.schema, T.StructType.fromDDL(results)
    everything = T.StructType([*found, T.StructField("is_late", T.BooleanType()),
                               *(T.StructField(f"late_{f.name}", f.dataType) for f in columns)])
    # as plain numbers the times no longer count as event time, so Spark passes late rows on
    micros = lambda f: F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
    times = lambda f: F.timestamp_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
    processor = _InOrder(logic, _plain(columns), list(keys), [ts, *order], waits_for or ts, everything.names)
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("key_group")
    return (
        stream.withWatermark(ts, f"{int(delay_ms)} milliseconds").select(*map(micros, columns), group)
        .mapInArrow(_in_blocks(waits_for or ts), "key_group bigint, first bigint, block binary").groupBy("key_group")
        .transformWithStateInPandas(processor, _plain(everything), "append", "EventTime").select(*map(times, everything))
    )


WindowFunction = Callable[[Any, int, int, dict[str, np.ndarray]], Columns | None]


class _EachWindow(KeyLogic):
    def __init__(self, function: WindowFunction, size: int):
        self.function, self.size = function, size

    def rows(self, key, memory, rows):
        closes = rows["closes"]
        starts = [0, *(np.flatnonzero(closes[1:] != closes[:-1]) + 1).tolist(), len(closes)]
        found = []
        for start, end in zip(starts, starts[1:]):
            closed = int(closes[start])
            part = self.function(key[0], closed - self.size, closed, {name: rows[name][start:end] for name in rows})
            if part is not None and len(part[next(iter(part))]):
                found.append(part)
        return None, {name: np.concatenate([part[name] for part in found]) for name in found[0]} if found else None


def window_apply_stream(stream: DataFrame, key: str, ts: str, order: Sequence[str], size_ms: int, delay_ms: int,
                        function: WindowFunction, results: str) -> DataFrame:
    """Call ``function(key, start, end, rows)`` once for each key and tumbling window, when the watermark closes it.

    ``function`` gets and returns rows as columns, as a ``KeyLogic`` does; all times are epoch microseconds. The rest is
    as in ``in_time_order``.
    A key's rows are kept apart by stretches of ``WINDOWS_TOGETHER`` windows, so a hot key is shared by many tasks.
    """
    windows = stream.withColumn("closes", window_end(ts, size_ms)).withColumn(
        "stretch", bucket_of(ts, size_ms * WINDOWS_TOGETHER))
    return in_time_order(windows, [key, "stretch"], ts, order, delay_ms,
                         _EachWindow(function, int(size_ms) * MICROS_PER_MS), results, waits_for="closes")


@contextmanager
def _keyed_settings(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store, the only one that keeps lists and timers, and few partitions.

    In every micro-batch each partition opens a state store and a Python worker's connection to it, which takes longer
    than the work on a small share of the groups. A checkpoint keeps the number it was begun with.
    """
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, FEWEST_TASKS)
    settings = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                SHUFFLE_PARTITIONS: str(min(tasks, int(spark.conf.get(SHUFFLE_PARTITIONS))))}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_keyed(spark: SparkSession, out: str, build: Callable[[DataFrame], DataFrame], table: str, clock: str,
              key: str, finish: bool = True) -> DataFrame:
    """Run a stream of ``in_time_order`` over what is available and return its results.

    Late rows go to ``<out>/late``. The other arguments are those of ``run_and_close``.
    """
    def on_time(rows: DataFrame) -> DataFrame:
        return rows.where("not is_late").select(*rows.columns[:rows.columns.index("is_late")])

    def late(rows: DataFrame) -> DataFrame:
        names = rows.columns[rows.columns.index("is_late") + 1:]
        return rows.where("is_late").select(*(F.col(name).alias(name.removeprefix("late_")) for name in names))

    with _keyed_settings(spark):
        return run_and_close(spark, out, build, table, clock, key, finish, result=on_time, sides={"late": late})
