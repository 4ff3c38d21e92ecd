"""Caller-supplied logic, run with Arrow batches.

Prefer Column expressions; these wrappers are for logic that needs Python.
Every one of them passes whole Arrow batches to pandas, never single rows:

* ``map_column`` / ``filter_rows``: a vectorised scalar function or predicate
  (``pandas_udf``), usable inside ``select`` and ``where``.
* ``flat_map``: zero or more output rows per input row (``mapInPandas``).
* ``register_table_function``: the same for SQL queries, with a lateral join.
* ``rich_map``: a map with set-up once per task before the first row and
  tear-down once per task after the last row (``mapInPandas`` + ``finally``).
* ``fold``: an accumulator with add/merge/result per group. Each Arrow batch
  is folded into one partial per group before the shuffle, so a hot group sends
  a row per batch and not its rows to the task that merges it.
* ``window_apply``: a function over key, window bounds and all rows of a window;
  tasks slice their sorted batches into windows.
* ``keyed_process``: per-key logic with state (and timers kept in that state)
  over one input or a tagged union of two. Rows are hash-partitioned by key and
  sorted; each task streams its batches through one processor per key, so a
  key's rows are never gathered in memory at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from eventlens.operators.windows import with_window


def map_column(fn: Callable[[pd.Series], pd.Series], column: str | Column,
               return_type: T.DataType | str) -> Column:
    """Apply a vectorised ``Series -> Series`` function to a column."""
    udf = pandas_udf(fn, return_type)
    return udf(F.col(column) if isinstance(column, str) else column)


def filter_rows(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], column: str) -> DataFrame:
    """Keep rows where a vectorised predicate on ``column`` is true (null counts as false)."""
    flag = map_column(predicate, column, T.BooleanType())
    return df.where(F.coalesce(flag, F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` on every batch of rows; it may return any number of rows per input row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def register_table_function(spark: SparkSession, name: str, fn: Callable[..., Iterator[tuple]], schema: str) -> None:
    """Make ``fn`` callable in SQL as ``FROM table, LATERAL name(column, ...)``; it yields the rows for one input row.

    SQL calls it row by row, so prefer ``flat_map`` for whole tables.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, F.udtf(Rows, returnType=schema))


def rich_map(df: DataFrame, fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
             schema: T.StructType | str, open_fn: Callable[[], Any] | None = None,
             close_fn: Callable[[Any], None] | None = None) -> DataFrame:
    """Map batches with per-task resources.

    ``open_fn()`` runs once per task before its first row and returns a context
    passed to ``fn(batch, context)``; ``close_fn(context)`` runs once per task
    after its last row, also when the task fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = open_fn() if open_fn else None
        try:
            for pdf in batches:
                yield fn(pdf, context)
        finally:
            if close_fn:
                close_fn(context)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Accumulator:
    """A user fold in three vectorised parts.

    ``add(rows, keys)`` creates one partial row per key of a pandas batch (the
    keys plus the ``state`` columns); ``merge(partials, keys)`` joins the partials
    of each key into one and keeps the keys in order of appearance
    (``groupby(keys, sort=False, dropna=False)`` does); ``result(frame)`` turns
    merged rows into the output columns. Rows and partials come in any order, so
    ``merge`` must not depend on it.
    """

    add: Callable[[pd.DataFrame, list], pd.DataFrame]
    state: dict[str, str]
    merge: Callable[[pd.DataFrame, list], pd.DataFrame]
    result: Callable[[pd.DataFrame], pd.DataFrame]


def fold(df: DataFrame, keys: Sequence[str], acc: Accumulator, schema: T.StructType | str) -> DataFrame:
    """Fold each group of ``keys`` with ``acc``; ``schema`` is that of ``acc.result``'s output.

    Partials are made per Arrow batch where the rows are read. Those of a key then
    stand together in one task, which merges them batch by batch and holds only
    the last key's partial in between.
    """
    keys = list(keys)
    columns = keys + list(acc.state)
    partial_schema = T.StructType([df.schema[k] for k in keys] + [T.StructField(n, T.DataType.fromDDL(t))
                                                                  for n, t in acc.state.items()])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield acc.add(pdf, keys)[columns]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # more partials of this key may follow
        for pdf in batches:
            if len(pdf):
                merged = acc.merge(pdf if last is None else pd.concat([last, pdf], ignore_index=True), keys)[columns]
                last = merged.iloc[-1:]
                if len(merged) > 1:
                    yield acc.result(merged.iloc[:-1])
        if last is not None:
            yield acc.result(last)

    return (df.mapInPandas(partials, partial_schema).repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(finish, schema))


def fold_partials(df: DataFrame, keys: Sequence[str], acc: Accumulator, earlier: DataFrame | None = None) -> DataFrame:
    """The merged partial of each key, without ``acc.result``, to be continued later.

    ``earlier`` holds partials of the same keys from a former call; they are merged with those of ``df``.
    """
    keys = list(keys)
    schema = T.StructType([*(df.schema[k] for k in keys), *T.StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in acc.state.items()))])
    unfinished = replace(acc, result=lambda merged: merged)
    partials = fold(df, keys, unfinished, schema)
    if earlier is None:
        return partials
    return fold(earlier.select(*schema.names).unionByName(partials), keys,
                replace(unfinished, add=lambda rows, _: rows), schema)


def window_apply(df: DataFrame, key: str, clock: str, size_ms: int,
                 fn: Callable[[Any, Any, Any, dict[str, np.ndarray]], Any],
                 schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and tumbling window.

    ``fn`` gets the rows as one array per column, as a data frame for each of many
    small windows would cost more than the function. It returns a dict (one output
    row), a list of dicts, or ``None``. Rows
    are partitioned and sorted by (key, window) and each task slices its own
    batches into windows, so there is no Arrow round trip per window.
    """
    windowed = with_window(df, clock, size_ms)
    ordered = windowed.repartition(key, "window_start").sortWithinPartitions(key, "window_start")
    names = T.DataType.fromDDL(schema).names if isinstance(schema, str) else schema.names

    def emit(out, res):
        if res is None:
            return
        if isinstance(res, dict):
            out.append(res)
        elif isinstance(res, pd.DataFrame):
            out.extend(res.to_dict("records"))
        else:
            out.extend(res)

    def apply(pdf: pd.DataFrame, starts: list[int]) -> Iterator[pd.DataFrame]:
        """Call ``fn`` for the windows between ``starts``."""
        out: list = []
        columns = {name: pdf[name].to_numpy() for name in pdf.columns}
        bounds = (pdf[name].iloc[starts[:-1]] for name in (key, "window_start", "window_end"))
        for s, e, *window in zip(starts, starts[1:], *bounds):
            emit(out, fn(*window, {name: column[s:e] for name, column in columns.items()}))
        if out:
            yield pd.DataFrame(out, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            if not len(pdf):
                continue
            if held is not None:
                pdf = pd.concat([held, pdf], ignore_index=True)
            ks, ws = pdf[key], pdf["window_start"]
            starts = ((ks != ks.shift()) | (ws != ws.shift())).to_numpy().nonzero()[0].tolist()
            yield from apply(pdf, starts)
            held = pdf.iloc[starts[-1]:].reset_index(drop=True)
        if held is not None:
            yield from apply(held, [0, len(held)])

    return ordered.mapInPandas(run, schema)


def keyed_process(df: DataFrame, key: str, order: Sequence[str], processor: Callable[[], Any],
                  schema: T.StructType | str) -> DataFrame:
    """Run ``processor().process(rows)`` over each key's rows in ``order``.

    ``processor`` builds a fresh object for every key; its ``process`` is called
    with consecutive pandas slices of that key's rows (in order) and returns the
    rows to emit. An optional ``finish()`` returns rows to emit after the key's
    last row (pending timers firing at end of input).
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, current = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key]
            starts = (keys != keys.shift()).to_numpy().nonzero()[0].tolist() + [len(pdf)]
            for s, e in zip(starts[:-1], starts[1:]):
                k = keys.iloc[s]
                if current is None or k != current_key:
                    if current is not None and hasattr(current, "finish"):
                        tail = current.finish()
                        if tail is not None and len(tail):
                            yield tail
                    current_key, current = k, processor()
                out = current.process(pdf.iloc[s:e])
                if out is not None and len(out):
                    yield out
        if current is not None and hasattr(current, "finish"):
            tail = current.finish()
            if tail is not None and len(tail):
                yield tail

    return ordered.mapInPandas(run, schema)
