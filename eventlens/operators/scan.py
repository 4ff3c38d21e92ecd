"""Running aggregates over a global or per-key order, split across many tasks.

A running value in arrival order (a watermark, a running maximum, a count so
far) needs everything that came before. ``Window.orderBy`` without
``partitionBy`` would move every row to one task, and ``partitionBy(key)`` puts a
hot key in one task. ``ordered_scan`` cuts the order into slots instead:

1. every slot is reduced to one row, with partial aggregates before the shuffle;
2. a window over these few rows gives what precedes each slot;
3. that row joins the slot as its first one, and a window per slot does the rest.

The slots of a global order are many themselves, so they are cut into longer
slots in the same way. All of it is one lazy plan of Spark's own operators.

Supported running kinds: ``max``, ``min``, ``last`` (last non-null value),
``first`` (value of the key's first row), ``count`` (rows), ``sum`` (nulls
count as nothing) and ``argmax`` (columns of the row holding the largest value,
earliest on ties). Each can be inclusive (this row counted) or exclusive
(strictly earlier rows only), except ``argmax`` and ``first``, which are inclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("max", "min", "last", "first", "count", "sum", "argmax")
MERGES = {"max": F.max, "min": F.min, "last": F.max, "first": F.min, "count": F.sum, "sum": F.sum, "argmax": F.max}

# Slot lengths as powers of two: microseconds (about 1 s and 67 s) or values of an integer column
TIME_SLOT_BITS, KEYED_TIME_SLOT_BITS, NUMBER_SLOT_BITS = 20, 26, 12
LONGER_SLOT_BITS = 22
CARRIED = "__carried"


@dataclass(frozen=True)
class Running:
    """One running output column.

    ``payload`` (``argmax`` only) maps output column names to the input columns
    copied from the row that holds the running maximum of ``column``.
    """

    kind: str
    column: str | None
    alias: str
    inclusive: bool = True
    payload: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"{self.kind} needs a column")
        if self.kind in ("argmax", "first") and not self.inclusive:
            raise ValueError(f"{self.kind} is inclusive only")


def _number(df: DataFrame, column: str) -> Column:
    """A timestamp or integer column as a bigint in the same order."""
    is_time = isinstance(df.schema[column].dataType, T.TimestampType)
    return F.unix_micros(column) if is_time else F.col(column).cast("bigint")


def _state(df: DataFrame, spec: Running, order_by: Sequence[str]) -> Column:
    """What a row adds to ``spec``, in a form that ``MERGES`` can combine in any order."""
    if spec.kind == "count":
        return F.lit(1).cast("bigint")
    value = F.col(spec.column)
    if spec.kind == "first":
        return F.struct(*order_by, value.alias("value"))
    if spec.kind == "last":
        return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))
    if spec.kind == "argmax":
        earliest = [(-_number(df, c)).alias(f"order_{i}") for i, c in enumerate(order_by)]
        return F.when(value.isNotNull(), F.struct(
            value.alias("value"), *earliest, *(F.col(c).alias(name) for name, c in spec.payload.items())))
    return value


def _results(spec: Running, state: str) -> list[Column]:
    if spec.kind == "argmax":
        return [F.col(state)[name].alias(name) for name in spec.payload]
    if spec.kind in ("first", "last"):
        return [F.col(state)["value"].alias(spec.alias)]
    if spec.kind in ("count", "sum"):
        return [F.coalesce(state, F.lit(0)).alias(spec.alias)]
    return [F.col(state).alias(spec.alias)]


def _run(rows: DataFrame, groups: list[list[str]], order: Sequence[str], merges: dict[str, Callable],
         ends: dict[str, int], descending: bool) -> DataFrame:
    """Replace each state by the merged states of the rows up to ``ends`` (0: this row, -1: the one before).

    ``groups`` lists the grouping columns from the shortest slots to what the order runs over.
    """
    group, *longer = groups
    direction = F.desc if descending else F.asc
    first = []
    if longer:
        totals = rows.groupBy(*dict.fromkeys(name for names in groups for name in names)).agg(
            *(merge(state).alias(state) for state, merge in merges.items()))
        before = _run(totals, longer, [group[-1]], merges, dict.fromkeys(merges, -1), descending)
        rows = rows.withColumn(CARRIED, F.lit(False)).unionByName(
            before.withColumn(CARRIED, F.lit(True)), allowMissingColumns=True)
        first = [F.desc(CARRIED)]
    window = Window.partitionBy(*group).orderBy(*first, *map(direction, order))
    rows = rows.withColumns({
        state: merge(state).over(window.rowsBetween(Window.unboundedPreceding, ends[state]))
        for state, merge in merges.items()})
    return rows.filter(~F.col(CARRIED)).drop(CARRIED) if longer else rows


def ordered_scan(df: DataFrame, order_by: Sequence[str], specs: Sequence[Running], keys: Sequence[str] = (), *,
                 descending: bool = False, slot_bits: int | None = None) -> DataFrame:
    """Add running columns over ``keys + order_by`` order; see the module docstring.

    ``order_by`` must make the order total (end it with a unique id), and its
    first column, a timestamp or an integer, decides the slot. ``descending``
    turns the whole order round, for ``max``, ``min``, ``count`` and ``sum``. One
    task holds the rows of a slot (of a key, if there are ``keys``), which is
    2 ** ``slot_bits`` microseconds or values long.
    """
    if descending and any(s.kind in ("first", "last", "argmax") for s in specs):
        raise ValueError("first, last and argmax follow the ascending order only")
    if slot_bits is None:
        is_time = isinstance(df.schema[order_by[0]].dataType, T.TimestampType)
        slot_bits = (KEYED_TIME_SLOT_BITS if keys else TIME_SLOT_BITS) if is_time else NUMBER_SLOT_BITS
    # never negative, so that the longest slot of a global order holds everything; nulls come first
    place = F.coalesce(_number(df, order_by[0]) + F.lit(1 << 62), F.lit(0))
    lengths = [slot_bits] if keys else [slot_bits, slot_bits + LONGER_SLOT_BITS, 63]
    slots = {f"__slot_{i}": F.shiftright(place, bits) for i, bits in enumerate(lengths)}
    groups = [[*keys, "__slot_0"], [*keys]] if keys else [[name] for name in slots]

    states = {f"__state_{i}": spec for i, spec in enumerate(specs)}
    rows = df.select("*", *(slot.alias(name) for name, slot in slots.items()),
                     *(_state(df, spec, order_by).alias(state) for state, spec in states.items()))
    scanned = _run(
        rows, groups, order_by, {state: MERGES[spec.kind] for state, spec in states.items()},
        {state: 0 if spec.inclusive else -1 for state, spec in states.items()}, descending)
    return scanned.select(*df.columns, *(c for state, spec in states.items() for c in _results(spec, state)))
