"""Caller-supplied folds whose result depends on the order of the rows.

A fold such as exponential smoothing gives a value after every row of a key.
To spread a key with very many rows over many tasks, its rows are cut into time
slots. The fold sums up what a slot does to any value that enters it; these
sums are chained per key, and then every slot works out its own rows.
Many keys share a group of rows, as handing over a group takes longer than folding a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Length of a slot as a power of two in microseconds, about 71 minutes
SLOT_BITS = 32
KEY_GROUPS = 128


@dataclass(frozen=True)
class OrderedFold:
    """The functions of a fold; ``value`` is None before the first row of a key.

    * ``effect(rows)``: what consecutive rows do to a value, as one number per name in ``effects``
    * ``leave(value, effect)``: the value after rows with that effect
    * ``follow(value, rows)``: the value after each of the rows
    """

    effects: Sequence[str]
    effect: Callable[[pd.DataFrame], Sequence[float]]
    leave: Callable[[float | None, dict[str, float]], float]
    follow: Callable[[float | None, pd.DataFrame], Any]


def fold_in_order(df: DataFrame, key: str, order: Sequence[str], fold: OrderedFold, alias: str,
                  slot_bits: int = SLOT_BITS) -> DataFrame:
    """Add the value of ``fold`` after each row of its ``key``, as the double column ``alias``.

    ``order`` is a total order that starts with a timestamp. One task holds the
    rows of a group of keys within a slot, and one row for each slot of these keys.
    """
    order = list(order)
    slotted = df.withColumn("_slot", F.shiftright(F.unix_micros(order[0]), slot_bits)).withColumn(
        "_keys", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)))
    columns = [*df.columns, alias]
    place = [slotted.schema[name] for name in (key, "_slot", "_keys")]

    def by_key(rows: pd.DataFrame, order: list[str]) -> Iterator[pd.DataFrame]:
        """The rows of each key, in order."""
        numbers = pd.factorize(rows[key], use_na_sentinel=False)[0]
        rows = rows.assign(_number=numbers).sort_values(["_number", *order], ignore_index=True)
        starts = np.flatnonzero(np.diff(rows["_number"], prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            yield rows.iloc[start:end]

    def sum_up(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [[part[key].iat[0], part["_slot"].iat[0], part["_keys"].iat[0], *fold.effect(part)] for part in by_key(rows, order)],
            columns=[key, "_slot", "_keys", *fold.effects])

    def chain(slots: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for part in by_key(slots, ["_slot"]):
            value = None
            for effect in part[list(fold.effects)].to_dict("records"):
                parts.append(value)
                value = fold.leave(value, effect)
        return pd.concat(by_key(slots, ["_slot"]))[[key, "_slot"]].assign(_entering=np.array(parts, dtype=float))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        values, parts = [], []
        for part in by_key(rows, order):
            entering = part["_entering"].iat[0]
            values.append(np.asarray(fold.follow(None if pd.isna(entering) else entering, part), dtype=float))
            parts.append(part)
        return pd.concat(parts).assign(**{alias: np.concatenate(values)})[columns]

    effects = slotted.groupBy("_keys", "_slot").applyInPandas(
        sum_up, T.StructType([*place, *(T.StructField(name, T.DoubleType()) for name in fold.effects)]))
    entering = effects.groupBy("_keys").applyInPandas(
        chain, T.StructType([slotted.schema[key], slotted.schema["_slot"], T.StructField("_entering", T.DoubleType())]))
    return slotted.join(entering, [key, "_slot"]).groupBy("_keys", "_slot").applyInPandas(
        follow, T.StructType([*df.schema.fields, T.StructField(alias, T.DoubleType())]))


def smoothing(column: str, weight: float) -> OrderedFold:
    """Exponential smoothing: ``weight`` of each new number and the rest of the value before it.

    The value of a key's first row is its number.
    """
    def follow(value: float | None, rows: pd.DataFrame) -> np.ndarray:
        numbers = rows[column].to_numpy(float)
        entered = np.concatenate([numbers[:1] if value is None else [value], numbers])
        return pd.Series(entered).ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]

    def effect(rows: pd.DataFrame) -> tuple[float, float, float]:
        return rows[column].iat[0], (1 - weight) ** len(rows), follow(0.0, rows)[-1]

    def leave(value: float | None, effect: dict[str, float]) -> float:
        return effect["added"] + effect["remaining"] * (effect["first"] if value is None else value)

    return OrderedFold(("first", "remaining", "added"), effect, leave, follow)
