"""Projections, filters and side outputs.

A side output is not a partition: every row stays in the main output, and the
rows matching a predicate also produce a message on a second output. In batch
both outputs are plain DataFrames over the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_output(df: DataFrame, predicate: Column, message: Column,
                columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(main, side)``: main is ``df`` unchanged; side holds matching rows plus ``message``.

    A null predicate counts as false.
    """
    side = df.where(F.coalesce(predicate, F.lit(False)))
    if columns is not None:
        side = side.select(*columns)
    return df, side.withColumn("message", message)


def split_by(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """``(rows where flag is false, rows where flag is true)``."""
    return df.where(~F.col(flag)), df.where(F.col(flag))


def select_values(df: DataFrame, column: str, chosen: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``chosen`` exactly; other values give nothing."""
    return df.where(F.col(column).isin(list(chosen)))


def repeat_each(df: DataFrame, column: str, times: int, alias: str | None = None) -> DataFrame:
    """Each value of ``column`` emitted ``times`` times (nulls included)."""
    return df.select(F.explode(F.array_repeat(F.col(column), times)).alias(alias or column)) if times != 1 \
        else df.select(F.col(column).alias(alias or column))


def level_of(signal: str, threshold: float, high: str = "HIGH", low: str = "LOW") -> Column:
    """``high`` when the signal is strictly above ``threshold``, else ``low``; null stays null."""
    s = F.col(signal)
    return F.when(s.isNull(), F.lit(None)).when(s > F.lit(threshold), F.lit(high)).otherwise(F.lit(low))
