"""Keyed running aggregates: one output row per input row, in arrival order.

These are the per-input results a keyed ``sum``/``max``/``reduce`` prints after
every record. They run as keyed ordered scans, so a hot key is spread over
several range partitions instead of one window partition. ``final_*`` helpers
give the last value per key with a plain aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Running, ordered_scan

# Field-by-field fold presets: column -> how it folds.
FOLDS = ("first", "last", "max", "min", "count", "sum")


def running_fold(df: DataFrame, key: str, order: Sequence[str], spec: dict[str, str],
                 suffix: str = "") -> DataFrame:
    """Fold each column of ``spec`` with its rule over the key's rows so far.

    ``spec`` maps a column to ``first``, ``last``, ``max``, ``min``, ``count`` or ``sum``;
    outputs are named ``<rule>_<column><suffix>``.
    """
    runs = []
    for col, rule in spec.items():
        if rule not in FOLDS:
            raise ValueError(f"unknown fold {rule!r} for {col}")
        runs.append(Running(rule, None if rule == "count" else col, f"{rule}_{col}{suffix}"))
    return ordered_scan(df, order, runs, keys=[key])


def running_argmax(df: DataFrame, key: str, order: Sequence[str], value: str,
                   payload: dict[str, str]) -> DataFrame:
    """Columns of the row holding the key's largest ``value`` so far; ties keep the earlier row."""
    return ordered_scan(df, order, [Running("argmax", value, "_best", payload=payload)], keys=[key])


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, alias: str = "running_sum") -> DataFrame:
    """Total of ``value`` over the key's rows up to and including this one (the keyed ``sum`` a stream prints)."""
    return ordered_scan(df, order, [Running("sum", value, alias)], keys=[key])


def running_count(df: DataFrame, key: str, order: Sequence[str], alias: str = "running_count") -> DataFrame:
    """Rows of the same key up to and including this one."""
    return ordered_scan(df, order, [Running("count", None, alias)], keys=[key])


def final_max_with_first(df: DataFrame, key: str, value: str, first_col: str,
                         order: Sequence[str]) -> DataFrame:
    """Per key: largest ``value``, ``first_col`` of the first row in ``order`` and the row count."""
    return df.groupBy(key).agg(
        F.max(value).alias(f"max_{value}"),
        F.min_by(F.col(first_col), F.struct(*[F.col(o) for o in order])).alias(f"first_{first_col}"),
        F.count(F.lit(1)).alias("row_count"),
    )
