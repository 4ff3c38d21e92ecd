"""Timestamp helpers on epoch microseconds.

Durations are given in milliseconds throughout the library. Arithmetic goes
through ``unix_micros`` so results are exact and independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plus_ms(ts: Column | str, ms: int | Column) -> Column:
    """``ts`` shifted by ``ms`` milliseconds (negative moves back); null if no timestamp can hold the result."""
    ms_col = ms if isinstance(ms, Column) else F.lit(int(ms))
    return F.timestamp_micros(F.try_add(F.unix_micros(_as_col(ts)), ms_col * F.lit(MICROS_PER_MS)))


def window_start(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``; null if no timestamp can hold it."""
    us = F.unix_micros(_as_col(ts))
    size_us = F.lit(int(size_ms) * MICROS_PER_MS)
    return F.timestamp_micros(F.try_subtract(us, F.pmod(us, size_us)))


def window_end(ts: Column | str, size_ms: int) -> Column:
    return plus_ms(window_start(ts, size_ms), size_ms)


def bucket_of(ts: Column | str, width_ms: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_ms`` holding ``ts``."""
    us = F.unix_micros(_as_col(ts))
    return F.floor(us / F.lit(int(width_ms) * MICROS_PER_MS)).cast("bigint")


def window_label(start: Column | str, end: Column | str) -> Column:
    """Text label ``start:<ms>,end:<ms>`` of window bounds in epoch milliseconds."""
    return F.format_string("start:%d,end:%d", F.unix_millis(_as_col(start)),
                           F.unix_millis(_as_col(end)))
