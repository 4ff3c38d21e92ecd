"""Time-bounded joins between two keyed inputs.

An interval join on ``key`` alone compares every pair of a key's rows, which
explodes on a hot key. Both joins here add a time bucket to the equi-join key,
so a row only meets rows of its own key in one or two buckets. AQE's skew-join
handling can still split a heavy (key, bucket) partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS, window_end, window_start


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Inner join with ``left.ts + lower <= right.ts <= left.ts + upper``, both ends inclusive.

    Column names of the two sides must be distinct apart from ``key``; the key
    appears once in the result. ``bucket_ms`` defaults to the interval length.
    """
    if upper_ms < lower_ms:
        raise ValueError("upper_ms must not be below lower_ms")
    width_us = int(bucket_ms or max(upper_ms - lower_ms, 1)) * MICROS_PER_MS
    lo_us = int(lower_ms) * MICROS_PER_MS
    hi_us = int(upper_ms) * MICROS_PER_MS
    l_us = F.unix_micros(F.col(left_ts))
    first_b = F.floor((l_us + F.lit(lo_us)) / F.lit(width_us)).cast("bigint")
    last_b = F.floor((l_us + F.lit(hi_us)) / F.lit(width_us)).cast("bigint")
    lkey = f"_lkey_{key}"
    lhs = (left.withColumnRenamed(key, lkey)
           .withColumn("_bucket", F.explode(F.sequence(first_b, last_b))))
    rhs = right.withColumn("_bucket", F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width_us))
                           .cast("bigint"))
    r_us = F.unix_micros(rhs[right_ts])
    l_us2 = F.unix_micros(lhs[left_ts])
    cond = ((lhs[lkey] == rhs[key]) & (lhs["_bucket"] == rhs["_bucket"])
            & (r_us >= l_us2 + F.lit(lo_us)) & (r_us <= l_us2 + F.lit(hi_us)))
    joined = lhs.join(rhs, cond, "inner")
    return joined.drop(lhs["_bucket"]).drop(rhs["_bucket"]).drop(lkey)


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """All pairs with equal key whose times fall in the same tumbling window."""
    lhs = (left.withColumn("window_start", window_start(left_ts, size_ms))
           .withColumn("window_end", window_end(left_ts, size_ms)))
    rhs = right.withColumn("window_start", window_start(right_ts, size_ms)).withColumnRenamed(key, "_rkey")
    joined = lhs.join(rhs, (lhs[key] == rhs["_rkey"]) & (lhs["window_start"] == rhs["window_start"]))
    return joined.drop(rhs["window_start"]).drop("_rkey")
