"""Next events of the same key within a time bound, for event-sequence patterns.

Patterns such as "three adjacent failures within 5 s" or "a create followed by
a pay within 5 s" only look at the next few events of a key, and only at
events less than ``within`` after the first one. Rows are grouped by key and a
coarse time bucket; each row is also copied, as a halo, into the previous bucket
when it lies less than ``within`` after that bucket's end. Inside a (key,
bucket) group, ``lead`` then sees every event that can belong to a match that
starts in the bucket. A hot key is split by time rather than held by one task.

Guarantee: ``next_i`` is the key's true i-th next event whenever it is less
than ``within`` after the row; when it is null, the true i-th next event (if
any) is at least ``within`` later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.time import MICROS_PER_MS

# Default bucket: twenty time bounds wide, so about 1/20 of the rows are copied
# into the previous bucket as halo, while a hot key is cut into short slices.
BUCKETS_PER_BOUND = 20
MIN_BUCKET_MS = 1_000


def with_next_events(df: DataFrame, key: str, order: Sequence[str], ts_col: str, within_ms: int,
                     steps: int, columns: Sequence[str], bucket_ms: int | None = None) -> DataFrame:
    """Add struct columns ``next_1 .. next_<steps>`` holding ``columns`` of the following events.

    ``order`` is the total order within a key and must start with ``ts_col``.
    """
    if order[0] != ts_col:
        raise ValueError("order must start with the time column")
    width_ms = int(bucket_ms or max(MIN_BUCKET_MS, BUCKETS_PER_BOUND * int(within_ms)))
    if width_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    width_us = width_ms * MICROS_PER_MS
    us = F.unix_micros(F.col(ts_col))
    bucket = F.floor(us / F.lit(width_us)).cast("bigint")
    near_start = us - (bucket * F.lit(width_us)) < F.lit(int(within_ms) * MICROS_PER_MS)
    # One pass: every row goes to its own bucket, and rows near a bucket start also to the previous one.
    buckets = F.when(near_start, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    both = (df.withColumn("_home", bucket).withColumn("_bucket", F.explode(buckets))
            .withColumn("_halo", F.col("_bucket") != F.col("_home")).drop("_home"))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    payload = F.struct(*[F.col(c) for c in columns])
    out = both
    for i in range(1, steps + 1):
        out = out.withColumn(f"next_{i}", F.lead(payload, i).over(w))
    return out.where(~F.col("_halo")).drop("_bucket", "_halo")
