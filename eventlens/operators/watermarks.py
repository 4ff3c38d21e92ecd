"""Event-time watermarks in arrival order, and the lateness rules built on them.

The watermark a row meets is the largest event time among rows that arrived
strictly before it, minus an out-of-orderness delay, minus one millisecond. It
is null before the first row and advances after every row, which is the
deterministic limit of a periodically refreshed watermark. The running maximum
is an :func:`~eventlens.operators.scan.ordered_scan` over the arrival order, so
no single task sees every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.time import plus_ms, window_end, window_start
from eventlens.operators.scan import Running, ordered_scan


def with_watermark(df: DataFrame, ts_col: str, arrival_order: Sequence[str],
                   delay_ms: int, out_col: str = "watermark") -> DataFrame:
    """Add the watermark each row meets, over all keys together."""
    scanned = ordered_scan(df, arrival_order, [Running("max", ts_col, "_max_before", inclusive=False)])
    return (scanned.withColumn(out_col, plus_ms("_max_before", -(int(delay_ms) + 1)))
            .drop("_max_before"))


def with_source_watermarks(df: DataFrame, ts_col: str, arrival_order: Sequence[str],
                           source_col: str, sources: Sequence[str], delay_ms: int = 0,
                           out_col: str = "watermark") -> DataFrame:
    """Watermark of a union of inputs: the smallest of the inputs' own watermarks.

    Each input's watermark is taken over its rows that arrived strictly earlier.
    The union's watermark stays null until every input has delivered a row.
    """
    specs = [Running("max", f"_ts_{i}", f"_max_{i}", inclusive=False) for i in range(len(sources))]
    tagged = df
    for i, src in enumerate(sources):
        tagged = tagged.withColumn(f"_ts_{i}", F.when(F.col(source_col) == src, F.col(ts_col)))
    scanned = ordered_scan(tagged, arrival_order, specs)
    marks = [plus_ms(f"_max_{i}", -(int(delay_ms) + 1)) for i in range(len(sources))]
    any_missing = F.lit(False)
    for i in range(len(sources)):
        any_missing = any_missing | F.col(f"_max_{i}").isNull()
    union_mark = F.when(any_missing, F.lit(None)).otherwise(F.least(*marks) if len(marks) > 1 else marks[0])
    out = scanned.withColumn(out_col, union_mark)
    return out.drop(*[f"_ts_{i}" for i in range(len(sources))], *[f"_max_{i}" for i in range(len(sources))])


def row_is_late(ts_col: str = "ts", watermark_col: str = "watermark") -> Column:
    """A row is late when its own event time is strictly behind the watermark."""
    return F.coalesce(F.col(ts_col) < F.col(watermark_col), F.lit(False))


def window_is_closed(ts_col: str, size_ms: int, watermark_col: str = "watermark",
                     lateness_ms: int = 0) -> Column:
    """The row's tumbling window has closed (fired, plus ``lateness_ms``) at the watermark."""
    last_ms = plus_ms(window_end(ts_col, size_ms), -1 + int(lateness_ms))
    return F.coalesce(last_ms <= F.col(watermark_col), F.lit(False))


def window_firings(df: DataFrame, key: str, ts_col: str, arrival_order: Sequence[str],
                   size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Firings of keyed event-time windows with allowed lateness.

    A window fires once when the watermark passes its end, or at end of input.
    A later row that is still within ``lateness_ms`` joins the window and makes
    it fire again at once with the updated count; a row later than that is
    dropped. The first firing is labelled ``first`` even when a late row causes
    it, the others ``update result``.

    Because the watermark never falls, the rows of one window that arrive while
    it is open all precede those arriving after it closed. So the first firing
    counts the on-time rows (or just the first row, if that was already late),
    and each later row of the window is a firing of its own.
    """
    wm = with_watermark(df, ts_col, arrival_order, delay_ms, "_wm")
    start = window_start(ts_col, size_ms)
    kept = (wm.withColumn("window_start", start)
            .withColumn("window_end", window_end(ts_col, size_ms))
            .where(~window_is_closed(ts_col, size_ms, "_wm", lateness_ms))
            .withColumn("_on_time", ~window_is_closed(ts_col, size_ms, "_wm")))
    w = Window.partitionBy(key, "window_start").orderBy(*arrival_order)
    ranked = (kept.withColumn("_i", F.row_number().over(w))
              .withColumn("_late_after_first",
                          F.sum(F.when((~F.col("_on_time")) & (F.col("_i") >= 2), 1).otherwise(0))
                          .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    first = (ranked.groupBy(key, "window_start", "window_end")
             .agg(F.greatest(F.lit(1), F.sum(F.col("_on_time").cast("long"))).cast("long")
                  .alias("reading_count"))
             .withColumn("firing", F.lit(1)))
    updates = (ranked.where((~F.col("_on_time")) & (F.col("_i") >= 2))
               .select(key, "window_start", "window_end",
                       F.col("_i").cast("long").alias("reading_count"),
                       (F.col("_late_after_first") + 1).cast("int").alias("firing")))
    both = first.select(key, "window_start", "window_end", F.col("firing").cast("int"), "reading_count") \
        .unionByName(updates.select(key, "window_start", "window_end", "firing", "reading_count"))
    return both.withColumn("label", F.when(F.col("firing") == 1, "first").otherwise("update result"))
