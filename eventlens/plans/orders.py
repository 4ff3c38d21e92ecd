"""Order payment patterns over ``order_events``.

Per order (compared exactly), events go in ``(ts, event_id)`` order and every
``create`` is its own attempt. The attempt looks only at the very next event:

* ``matched``: the next event is a ``pay`` less than ``within_ms`` later;
* ``timed_out``: there is no next event, or it comes ``within_ms`` or more
  later, whatever its type (reported at ``create.ts + within``);
* ``broken``: the next event comes sooner but is not a ``pay``; such attempts
  are in neither output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS, plus_ms
from eventlens.operators.sequences import with_next_events
from eventlens.sources.sinks import run_folder, write_and_read, write_table
from eventlens.sources.tables import load

WITHIN_MS = 5_000
ORDER = ["ts", "event_id"]


def attempt_outcomes(events: DataFrame, within_ms: int = WITHIN_MS) -> DataFrame:
    """Every create with its next event and its outcome."""
    seq = with_next_events(events, "order_id", ORDER, "ts", within_ms, 1, ["event_id", "event_type", "ts"])
    nxt = F.col("next_1")
    soon = (F.unix_micros(nxt["ts"]) - F.unix_micros(F.col("ts"))) < F.lit(within_ms * MICROS_PER_MS)
    outcome = (F.when(nxt.isNull() | ~soon, F.lit("timed_out"))
               .when(nxt["event_type"] == "pay", F.lit("matched"))
               .otherwise(F.lit("broken")))
    return (seq.where(F.col("event_type") == "create")
            .withColumn("outcome", outcome)
            .select("order_id", F.col("event_id").alias("create_id"), F.col("ts").alias("create_ts"),
                    "outcome", nxt["event_id"].alias("next_id"), nxt["ts"].alias("next_ts")))


def _order_events(spark, base_dir):
    return load(spark, base_dir, "order_events")


def order_paid_in_time(spark: SparkSession, base_dir: str, within_ms: int = WITHIN_MS) -> DataFrame:
    """Creates directly followed by a pay less than ``within_ms`` later."""
    out = attempt_outcomes(_order_events(spark, base_dir), within_ms)
    return out.where(F.col("outcome") == "matched").select(
        "order_id", "create_id", F.col("next_id").alias("pay_id"), "create_ts", F.col("next_ts").alias("pay_ts"))


_NEXT_EVENT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM order_events),
s AS (
  SELECT *, lead(event_id) OVER w AS next_id, lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts
  FROM e WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)
), o AS (
  SELECT order_id, event_id AS create_id, ts AS create_ts, next_id, next_ts,
         CASE WHEN next_ts IS NULL OR epoch_us(next_ts) - epoch_us(ts) >= 5000000 THEN 'timed_out'
              WHEN next_type = 'pay' THEN 'matched' ELSE 'broken' END AS outcome
  FROM s WHERE event_type = 'create'
)
"""

ORDER_PAID_IN_TIME_SQL = _NEXT_EVENT_SQL + """
SELECT order_id, create_id, next_id AS pay_id, create_ts, next_ts AS pay_ts FROM o WHERE outcome = 'matched'
"""


def order_payment_timeout(spark: SparkSession, base_dir: str, within_ms: int = WITHIN_MS) -> DataFrame:
    """Creates that see no next event within ``within_ms``, reported at the deadline."""
    out = attempt_outcomes(_order_events(spark, base_dir), within_ms)
    return out.where(F.col("outcome") == "timed_out").select(
        "order_id", "create_id", "create_ts", plus_ms("create_ts", within_ms).alias("timeout_ts"))


ORDER_PAYMENT_TIMEOUT_SQL = _NEXT_EVENT_SQL + """
SELECT order_id, create_id, create_ts, create_ts + INTERVAL 5 SECOND AS timeout_ts FROM o
WHERE outcome = 'timed_out'
"""


def order_attempt_outcome(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          within_ms: int = WITHIN_MS) -> DataFrame:
    """Classify every create; write matched creates to a main table and timed-out ones to a side table."""
    out = attempt_outcomes(_order_events(spark, base_dir), within_ms) \
        .select("order_id", "create_id", "create_ts", "outcome")
    folder = out_dir or run_folder(spark, "order_attempt_outcome")
    written = write_and_read(out, f"{folder}/outcomes")
    write_table(written.where(F.col("outcome") == "matched"), f"{folder}/matched")
    write_table(written.where(F.col("outcome") == "timed_out")
                .withColumn("timeout_ts", plus_ms("create_ts", within_ms)), f"{folder}/timed_out")
    return written


ORDER_ATTEMPT_OUTCOME_SQL = _NEXT_EVENT_SQL + "SELECT order_id, create_id, create_ts, outcome FROM o"
