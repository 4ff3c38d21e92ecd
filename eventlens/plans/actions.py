"""Jobs over web actions (``user_actions``): selection and click-browse joins.

Action kinds compare exactly; variants such as ``Click`` or ``" click"`` are
neither clicks nor browses. Repeated deliveries of an ``action_id`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS
from eventlens.operators import joins, routing
from eventlens.operators.periods import active_periods
from eventlens.sources.tables import load

CHOSEN_ACTIONS = ("click", "browse")


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "user_actions")


def action_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emit each click and browse once; any other value gives nothing."""
    return routing.select_values(actions(spark, base_dir), "action", CHOSEN_ACTIONS) \
        .select("action_id", "user_id", "ts", "action")


ACTION_SELECT_SQL = """
SELECT DISTINCT ON (action_id) action_id, user_id, ts, action FROM user_actions
WHERE action IN ('click', 'browse')
"""


def _clicks_and_browses(spark, base_dir):
    df = actions(spark, base_dir)
    clicks = df.where(F.col("action") == "click").select(
        F.col("action_id").alias("click_id"), "user_id", F.col("ts").alias("click_ts"))
    browses = df.where(F.col("action") == "browse").select(
        F.col("action_id").alias("browse_id"), "user_id", F.col("ts").alias("browse_ts"))
    return clicks, browses


def click_browse_interval_join(spark: SparkSession, base_dir: str, lookback_ms: int = 600_000) -> DataFrame:
    """Pair each click with the same user's browses in the ``lookback_ms`` up to it, ends inclusive."""
    clicks, browses = _clicks_and_browses(spark, base_dir)
    pairs = joins.interval_join(clicks, browses, "user_id", "click_ts", "browse_ts", -lookback_ms, 0)
    return pairs.select("click_id", "browse_id", "user_id", "click_ts", "browse_ts")


CLICK_BROWSE_INTERVAL_JOIN_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions)
SELECT c.action_id AS click_id, b.action_id AS browse_id, c.user_id, c.ts AS click_ts, b.ts AS browse_ts
FROM a c JOIN a b ON c.user_id = b.user_id
 AND b.ts BETWEEN c.ts - INTERVAL 10 MINUTE AND c.ts
WHERE c.action = 'click' AND b.action = 'browse'
"""


def action_window_join(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """All click-browse pairs of a user inside the same tumbling event-time window."""
    clicks, browses = _clicks_and_browses(spark, base_dir)
    pairs = joins.window_join(clicks, browses, "user_id", "click_ts", "browse_ts", size_ms)
    return pairs.select("user_id", "window_start", "window_end", "click_id", "browse_id", "click_ts", "browse_ts")


ACTION_WINDOW_JOIN_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) *, epoch_us(ts) - (epoch_us(ts) % 5000000) AS wus FROM user_actions)
SELECT c.user_id,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(c.wus) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(c.wus + 5000000) AS window_end,
       c.action_id AS click_id, b.action_id AS browse_id, c.ts AS click_ts, b.ts AS browse_ts
FROM a c JOIN a b ON c.user_id = b.user_id AND c.wus = b.wus
WHERE c.action = 'click' AND b.action = 'browse'
"""


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Each user's sessions with the number of actions of each kind.

    An action up to ``gap_ms`` after the user's previous one belongs to the same session.
    """
    kinds = {f"{kind}_count": F.col("action") == kind for kind in ("browse", "click", "cart", "share")}
    sessions = active_periods(actions(spark, base_dir), "user_id", "ts", int(gap_ms) * MICROS_PER_MS + 1,
                              {"action_count": F.lit(True), **kinds})
    return sessions.withColumnsRenamed({"period_start": "session_start", "period_end": "session_end"})


USER_SESSIONS_SQL = """
WITH a AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, action_id))
                     > 600000000, true) AS opens
  FROM (SELECT DISTINCT ON (action_id) * FROM user_actions)
), s AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY ts, action_id
                                                ROWS UNBOUNDED PRECEDING) AS session
  FROM a
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS action_count,
       count(*) FILTER (WHERE action = 'browse') AS browse_count,
       count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'cart') AS cart_count,
       count(*) FILTER (WHERE action = 'share') AS share_count
FROM s GROUP BY user_id, session
"""
