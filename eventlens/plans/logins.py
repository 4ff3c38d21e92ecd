"""Failed-login patterns over ``login_events``.

Per user (compared exactly), events go in ``(ts, login_id)`` order. Matches may
overlap, and the time bound is strict: the last event must come less than
``within_ms`` after the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import MICROS_PER_MS
from eventlens.operators import joins
from eventlens.operators.scan import Running, ordered_scan
from eventlens.operators.sequences import with_next_events
from eventlens.sources.sinks import run_folder, write_and_read
from eventlens.sources.tables import load, read_table

WITHIN_MS = 5_000
ORDER = ["ts", "login_id"]


def _within(first_ts: str, last, within_ms: int):
    return (F.unix_micros(last) - F.unix_micros(F.col(first_ts))) < F.lit(within_ms * MICROS_PER_MS)


def failed_login_triples(spark: SparkSession, base_dir: str, within_ms: int = WITHIN_MS) -> DataFrame:
    """Three adjacent failed logins of a user within ``within_ms``, with their three IPs.

    A success between fails breaks adjacency; four quick fails give two matches.
    """
    events = load(spark, base_dir, "login_events")
    seq = with_next_events(events, "user_id", ORDER, "ts", within_ms, 2,
                           ["login_id", "ip", "event_type", "ts"])
    e2, e3 = F.col("next_1"), F.col("next_2")
    match = ((F.col("event_type") == "fail") & (e2["event_type"] == "fail") & (e3["event_type"] == "fail")
             & _within("ts", e3["ts"], within_ms))
    return seq.where(F.coalesce(match, F.lit(False))).select(
        "user_id", F.col("login_id").alias("first_id"), e2["login_id"].alias("second_id"),
        e3["login_id"].alias("third_id"), F.col("ip").alias("ip1"), e2["ip"].alias("ip2"),
        e3["ip"].alias("ip3"), F.col("ts").alias("first_ts"), e3["ts"].alias("third_ts"))


FAILED_LOGIN_TRIPLES_SQL = """
WITH e AS (SELECT DISTINCT ON (login_id) * FROM login_events),
s AS (
  SELECT *, lead(login_id, 1) OVER w AS id2, lead(login_id, 2) OVER w AS id3,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3,
         lead(event_type, 1) OVER w AS t2, lead(event_type, 2) OVER w AS t3,
         lead(ts, 2) OVER w AS ts3
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
)
SELECT user_id, login_id AS first_id, id2 AS second_id, id3 AS third_id, ip AS ip1, ip2, ip3,
       ts AS first_ts, ts3 AS third_ts
FROM s WHERE event_type = 'fail' AND t2 = 'fail' AND t3 = 'fail'
  AND epoch_us(ts3) - epoch_us(ts) < 5000000
"""


def failed_login_repeats(spark: SparkSession, base_dir: str, within_ms: int = WITHIN_MS) -> DataFrame:
    """Three consecutive failures in the user's sequence of failures, within ``within_ms``.

    Other event types between them do not matter. The match is the list of the
    three login ids.
    """
    fails = load(spark, base_dir, "login_events").where(F.col("event_type") == "fail")
    seq = with_next_events(fails, "user_id", ORDER, "ts", within_ms, 2, ["login_id", "ts"])
    e2, e3 = F.col("next_1"), F.col("next_2")
    return seq.where(F.coalesce(e3.isNotNull() & _within("ts", e3["ts"], within_ms), F.lit(False))).select(
        "user_id", F.col("login_id").alias("first_id"),
        F.array(F.col("login_id"), e2["login_id"], e3["login_id"]).alias("login_ids"),
        F.col("ts").alias("first_ts"), e3["ts"].alias("last_ts"))


FAILED_LOGIN_REPEATS_SQL = """
WITH e AS (SELECT DISTINCT ON (login_id) * FROM login_events WHERE event_type = 'fail'),
s AS (
  SELECT *, lead(login_id, 1) OVER w AS id2, lead(login_id, 2) OVER w AS id3, lead(ts, 2) OVER w AS ts3
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
)
SELECT user_id, login_id AS first_id, [login_id, id2, id3] AS login_ids, ts AS first_ts, ts3 AS last_ts
FROM s WHERE id3 IS NOT NULL AND epoch_us(ts3) - epoch_us(ts) < 5000000
"""


def _incidents(spark: SparkSession, base_dir: str, within_ms: int) -> DataFrame:
    """Failed-login triples that share events, merged, each with the event that follows it (``entry``)."""
    event = ["login_id", "ip", "event_type", "ts"]
    # the event after a triple comes less than two time bounds after its first one, if it is to count
    seq = with_next_events(load(spark, base_dir, "login_events"), "user_id", ORDER, "ts", 2 * within_ms, 3, event)
    second, third, after = F.col("next_1"), F.col("next_2"), F.col("next_3")
    triples = seq.where(
        (F.col("event_type") == "fail") & (second["event_type"] == "fail") & (third["event_type"] == "fail")
        & _within("ts", third["ts"], within_ms)
    ).select(
        "user_id", "ts", "login_id", F.struct("ts", "login_id").alias("first"),
        F.struct(third["ts"].alias("ts"), third["login_id"].alias("login_id")).alias("last"),
        F.array(*(F.struct(e["login_id"].alias("login_id"), e["ip"].alias("ip"))
                  for e in (F.struct("login_id", "ip"), second, third))).alias("fails"),
        F.coalesce((after["event_type"] == "success")
                   & (F.unix_micros(after["ts"]) - F.unix_micros(third["ts"]) < within_ms * MICROS_PER_MS),
                   F.lit(False)).alias("breached"), after.alias("entry"))
    # a triple that begins after the end of all earlier ones opens an incident
    reach = ordered_scan(triples, ORDER, [Running("max", "last", "reach", inclusive=False)], keys=["user_id"])
    opening = reach.withColumn("opening", F.when(F.col("reach").isNull() | (F.col("first") > F.col("reach")), F.col("first")))
    members = ordered_scan(opening, ORDER, [Running("max", "opening", "incident")], keys=["user_id"])
    return members.withColumn("fail", F.explode("fails")).groupBy("user_id", "incident").agg(
        F.max("last")["ts"].alias("last_ts"), F.count_distinct("fail.login_id").alias("fail_count"),
        F.count_distinct("fail.ip").alias("ip_count"), F.max_by("breached", "last").alias("breached"),
        F.max_by("entry", "last").alias("entry"))


def login_incidents(spark: SparkSession, base_dir: str, within_ms: int = WITHIN_MS) -> DataFrame:
    """Failed-login triples that share events, merged into incidents with the account's name.

    ``breached`` tells whether the user's next event is a success less than ``within_ms`` after the incident.
    """
    incidents = _incidents(spark, base_dir, within_ms)
    accounts = read_table(spark, base_dir, "accounts", ["user_id", "name"])
    return incidents.join(accounts, "user_id", "left").select(
        F.col("incident.login_id").alias("first_id"), "user_id", "name", F.col("incident.ts").alias("first_ts"),
        "last_ts", "fail_count", "ip_count", "breached")


LOGIN_INCIDENTS_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, login_id) AS place
  FROM (SELECT DISTINCT ON (login_id) * FROM login_events)
), s AS (
  SELECT *, coalesce(event_type = 'fail' AND lead(event_type, 1) OVER w = 'fail' AND lead(event_type, 2) OVER w = 'fail'
                     AND epoch_us(lead(ts, 2) OVER w) - epoch_us(ts) < 5000000, false) AS opens
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY place)
), m AS (
  SELECT *, coalesce(lag(opens, 1) OVER w, false) AS opened_1, coalesce(lag(opens, 2) OVER w, false) AS opened_2,
         lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY place)
), g AS (
  SELECT *, count(*) FILTER (WHERE opens AND NOT opened_1 AND NOT opened_2)
              OVER (PARTITION BY user_id ORDER BY place ROWS UNBOUNDED PRECEDING) AS incident
  FROM m WHERE opens OR opened_1 OR opened_2
), i AS (
  SELECT user_id, arg_min(login_id, place) AS first_id, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) AS fail_count, count(DISTINCT ip) AS ip_count,
         arg_max(coalesce(next_type = 'success' AND epoch_us(next_ts) - epoch_us(ts) < 5000000, false), place) AS breached
  FROM g GROUP BY user_id, incident
)
SELECT first_id, user_id, name, first_ts, last_ts, fail_count, ip_count, breached
FROM i LEFT JOIN accounts USING (user_id)
"""


def breach_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None, within_ms: int = WITHIN_MS,
                    watch_ms: int = 600_000) -> DataFrame:
    """How the intruder of each breached incident entered, and what the account did in the ``watch_ms`` after.

    ``known_ip`` tells whether an earlier success of the user came from the same address.
    Returns the report as written.
    """
    breaches = _incidents(spark, base_dir, within_ms).where("breached").select(
        F.col("incident.login_id").alias("first_id"), "user_id", F.col("entry.login_id").alias("entry_id"),
        F.col("entry.ts").alias("entry_ts"), F.col("entry.ip").alias("entry_ip"))
    addresses = load(spark, base_dir, "login_events").where("event_type = 'success' and ip is not null").groupBy(
        "user_id", F.col("ip").alias("entry_ip")).agg(F.min(F.struct(*ORDER)).alias("first_success"))
    done = joins.interval_join(
        breaches.select("first_id", "user_id", "entry_ts"), load(spark, base_dir, "user_actions").select("user_id", "ts"),
        "user_id", "entry_ts", "ts", 0, watch_ms
    ).groupBy("first_id").agg(F.count("*").alias("action_count"), F.max("ts").alias("last_action_ts"))
    entry = F.struct(F.col("entry_ts").alias("ts"), F.col("entry_id").alias("login_id"))
    report = breaches.join(addresses, ["user_id", "entry_ip"], "left").join(done, "first_id", "left").select(
        "first_id", "user_id", "entry_id", "entry_ts", "entry_ip",
        F.when(F.col("entry_ip").isNotNull(), F.coalesce(F.col("first_success") < entry, F.lit(False))).alias("known_ip"),
        F.coalesce("action_count", F.lit(0)).alias("action_count"), "last_action_ts")
    return write_and_read(report, f"{out_dir or run_folder(spark, 'breach_activity')}/report")


BREACH_ACTIVITY_SQL = "WITH incidents AS (" + LOGIN_INCIDENTS_SQL + """
), events AS (SELECT DISTINCT ON (login_id) * FROM login_events
), actions AS (SELECT DISTINCT ON (action_id) * FROM user_actions
), followed AS (
  SELECT user_id, lag(ts) OVER w AS last_ts, lag(event_type) OVER w AS last_type, login_id, ts, ip, event_type
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
), entries AS (
  SELECT i.first_id, i.user_id, f.login_id AS entry_id, f.ts AS entry_ts, f.ip AS entry_ip
  FROM incidents i JOIN followed f ON f.user_id = i.user_id AND f.last_ts = i.last_ts AND f.last_type = 'fail'
    AND f.event_type = 'success'
  WHERE i.breached
)
SELECT *, CASE WHEN entry_ip IS NOT NULL THEN EXISTS (
         SELECT 1 FROM events e WHERE e.user_id = n.user_id AND e.event_type = 'success' AND e.ip = n.entry_ip
           AND (e.ts < n.entry_ts OR (e.ts = n.entry_ts AND e.login_id < n.entry_id))) END AS known_ip,
       (SELECT count(*) FROM actions a WHERE a.user_id = n.user_id
          AND a.ts BETWEEN n.entry_ts AND n.entry_ts + INTERVAL 10 MINUTE) AS action_count,
       (SELECT max(ts) FROM actions a WHERE a.user_id = n.user_id
          AND a.ts BETWEEN n.entry_ts AND n.entry_ts + INTERVAL 10 MINUTE) AS last_action_ts
FROM entries n
"""
