"""Hand-checked cases at the boundaries: ties, strict bounds, equal times and late rows.

All rows below are made up for the tests. Times are milliseconds after
2025-06-02 00:00 UTC, and rows are listed in arrival order.
"""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import split_pieces
from eventlens.plans import actions, alerts, logins, orders, readings, ticks
from eventlens.sources.tables import SCHEMAS

BASE = datetime(2025, 6, 2)
EPOCH_MS = int((BASE - datetime(1970, 1, 1)).total_seconds() * 1000)


def at(ms):
    return BASE + timedelta(milliseconds=ms)


def ms(dt):
    return int(round((dt - BASE).total_seconds() * 1000))


def write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))


def readings_rows(pairs, sensor="s1"):
    """(ts_ms, temperature) in arrival order; arrival rises with the row number."""
    return [(i + 1, sensor, at(t), float(v) if v is not None else None, at(100_000_000 + i)) for i, (t, v) in
            enumerate(pairs)]


def test_split_pieces(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" a",)], "value string")
    got = [r.p for r in df.select(split_pieces("value").alias("p")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"]]


def test_side_output_is_not_a_partition(spark, scratch):
    write(spark, scratch, "readings", readings_rows([(0, 31.9), (1, 32.0)]))
    side = readings.cold_reading_side_output(spark, scratch, out_dir=os.path.join(scratch, "out"))
    assert [r.temperature for r in side.collect()] == [31.9]
    assert spark.read.parquet(os.path.join(scratch, "out", "main")).count() == 2


def test_running_max_keeps_first_ts_and_argmax_keeps_earlier_tie(spark, scratch):
    write(spark, scratch, "readings", readings_rows([(1, 5), (2, 9), (3, 9), (4, 7)]))
    fold = readings.running_max_temperature(spark, scratch).orderBy("reading_id").collect()
    assert [(ms(r.first_ts), r.max_temperature) for r in fold] == [(1, 5), (1, 9), (1, 9), (1, 9)]
    best = readings.running_max_reading(spark, scratch).orderBy("reading_id").collect()
    assert [(ms(r.max_ts), r.max_temperature) for r in best] == [(1, 5), (2, 9), (2, 9), (2, 9)]


def test_windows_first_ts_true_extremes_and_mean(spark, scratch):
    rows = [(i + 1, "s1", at(t), float(v), at(t)) for i, (t, v) in enumerate([(1000, -3), (4999, -7), (5000, 4)])]
    write(spark, scratch, "readings", rows)
    low = {ms(r.window_start): (r.min_temperature, ms(r.first_ts))
           for r in readings.window_min_temperature(spark, scratch).collect()}
    assert low == {0: (-7.0, 1000), 5000: (4.0, 5000)}
    ext = {ms(r.window_start): (r.min_temperature, r.max_temperature)
           for r in readings.window_min_max_temperature(spark, scratch).collect()}
    assert ext == {0: (-7.0, -3.0), 5000: (4.0, 4.0)}
    avg = {ms(r.window_start): r.avg_temperature for r in readings.window_avg_temperature(spark, scratch).collect()}
    assert avg == {0: -5.0, 5000: 4.0}
    label = {r.window_label for r in readings.window_min_max_labelled(spark, scratch).collect()}
    assert f"start:{EPOCH_MS},end:{EPOCH_MS + 5000}" in label


def tick_rows(seconds, sources=None):
    base_s = EPOCH_MS // 1000
    return [(i + 1, (sources[i] if sources else "gw-a"), at(10_000_000 + i), f"k {base_s + s}")
            for i, s in enumerate(seconds)]


def test_tick_window_count_drops_rows_of_closed_windows(spark, scratch):
    write(spark, scratch, "tick_lines", tick_rows([1, 2, 9, 4, 10, 3]))
    got = {ms(r.window_start): r.tick_count for r in ticks.tick_window_count(spark, scratch).collect()}
    assert got == {0: 3, 5000: 1, 10000: 1}


def test_watermark_trace_with_ten_second_delay(spark, scratch):
    write(spark, scratch, "readings", readings_rows([(20_000, 1), (15_000, 1), (30_000, 1), (31_000, 1)]))
    got = [r.watermark for r in readings.watermark_trace(spark, scratch).orderBy("reading_id").collect()]
    assert [None if w is None else ms(w) for w in got] == [None, 9999, 9999, 19999]


def test_union_watermark_is_the_smaller_source_mark(spark, scratch):
    write(spark, scratch, "tick_lines", tick_rows([1, 3, 9, 4, 10], ["gw-a", "gw-b", "gw-a", "gw-b", "gw-a"]))
    got = [r.watermark for r in ticks.union_watermark_trace(spark, scratch).orderBy("line_id").collect()]
    assert [None if w is None else ms(w) for w in got] == [None, None, 999, 2999, 3999]


def test_late_window_and_late_row_rules(spark, scratch):
    write(spark, scratch, "readings", readings_rows([(1000, 1), (4000, 1), (2000, 1), (5000, 1), (3000, 1)]))
    counts = {ms(r.window_start): r.reading_count
              for r in readings.late_window_split(spark, scratch, out_dir=os.path.join(scratch, "w")).collect()}
    assert counts == {0: 3, 5000: 1}
    late = readings.late_row_split(spark, scratch, out_dir=os.path.join(scratch, "r")).where("late").collect()
    assert sorted(ms(r.ts) for r in late) == [2000, 3000]


@pytest.mark.parametrize("seconds,want", [
    ([1, 10, 2, 15, 3], [(0, 1, "first", 1), (0, 2, "update result", 2)]),
    ([10, 2], [(0, 1, "first", 1)]),
])
def test_allowed_lateness_firings(spark, scratch, seconds, want):
    write(spark, scratch, "readings", readings_rows([(s * 1000, 1) for s in seconds]))
    got = sorted((ms(r.window_start), r.firing, r.label, r.reading_count)
                 for r in readings.late_window_updates(spark, scratch).collect() if ms(r.window_start) == 0)
    assert got == want


def test_event_time_followups_merge(spark, scratch):
    write(spark, scratch, "tick_lines", tick_rows([1, 1, 11, 12]))
    got = sorted(ms(r.fire_ts) for r in ticks.event_time_followup(spark, scratch).collect())
    assert got == [11000, 21000, 22000]


def test_interval_join_bounds_are_inclusive(spark, scratch):
    rows = [(1, "u1", at(700_000), "click")] + [(i + 2, "u1", at(t), "browse")
                                                 for i, t in enumerate([99_999, 100_000, 700_000, 700_001])]
    write(spark, scratch, "user_actions", rows)
    got = sorted(ms(r.browse_ts) for r in actions.click_browse_interval_join(spark, scratch).collect())
    assert got == [100_000, 700_000]


def test_smoke_alert_uses_latest_level_with_samples_first_on_ties(spark, scratch):
    # smoke 0.9 is HIGH, 0.1 is LOW
    write(spark, scratch, "smoke_samples", [(1, at(2000), 0.9), (2, at(4000), 0.1)])
    write(spark, scratch, "readings", readings_rows([(1000, 5), (2000, 5), (3000, 0), (4000, 5)]))
    got = [ms(r.ts) for r in alerts.smoke_temperature_alert(spark, scratch).collect()]
    assert got == [2000]


def test_switch_gate_any_expiry_closes_and_extended_form(spark, scratch):
    write(spark, scratch, "switch_commands", [(1, "s1", at(0), 10_000), (2, "s1", at(6000), 10_000)])
    write(spark, scratch, "readings", readings_rows([(5000, 1), (9000, 1), (10_000, 1), (12_000, 1)]))
    plain = sorted(ms(r.ts) for r in alerts.sensor_switch_gate(spark, scratch).collect())
    extended = sorted(ms(r.ts) for r in alerts.sensor_switch_gate_extended(spark, scratch).collect())
    assert plain == [5000, 9000]
    assert extended == [5000, 9000, 10_000, 12_000]


def login_rows(events):
    # made-up users and documentation IP addresses
    return [(i + 1, user, ip, kind, at(t)) for i, (user, ip, kind, t) in enumerate(events)]


def test_triples_cover_ties_and_overlaps(spark, scratch):
    ip = "192.168.0.{}".format
    write(spark, scratch, "login_events", login_rows([
        ("u1", ip(1), "fail", 2000), ("u1", ip(4), "fail", 2000), ("u1", ip(2), "fail", 3000),
        ("u1", ip(3), "fail", 4000)]))
    got = sorted((r.ip1, r.ip2, r.ip3) for r in logins.failed_login_triples(spark, scratch).collect())
    assert got == [(ip(1), ip(4), ip(2)), (ip(4), ip(2), ip(3))]


def test_success_breaks_adjacency_but_not_repeats(spark, scratch):
    write(spark, scratch, "login_events", login_rows([
        ("u1", None, "fail", 1000), ("u1", None, "success", 2000), ("u1", None, "fail", 3000),
        ("u1", None, "fail", 4000)]))
    assert logins.failed_login_triples(spark, scratch).count() == 0
    assert logins.failed_login_repeats(spark, scratch).count() == 1


def test_within_bound_is_strict(spark, scratch):
    write(spark, scratch, "login_events", login_rows([
        ("u1", None, "fail", 1000), ("u1", None, "fail", 2000), ("u1", None, "fail", 6000)]))
    assert logins.failed_login_triples(spark, scratch).count() == 0


def order_rows(events):
    return [(i + 1, order, kind, at(t)) for i, (order, kind, t) in enumerate(events)]


def test_order_outcomes(spark, scratch):
    write(spark, scratch, "order_events", order_rows([
        ("o1", "create", 2000), ("o2", "create", 3000), ("o1", "pay", 4000),
        ("o3", "create", 1000), ("o3", "pay", 6000),
        ("o4", "create", 1000), ("o4", "modify", 2000), ("o4", "pay", 3000)]))
    got = {r.order_id: r.outcome for r in orders.order_attempt_outcome(
        spark, scratch, out_dir=os.path.join(scratch, "out")).collect()}
    assert got == {"o1": "matched", "o2": "timed_out", "o3": "timed_out", "o4": "broken"}
    timeouts = {r.order_id: ms(r.timeout_ts) for r in orders.order_payment_timeout(spark, scratch).collect()}
    assert timeouts == {"o2": 8000, "o3": 6000}
    paid = [r.order_id for r in orders.order_paid_in_time(spark, scratch).collect()]
    assert paid == ["o1"]


def test_co_flat_map_counts(spark, scratch):
    write(spark, scratch, "sensors", [("s1", "aaa", None, at(0)), ("s2", "bbb", None, at(0))])
    write(spark, scratch, "accounts", [("u1", "ccc", at(0)), ("u2", None, at(0))])
    got = sorted((r.name or "") for r in alerts.name_co_flat_map(spark, scratch).collect())
    assert got == ["", "aaa", "aaa", "bbb", "bbb", "ccc"]


def test_tick_parse_rules(spark, scratch):
    base_s = EPOCH_MS // 1000
    lines = [f"k {base_s}", f"k {base_s} extra", f"k {base_s} ", f" k {base_s}", f"k\t{base_s}", "k 12x",
             "k 12.5", "", "k", f"k +{base_s}"]
    write(spark, scratch, "tick_lines", [(i + 1, "gw-a", at(i), v) for i, v in enumerate(lines)])
    good = sorted(r.line_id for r in ticks.tick_line_parse(spark, scratch, out_dir=os.path.join(scratch, "o"))
                  .collect())
    assert good == [1, 2, 3, 10]
    quarantined = spark.read.parquet(os.path.join(scratch, "o", "quarantine")).count()
    assert quarantined == len(lines) - 4


def test_positive_filter_and_single_sensor(spark, scratch):
    rows = readings_rows([(0, 0.0), (1, -1.0), (2, None), (3, 0.5)])
    rows.append((9, "SN-HUB-0001", at(4), 1.0, at(9)))
    rows.append((10, "sn-hub-0001", at(5), 1.0, at(10)))
    rows.append((10, "sn-hub-0001", at(5), 1.0, at(10)))
    write(spark, scratch, "readings", rows)
    assert [r.temperature for r in readings.positive_temperature_filter(spark, scratch)
            .where(F.col("sensor_id") == "s1").collect()] == [0.5]
    assert [r.reading_id for r in readings.single_sensor_filter(spark, scratch).collect()] == [10]
