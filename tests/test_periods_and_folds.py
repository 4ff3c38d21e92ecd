"""Sessions, silences, order-dependent folds and the site report against plain definitions."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ordered_folds import fold_in_order, smoothing
from eventlens.operators.periods import active_periods, silences
from eventlens.plans import alerts, custom, sites
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

START = datetime(2025, 6, 2)


def test_a_period_ends_at_exactly_the_given_silence(spark):
    seconds = [0, 9.999999, 19.999999, 25, 25, 34.999999, 44]
    df = spark.createDataFrame([("a", START + timedelta(seconds=s)) for s in seconds], "k string, ts timestamp")
    periods = active_periods(df, "k", "ts", 10_000_000, {"n": F.lit(True)})
    assert sorted(row["n"] for row in periods.collect()) == [2, 5]
    gaps = {(r["silent_from"], r["silent_until"]) for r in silences(periods, "k").collect()}
    at = {s: START + timedelta(seconds=s) for s in seconds}
    assert gaps == {(at[9.999999], at[19.999999]), (at[44], None)}


@pytest.mark.parametrize("slot_bits", [20, 26, 40])
def test_smoothing_does_not_depend_on_the_slots(spark, slot_bits):
    rows = [("ab"[i % 3 == 0], i, START + timedelta(seconds=(i * 7) % 50), float((i * 31) % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, id bigint, ts timestamp, v double").repartition(5)
    got = fold_in_order(df, "k", ["ts", "id"], smoothing("v", 0.2), "smooth", slot_bits)
    value, want = {}, {}
    for k, i, _, v in sorted(rows, key=lambda r: (r[2], r[1])):
        value[k] = want[i] = 0.2 * v + 0.8 * value[k] if k in value else v
    assert {r["id"]: r["smooth"] for r in got.collect()} == pytest.approx(want, rel=1e-12)


def test_smoothed_temperature_has_every_reading(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = custom.smoothed_temperature(spark, base)
    usable = alerts._readings(spark, base)
    assert got.count() == usable.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_report(spark, data_root, scratch, scale):
    base = os.path.join(data_root, scale)
    report = sites.site_hourly_report(spark, base, os.path.join(scratch, "out"))
    con = duck(base)
    con.register("smoke", alerts.smoke_temperature_alert(spark, base).select("sensor_id", "ts").toPandas())
    con.register("rising", alerts.rising_temperature_alert(spark, base).toPandas())
    assert_same_rows(spark_rows(report), duck_rows(con, """
        WITH facts AS (
          SELECT sensor_id, ts, reading_id, temperature, 'reading' AS kind
          FROM (SELECT DISTINCT ON (reading_id) * FROM readings) WHERE ts IS NOT NULL
          UNION ALL SELECT sensor_id, ts::TIMESTAMPTZ, NULL, NULL, 'smoke' FROM smoke
          UNION ALL SELECT sensor_id, alert_ts::TIMESTAMPTZ, NULL, NULL, 'rising' FROM rising
        )
        SELECT site, date_trunc('hour', ts) AS hour_start,
               count(DISTINCT sensor_id) FILTER (kind = 'reading') AS sensor_count,
               count(reading_id) AS reading_count, min(temperature) AS min_temperature,
               max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
               count(*) FILTER (kind = 'smoke') AS smoke_alert_count,
               count(*) FILTER (kind = 'rising') AS rising_alert_count
        FROM facts JOIN sensors USING (sensor_id) GROUP BY ALL"""), scale)
    valid = report.agg(F.sum("reading_count")).first()[0]
    quarantined = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).count()
    assert valid + quarantined == spark.read.parquet(os.path.join(base, "readings.parquet")).distinct().count()
