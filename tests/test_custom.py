"""User-function jobs equal their Column-only counterparts."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators import udfs
from eventlens.operators.udfs import Accumulator, fold
from eventlens.plans import actions, alerts, custom, readings
from eventlens.sources.tables import load
from tests.oracle import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_udf_map_filter_equals_columns(spark, base):
    got = custom.udf_map_filter(spark, base)
    df = readings.readings(spark, base, columns=["reading_id", "sensor_id", "ts", "temperature"])
    want = df.select("reading_id", "sensor_id", "ts", (F.col("temperature") * 9.0 / 5.0 + 32.0).alias("temperature_f")) \
        .where(F.col("temperature_f") > 98.6)
    assert_same_rows(spark_rows(got), spark_rows(want), "udf_map_filter")


def test_udtf_flat_map_equals_columns(spark, base):
    got = custom.udtf_flat_map(spark, base)
    kind = F.lower(F.trim("action"))
    stages = (F.when(kind == "browse", F.array(F.lit("browse")))
              .when(kind == "click", F.array(F.lit("browse"), F.lit("click")))
              .when(kind == "cart", F.array(F.lit("browse"), F.lit("click"), F.lit("cart")))
              .otherwise(F.array().cast("array<string>")))
    want = actions.actions(spark, base).select("action_id", "user_id", "ts", F.explode(stages).alias("stage"))
    assert_same_rows(spark_rows(got), spark_rows(want), "udtf_flat_map")


def test_udaf_fold_equals_window_avg(spark, base):
    got = custom.udaf_fold(spark, base)
    want = readings.window_avg_temperature(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want), "udaf_fold")


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_fold_with_a_merge_of_its_own(spark, batch_rows):
    """Mean and squared deviation merge by a formula that no built-in aggregate has."""
    def add(rows, keys):
        groups = rows.groupby(keys, sort=False, dropna=False)["v"]
        return groups.agg(n="count", mean="mean", m2=lambda v: ((v - v.mean()) ** 2).sum()).reset_index()

    def merge(partials, keys):
        def joined(p):
            mean = (p["n"] * p["mean"]).sum() / p["n"].sum()
            return pd.Series({"n": p["n"].sum(), "mean": mean, "m2": (p["m2"] + p["n"] * (p["mean"] - mean) ** 2).sum()})
        return partials.groupby(keys, sort=False, dropna=False)[["n", "mean", "m2"]].apply(joined).reset_index()

    acc = Accumulator(add, {"n": "double", "mean": "double", "m2": "double"}, merge,
                      lambda merged: merged.assign(variance=merged["m2"] / merged["n"])[["k", "mean", "variance"]])
    df = spark.range(0, 500, 1, 7).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 < 7, "hot").otherwise(
            F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") / 7 + 1e-9 * F.col("id")).alias("v"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {r.k: (r.mean, r.variance) for r in fold(df, ["k"], acc, "k string, mean double, variance double").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {r.k: (r.mean, r.variance) for r in df.groupBy("k").agg(
        F.avg("v").alias("mean"), F.var_pop("v").alias("variance")).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-12)


def test_window_apply_equals_window_min_max(spark, base):
    got = custom.window_apply(spark, base)
    want = readings.window_min_max_temperature(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want), "window_apply")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_process_equals_switch_gate(spark, data_root, scale):
    b = os.path.join(data_root, scale)
    got = custom.keyed_process(spark, b)
    want = alerts.sensor_switch_gate(spark, b)
    assert_same_rows(spark_rows(got), spark_rows(want), "keyed_process")


def test_rich_map_runs_set_up_and_tear_down_once_per_task(spark):
    from eventlens.operators.udfs import rich_map

    opened = spark.sparkContext.accumulator(0)
    closed = spark.sparkContext.accumulator(0)

    def open_fn():
        opened.add(1)
        return {}

    def close_fn(_):
        closed.add(1)

    df = spark.range(0, 1000, numPartitions=5).withColumnRenamed("id", "v")
    out = rich_map(df, lambda pdf, ctx: pdf.assign(v=pdf["v"] + 1), "v long", open_fn, close_fn)
    assert sorted(r.v for r in out.collect()) == list(range(1, 1001))
    assert opened.value == 5 and closed.value == 5


def test_table_function_in_sql_equals_flat_map(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    udfs.register_table_function(spark, "funnel_stages", custom.stages_of, "stage string")
    load(spark, base, "user_actions").createOrReplaceTempView("web_actions")
    got = spark.sql("SELECT action_id, user_id, ts, stage FROM web_actions, LATERAL funnel_stages(action)")
    assert_same_rows(spark_rows(got), spark_rows(custom.udtf_flat_map(spark, base)), "funnel_stages")


def test_window_function_gets_arrays(spark):
    """A data frame for each small window would cost more than the function itself."""
    rows = spark.sql("select 's' as sensor_id, timestamp_seconds(1750000000 + id) as ts, id as n from range(12)")

    def spread(key, start, end, part):
        assert all(isinstance(column, np.ndarray) for column in part.values())
        return {"sensor_id": key, "seconds": int((end - start).total_seconds()), "total": int(part["n"].sum())}

    found = udfs.window_apply(rows, "sensor_id", "ts", 5_000, spread, "sensor_id string, seconds int, total bigint")
    assert sorted(map(tuple, found.collect())) == [("s", 5, 10), ("s", 5, 21), ("s", 5, 35)]
