"""Physical plan checks: Column-only jobs stay in the JVM, and no job funnels rows into one partition."""

import os

import pytest

from eventlens.plans import actions, alerts, custom, logins, orders, readings, text, ticks

COLUMN_ONLY = [
    readings.sensor_id_projection, readings.positive_temperature_filter, readings.single_sensor_filter,
    readings.window_min_temperature, readings.window_avg_temperature, readings.window_min_max_temperature,
    readings.window_min_max_labelled, readings.sensor_max_final, actions.action_select,
    actions.click_browse_interval_join, actions.action_window_join, logins.failed_login_triples,
    logins.failed_login_repeats, orders.order_paid_in_time, orders.order_payment_timeout,
    text.line_tokenize, ticks.tick_source_union, ticks.event_time_followup, alerts.smoke_level_classify,
    alerts.name_co_flat_map, readings.watermark_trace, readings.reading_disorder_audit,
    readings.sensor_window_report, readings.late_window_updates, readings.running_max_temperature,
    readings.running_max_reading, ticks.tick_window_count, ticks.union_watermark_trace, text.word_running_count,
    alerts.smoke_temperature_alert, alerts.sensor_switch_gate, alerts.sensor_switch_gate_extended,
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")

ALL_BATCH = COLUMN_ONLY + [
    alerts.rising_temperature_alert, alerts.periodic_reading_count,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", COLUMN_ONLY, ids=lambda f: f.__name__)
def test_column_only_jobs_have_no_python_nodes(spark, base, job):
    plan = _plan(job(spark, base))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("job", ALL_BATCH, ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, base, job):
    plan = _plan(job(spark, base))
    assert "SinglePartition" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark, base):
    df = readings.single_sensor_filter(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sn-hub-0001)]" in plan
    projected = readings.sensor_id_projection(spark, base)
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:string>" in _plan(projected)


@pytest.mark.parametrize("job", [
    alerts.sensor_switch_gate,
    alerts.sensor_switch_gate_extended,
], ids=lambda f: f.__name__)
def test_gates_remove_copies_only_from_readings_that_pass(spark, base, job):
    """With many commands the readings are joined by a shuffle, and should not be shuffled whole before it."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.startswith("Aggregate") and "Aggregate [reading_id" not in plan[plan.index("Join LeftSemi"):], plan


def test_ordered_folds_hand_over_many_keys_at_once(spark, base):
    plan = _plan(custom.smoothed_temperature(spark, base))
    assert "FlatMapGroupsInPandas [sensor_id" not in plan and plan.count("FlatMapGroupsInPandas [_keys") >= 3, plan
