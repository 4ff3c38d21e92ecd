"""Streaming jobs equal their batch forms across micro-batch sizes and a stop and restart."""

import glob
import os
import shutil
import time

import pytest

from eventlens.plans import readings as rplans
from eventlens.plans import text as tplans
from eventlens.plans import ticks as kplans
from eventlens.streaming import carried, jobs, latest
from tests.oracle import assert_same_rows, spark_rows

ORDER = {"readings": "arrival", "text_lines": "line_id", "tick_lines": "arrival", "login_events": "ip", "order_events": "event_id",
         "user_actions": "ts"}


def _split(spark, src_base, staging, table, parts):
    """Write ``table`` as ``parts`` files in order of arrival; returns them oldest first."""
    df = spark.read.parquet(os.path.join(src_base, f"{table}.parquet"))
    out = os.path.join(staging, table)
    df.repartitionByRange(parts, ORDER[table]).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def _deliver(files, dest, start_index):
    os.makedirs(dest, exist_ok=True)
    now = time.time()
    for i, f in enumerate(files):
        target = os.path.join(dest, f"part-{start_index + i:05d}.parquet")
        shutil.copyfile(f, target)
        os.utime(target, (now + start_index + i, now + start_index + i))


def _stream_twice(spark, data_root, scratch, table, job, overlapping=False, **kwargs):
    src = os.path.join(data_root, "sf0.001")
    files = _split(spark, src, os.path.join(scratch, "staging"), table, 4)
    if overlapping:  # rows of all times in every file
        mixed = os.path.join(scratch, "mixed")
        spark.read.parquet(*files).repartition(4).write.parquet(mixed)
        files = sorted(glob.glob(os.path.join(mixed, "part-*.parquet")))
    base = os.path.join(scratch, "input")
    dest = os.path.join(base, f"{table}.parquet")
    out = os.path.join(scratch, "out")
    _deliver(files[:2], dest, 0)
    job(spark, base, out_dir=out, max_files_per_trigger=1, **kwargs.get("first", {}))
    _deliver(files[2:], dest, 2)
    result = job(spark, base, out_dir=out, max_files_per_trigger=1, **kwargs.get("second", {}))
    return base, result


def test_reading_ingest_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "readings", jobs.reading_ingest)
    want = rplans.readings(spark, base, "sensor_id", "ts")
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)), "reading_ingest")
    quarantined = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).select("reading_id")
    all_ids = spark.read.parquet(os.path.join(base, "readings.parquet")).select("reading_id").distinct().count()
    assert got.count() + quarantined.count() == all_ids
    assert got.join(quarantined, "reading_id").count() == 0


def test_tick_parse_stream_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "tick_lines", jobs.tick_parse_stream)
    want = kplans.good_ticks(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)), "tick_parse_stream")


@pytest.mark.parametrize("fold_every", [1, 2, 3, 20])
def test_word_count_stream_restart(spark, data_root, scratch, fold_every):
    base, got = _stream_twice(spark, data_root, scratch, "text_lines", jobs.word_count_stream,
                              first={"fold_every": fold_every}, second={"fold_every": fold_every})
    # what is read is one folded table and the changes since
    assert len(latest.stored_parts(spark, os.path.join(scratch, "out"))) <= fold_every
    want = tplans.count_words(spark.read.parquet(os.path.join(base, "text_lines.parquet")))
    assert_same_rows(spark_rows(got.select("word", "count")), spark_rows(want), "word_count_stream")


def test_cold_side_output_stream_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "readings", jobs.cold_reading_side_output_stream)
    _, side = rplans.cold_side_output(rplans.readings(spark, base))
    assert_same_rows(spark_rows(got), spark_rows(side.select(*got.columns)), "cold_side_output_stream")
    main = spark.read.parquet(os.path.join(scratch, "out", "main"))
    assert main.count() == main.select("reading_id").distinct().count()


def test_window_avg_stream_restart(spark, data_root, scratch):
    base, got = _stream_twice(spark, data_root, scratch, "readings", jobs.window_avg_temperature_stream)
    want = rplans.window_avg_temperature(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "window_avg_stream")


def test_tick_window_count_stream_runs(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    got = jobs.tick_window_count_stream(spark, base, out_dir=os.path.join(scratch, "out"))
    assert got.count() > 0


def test_interval_join_stream_equals_batch(spark, data_root, scratch):
    from eventlens.plans import actions

    base = os.path.join(data_root, "sf0.001")
    got = carried.interval_join_stream(spark, base, out_dir=os.path.join(scratch, "out"))
    want = actions.click_browse_interval_join(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want), "interval_join_stream")


def test_window_join_stream_equals_batch(spark, data_root, scratch):
    from eventlens.plans import actions

    base = os.path.join(data_root, "sf0.001")
    got = carried.window_join_stream(spark, base, out_dir=os.path.join(scratch, "out"))
    want = actions.action_window_join(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "window_join_stream")


@pytest.mark.parametrize("stream_job,batch_job", [
    (jobs.window_min_max_temperature_stream, rplans.window_min_max_temperature),
    (jobs.window_min_temperature_stream, rplans.window_min_temperature),
], ids=["min_max", "min_first_ts"])
def test_window_streams_restart(spark, data_root, scratch, stream_job, batch_job):
    base, got = _stream_twice(spark, data_root, scratch, "readings", stream_job)
    want = batch_job(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), stream_job.__name__)


def test_show_stream_prints_batches(spark, data_root, scratch, capfd):
    from eventlens.streaming.io import show_stream, table_stream

    stream = table_stream(spark, os.path.join(data_root, "sf0.001"), "tick_lines").select("line_id", "source")
    query = show_stream(stream, os.path.join(scratch, "ckpt"), rows=3)
    assert query.lastProgress is not None


@pytest.mark.parametrize("stream_job,batch_job", [
    (jobs.window_avg_temperature_stream, rplans.window_avg_temperature),
    (jobs.window_min_temperature_stream, rplans.window_min_temperature),
], ids=["avg", "min_first_ts"])
def test_window_streams_do_not_depend_on_file_order(spark, data_root, scratch, stream_job, batch_job):
    base, got = _stream_twice(spark, data_root, scratch, "readings", stream_job, overlapping=True)
    want = batch_job(spark, base)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), stream_job.__name__)


def test_folder_tables_given_by_uri_are_streamed(spark, data_root, scratch):
    base, _ = _stream_twice(spark, data_root, scratch, "readings", jobs.reading_ingest)
    got = jobs.reading_ingest(spark, f"file://{base}", out_dir=os.path.join(scratch, "by_uri"))
    assert got.count() == rplans.readings(spark, base, "sensor_id", "ts").count() > 0


def test_tick_windows_survive_a_second_run(spark, data_root, scratch):
    delay = {"delay_ms": 10 ** 10}
    base, got = _stream_twice(spark, data_root, scratch, "tick_lines", jobs.tick_window_count_stream,
                              first=delay, second=delay)
    want = kplans.good_ticks(spark, base)
    assert got.groupBy().sum("tick_count").first()[0] == want.count()
    assert got.count() == got.select("key", "window_start").distinct().count()


@pytest.mark.parametrize("stream_job,batch_job", [
    (carried.interval_join_stream, "click_browse_interval_join"), (carried.window_join_stream, "action_window_join")])
def test_joins_of_a_disordered_stream_miss_only_late_actions(spark, data_root, scratch, stream_job, batch_job):
    from eventlens.plans import actions

    base, got = _stream_twice(spark, data_root, scratch, "user_actions", stream_job, overlapping=True)
    late = spark.read.parquet(os.path.join(scratch, "out", "late"))
    assert late.count() > 0
    spark.read.parquet(f"{base}/user_actions.parquet").join(late.select("action_id"), "action_id", "left_anti") \
        .write.parquet(f"{scratch}/on_time/user_actions.parquet")
    want = getattr(actions, batch_job)(spark, f"{scratch}/on_time")
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), batch_job)
