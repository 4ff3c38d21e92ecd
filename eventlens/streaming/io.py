"""File streams, restart-safe sinks and bounded replays.

* ``file_stream`` reads a folder of Parquet files as a stream with a fixed
  schema (a stream cannot infer one), optionally a few files per micro-batch.
* ``batch_writer`` returns a ``foreachBatch`` function that writes each output
  of a micro-batch to ``<table>/batch_id=<n>`` with overwrite. A micro-batch
  that is re-run after a failure rewrites exactly its own folders, so several
  sinks fed from one micro-batch stay consistent and no row is written twice.
* ``run_to_end`` runs a query over everything available and stops it; the
  checkpoint keeps progress, so the next run continues where this one ended.
* ``run_on`` keeps a query running until it is told to stop.
* ``run_and_close`` also shows what would follow if the input ended now. A marker
  row with a far-future clock moves the watermark past every real window, but
  only in a copy of the checkpoint, so that later files are still on time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.tables import SCHEMAS

# Clock value of the end-of-input marker: later than any real event.
END_OF_INPUT = "2200-01-01 00:00:00"
MARKER_KEY = "\u0000end-of-input"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType | str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` with a fixed schema."""
    reader = spark.readStream.schema(schema if not isinstance(schema, str) else SCHEMAS[schema])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder``, one row per line (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder)


def table_stream(spark: SparkSession, base_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one stored table (``<base_dir>/<table>.parquet``) as its files arrive."""
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return file_stream(spark, path, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, base_dir, SCHEMAS[table], glob=f"{table}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path itself, and the session's Hadoop settings."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(conf), located, conf


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, located, _ = _located(spark, path)
    return fs.exists(located)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store Spark reads it from."""
    fs, located, _ = _located(spark, path)
    return fs.exists(located) and fs.getFileStatus(located).isDirectory()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder of the job's own to a new place."""
    fs, located, conf = _located(spark, source)
    target_fs, target_path, _ = _located(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, located, target_fs, target_path, False, conf)


def batch_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """``foreachBatch`` function writing ``fn(batch)`` to ``path/batch_id=<n>`` for each output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, fn in outputs.values():
                fn(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All micro-batch folders written by ``batch_writer`` under ``path`` (with ``batch_id``)."""
    if schema is None:
        return spark.read.parquet(path)
    schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):  # no micro-batch has written yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(writer):
    """Run ``writer`` over everything available now; return when all of it is written."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def is_idle(query) -> bool:
    """Whether a running query has taken up everything that has arrived so far."""
    status = query.status
    return query.lastProgress is not None and not status["isDataAvailable"] and not status["isTriggerActive"]


def run_on(writer, stop: Callable[[Any], bool] = is_idle, every_ms: int = 3_000,
           report: Callable[[Any], None] | None = None):
    """Keep ``writer`` running, with a micro-batch and a checkpoint every ``every_ms``, until ``stop(query)``.

    Files that arrive meanwhile are taken up. ``report`` gets the progress of each micro-batch. The
    query stops between micro-batches, and a later run continues from its checkpoint.
    """
    query = writer.trigger(processingTime=f"{int(every_ms)} milliseconds").start()
    reported = -1
    try:
        while query.isActive:
            for progress in query.recentProgress if report else ():
                if progress["batchId"] > reported:
                    reported = progress["batchId"]
                    report(progress)
            if stop(query):
                while query.isActive and query.status["isTriggerActive"]:
                    query.awaitTermination(0.05)
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def show_stream(df: DataFrame, checkpoint: str, rows: int = 20, truncate: bool = True):
    """Print each micro-batch of a stream to the console for a quick look, over what is available now.

    Console output is for eyes only; use a table sink for results.
    """
    writer = (df.writeStream.format("console").option("numRows", int(rows)).option("truncate", truncate)
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer.outputMode("append"))


def prepare_folder(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Create ``folder`` as an empty Parquet table of ``schema`` so a file stream can watch it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)


def end_of_input(spark: SparkSession, folder: str, table: str, clock: str) -> None:
    """Write a marker row to ``folder`` whose ``clock`` is later than any real event."""
    schema = SCHEMAS[table]
    values = {}
    for f in schema.fields:
        if f.name == clock or isinstance(f.dataType, T.TimestampType):
            values[f.name] = F.to_timestamp(F.lit(END_OF_INPUT))
        elif isinstance(f.dataType, T.StringType):
            values[f.name] = F.lit(MARKER_KEY)
        else:
            values[f.name] = F.lit(-1).cast(f.dataType)
    row = spark.range(1).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    row.write.mode("append").parquet(folder)


def run_and_close(spark: SparkSession, out: str, build: Callable[[DataFrame], DataFrame], table: str, clock: str,
                  key: str, finish: bool = True, marker: Callable[[str], None] | None = None,
                  result: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  sides: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Run a job over what is available and return its rows, with those still pending if ``finish``.

    ``build(markers)`` gives the job's stream; its input includes ``markers``, a
    stream with the schema of ``table``. The lasting checkpoint never sees a
    marker. The pending rows come from a copy of it, whose input ends with a marker row
    written by ``marker(folder)``, and are worked out anew on every run. ``result``
    picks what to return from the job's rows, and ``sides`` what goes to further tables under ``out``.
    """
    def run(folder: str, markers: str, checkpoint: str, beside: dict | None = None) -> DataFrame:
        rows = build(file_stream(spark, markers, SCHEMAS[table]))
        outputs = {"out": (folder, lambda b: result(b).where(F.col(key) != MARKER_KEY))}
        outputs |= {name: (f"{out}/{name}", side) for name, side in (beside or {}).items()}
        run_to_end(rows.writeStream.outputMode("append").foreachBatch(batch_writer(outputs))
                   .option("checkpointLocation", checkpoint))
        return read_batches(spark, folder, result(rows).schema).drop("batch_id")

    prepare_folder(spark, f"{out}/_markers", SCHEMAS[table])
    written = run(f"{out}/out", f"{out}/_markers", f"{out}/_checkpoint", sides)
    if not finish:
        return written
    closing = f"{out}/_closing/{uuid.uuid4().hex}"
    copy_folder(spark, f"{out}/_checkpoint", f"{closing}/checkpoint")
    if marker:
        marker(f"{closing}/markers")
    else:
        end_of_input(spark, f"{closing}/markers", table, clock)
    run(f"{closing}/out", f"{closing}/markers", f"{closing}/checkpoint")
    return written.unionByName(run(f"{closing}/out", f"{closing}/markers", f"{closing}/checkpoint"))
