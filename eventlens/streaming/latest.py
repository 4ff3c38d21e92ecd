"""The latest row of every key, from a stream that only reports changes.

Each micro-batch stores its changes. Every so many micro-batches these are folded
into a table with one row per key, so a reader takes that table and the few
changes since, however long the stream has run. The two last tables take turns in two
folders: while one is written, readers still have the other and the changes after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.io import path_exists


def _last(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one with the highest ``batch_id``."""
    values = [name for name in rows.columns if name not in keys]
    newest = F.max_by(F.struct(*values), "batch_id")
    return rows.groupBy(*keys).agg(newest.alias("newest")).select(*keys, *(F.col("newest")[name].alias(name) for name in values))


def stored_parts(spark: SparkSession, out: str, until: int | None = None) -> list[str]:
    """The folders that hold the state after micro-batch ``until`` (default: the last): a folded table and later changes."""
    folded = []
    for turn in (0, 1):
        if path_exists(spark, f"{out}/folded-{turn}/_SUCCESS"):
            through = spark.read.parquet(f"{out}/folded-{turn}").where("through is not null").first()["through"]
            if until is None or through < until:
                folded.append((through, f"{out}/folded-{turn}"))
    through, table = max(folded, default=(-1, None))
    parts, batch_id = [table] if table else [], through + 1
    while (until is None or batch_id <= until) and path_exists(spark, f"{out}/updates/batch_id={batch_id}/_SUCCESS"):
        parts.append(f"{out}/updates/batch_id={batch_id}")
        batch_id += 1
    return parts


def _read(spark: SparkSession, parts: list[str], keys: Sequence[str]) -> DataFrame:
    rows = spark.read.option("mergeSchema", True).parquet(*parts)
    if "through" in rows.columns:
        rows = rows.where("through is null").drop("through")
    return _last(rows, keys)


def latest_writer(out: str, keys: Sequence[str], fold_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the latest row per key under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = F.lit(batch_id).cast("bigint")
        batch.withColumn("batch_id", number).write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            rows = _read(spark, stored_parts(spark, out, batch_id), keys)
            end = spark.range(1).select(number.alias("through"))  # tells how far the table goes, even if it has no row
            rows.unionByName(end, allowMissingColumns=True).write.mode("overwrite").parquet(
                f"{out}/folded-{(batch_id + 1) // fold_every % 2}")

    return write


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key that ``latest_writer`` has stored under ``out``."""
    return _read(spark, stored_parts(spark, out), keys).drop("batch_id")
