"""Typed readers for the event tables.

Every table is one Parquet data set named after the table inside a base folder.
Readers select only the columns a job needs, so Parquet scans prune columns and
receive the filters Catalyst pushes down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

# Schemas of the stored tables, used for file streams and for literal inputs.
SCHEMAS: dict[str, T.StructType] = {
    "readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", TS),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival", TS),
    ]),
    "sensors": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("installed_at", TS),
    ]),
    "smoke_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("ts", TS),
        T.StructField("smoke", T.DoubleType()),
    ]),
    "switch_commands": T.StructType([
        T.StructField("command_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", TS),
        T.StructField("duration_ms", T.LongType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "tick_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrival", TS),
        T.StructField("value", T.StringType()),
    ]),
    "user_actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", TS),
        T.StructField("action", T.StringType()),
    ]),
    "login_events": T.StructType([
        T.StructField("login_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "order_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "accounts": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", TS),
    ]),
}

# Column that identifies a row in tables that may deliver a row more than once;
# rows sharing the id are identical copies.
ROW_IDS: dict[str, str] = {
    "readings": "reading_id",
    "smoke_samples": "sample_id",
    "switch_commands": "command_id",
    "user_actions": "action_id",
    "login_events": "login_id",
    "order_events": "event_id",
}

# Tables whose id column never repeats.
UNIQUE_IDS: dict[str, str] = {
    "text_lines": "line_id",
    "tick_lines": "line_id",
    "sensors": "sensor_id",
    "accounts": "user_id",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def distinct_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id.

    Rows sharing an id are identical copies of one delivery, so removing
    duplicate rows keeps each id once. ``distinct`` plans a hash aggregate with
    a map-side partial step, so a hot group of copies collapses before the
    shuffle (``dropDuplicates([id])`` would keep ``first()`` of string columns
    and fall back to a sort-based aggregate).
    """
    if id_col not in df.columns:
        raise ValueError(f"keep {id_col} among the columns to remove copies")
    return df.distinct()


def load(spark: SparkSession, base_dir: str, name: str,
         columns: Sequence[str] | None = None, dedup: bool = True) -> DataFrame:
    """Read a table and, for tables with repeated deliveries, keep each id once."""
    df = read_table(spark, base_dir, name, columns)
    id_col = ROW_IDS.get(name)
    if dedup and id_col is not None:
        df = distinct_rows(df, id_col)
    return df
