"""Writing job outputs as Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import output_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the table as read back, the result later jobs see."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
