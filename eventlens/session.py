"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make sure a checkpoint folder is known.

    Window bounds and millisecond labels are computed on epoch instants, so the
    zone only matters for display; UTC keeps printed results stable.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session.

    On a cluster this must be a shared folder (``spark.checkpoint.dir``). Only a
    session running in local mode with no folder configured gets a private one,
    because there every task sees the same disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "eventlens needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call sparkContext.setCheckpointDir() before running ordered scans"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no destination is given.

    ``eventlens.output.dir`` wins; otherwise tables go beside the checkpoints,
    which are shared on a cluster.
    """
    configured = spark.conf.get("eventlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/eventlens-tables"
