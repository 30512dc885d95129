"""Session helpers: lineage cutting and scratch folders on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _base_checkpoint_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and job state, read from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the session. Only a
    local-mode session without the setting falls back to a fresh temporary folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = getattr(spark.sparkContext, "_sparkmine_local_dir", None)
        if local is None:
            local = tempfile.mkdtemp(prefix="sparkmine-")
            spark.sparkContext._sparkmine_local_dir = local
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_base_checkpoint_dir(spark))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint folder, for job state."""
    return f"{_base_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written column by column to a new folder, which takes less room than a checkpoint of its rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Iterative operators call this once per step so plans stay small and a lost
    executor only recomputes the current step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
