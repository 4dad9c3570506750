"""Session-level helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Streaming checkpoints and lineage-cutting tables go there so any executor
    can read them after a failure. Raises if the session names no such folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) only have the setting.
            value = None
    if not value:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return str(value)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that every later use sees the same rows."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
