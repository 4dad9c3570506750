"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickmetrics.session import run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor never makes Spark repeat the work before this point. The folder
    stays until the checkpoint folder is cleared, like Spark's own checkpoints.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
