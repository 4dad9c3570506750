"""Reading the feed's tables from a folder of Parquet files.

Only the columns a job names are read, and filters written on the returned
DataFrame reach the Parquet scan, so a job over a few columns of a large
tick table reads only those column chunks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.schemas import TICK, TICK_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``: a ``name.parquet`` file
    or folder, as the landing jobs write them."""
    return os.path.join(str(tables_dir), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table (``ticks``, ``messages`` or ``responses``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat tick table the ingest stream writes."""
    return read_table(spark, tables_dir, "ticks")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records landed with the Kafka source's columns."""
    return read_table(spark, tables_dir, "messages")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw API answers, one row per request."""
    return read_table(spark, tables_dir, "responses")


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def _beside(table: str) -> str:
    return f"{table.rstrip('/')}-repairs"


def append_ticks(rows: DataFrame, table: str) -> None:
    """Append rows to a tick table.

    Readers of a table that a stream writes see only files in the stream's log,
    which a batch job can't add to. Rows for such a table go to a folder beside
    it, which ``read_tick_table`` reads, too.
    """
    logged = _exists(rows.sparkSession, f"{table}/_spark_metadata")
    rows.write.mode("append").parquet(_beside(table) if logged else table)


def read_tick_table(spark: SparkSession, table: str) -> DataFrame:
    """Batch read of a stored tick table (its nine columns), with rows appended by repairs."""
    rows = spark.read.schema(TICK).parquet(table)
    if _exists(spark, _beside(table)):
        rows = rows.unionByName(spark.read.schema(TICK).parquet(_beside(table)))
    return rows.select(*TICK_COLUMNS)
