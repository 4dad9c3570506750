"""Database sinks for the metrics history and the two leaderboards.

The caller passes the JDBC URL and connection properties; nothing here builds
URLs or reads secrets.

* The history table is only appended to. An append is not idempotent: a
  retried cycle adds its rows again, as the scheduled job always did.
* A leaderboard is replaced by emptying the table and inserting the new rows
  (``truncate``), so its column types and the not-null rank survive. The
  empty-then-insert is not one transaction with the history append.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append ``df`` to an existing table; earlier rows are never touched."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties))


def replace_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Empty ``table`` and insert ``df``, keeping the table definition."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=dict(properties))


def read_rows(spark, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """Read a table back, for checks after a write."""
    return spark.read.jdbc(url, table, properties=dict(properties))
