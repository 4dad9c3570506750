"""Jobs that repair, compact and replay stored ticks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.operators.messages import parse_flatten
from tickmetrics.operators.upkeep import dated_ticks, envelope_records, missing_ticks, undated_ticks
from tickmetrics.plans.analytics import TYPED_TICKS_SQL
from tickmetrics.session import kept, run_dir
from tickmetrics.sources.tables import append_ticks, read_tick_table, read_ticks
from tickmetrics.sources.topic import write_topic


def repair_ticks(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Append the ticks that ``records`` (all that the topic still holds) yield and ``table`` lacks; return them.

    For a lost checkpoint or lost table files. Stored rows stay as they are. The
    missing rows are written down before they are appended, so that a lost
    executor can't change them half-way; if the job dies before the append, run
    it again. A second run finds nothing missing.
    """
    missing = kept(missing_ticks(parse_flatten(records), read_tick_table(spark, table)), "missing-ticks")
    append_ticks(missing, table)
    return missing


@dataclass
class Compaction:
    """How many rows a compaction read, and what became of them."""

    read: int
    kept: int
    copies: int
    quarantined: int


def compact_table(ticks: DataFrame, table: str, quarantine: str) -> Compaction:
    """Write ``ticks`` as a typed table partitioned by day, each tick once, and rows without a time to ``quarantine``.

    Both folders must be new. Files are cut by size alone, however many small
    ones were read, and sorted by coin and time, so that readers of one coin skip
    most of a day. The source's files and its stream's log are only read.
    """
    spark = ticks.sparkSession
    rows = dated_ticks(ticks).hint("rebalance", "dt").sortWithinPartitions("dt", "id", "timestamp")
    rows.write.partitionBy("dt").parquet(table)
    undated_ticks(ticks).hint("rebalance").write.parquet(quarantine)
    n_read, n_kept = ticks.count(), read_compacted(spark, table).count()
    n_undated = spark.read.schema(ticks.select("id").schema).parquet(quarantine).count()
    return Compaction(n_read, n_kept, n_read - n_kept - n_undated, n_undated)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """A table that ``compact_table`` wrote, with ``dt`` first."""
    columns = ("dt date, timestamp timestamp_ntz, id string, symbol string, price double, market_cap long, "
               "total_volume double, high_24h double, low_24h double, last_updated string")
    return spark.read.schema(columns).parquet(table).select(*(c.split()[0] for c in columns.split(", ")))


def compact_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table compacted by day; undatable rows lie in ``quarantine`` beside it."""
    out = run_dir(spark, "compacted")
    compact_table(read_ticks(spark, tables_dir), f"{out}/ticks", f"{out}/quarantine")
    return read_compacted(spark, f"{out}/ticks")


def refill_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records made from the stored tick table and written to a new folder topic."""
    topic = f"{run_dir(spark, 'refilled')}/topic"
    write_topic(envelope_records(read_ticks(spark, tables_dir)), folder=topic)
    return spark.read.schema("key binary, value binary").parquet(topic)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

COMPACT_TICKS_SQL = f"""
SELECT DISTINCT CAST("timestamp" AS DATE) AS dt, *
FROM ({TYPED_TICKS_SQL.replace("CAST(price AS DOUBLE) AS price",
                               "price, market_cap, total_volume, high_24h, low_24h, last_updated")}) t
WHERE "timestamp" IS NOT NULL
"""
