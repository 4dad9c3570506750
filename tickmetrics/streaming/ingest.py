"""Structured Streaming ingest: topic records to an append-only Parquet tick table.

The stream is stateless: each micro-batch decodes, parses and flattens its
records and the file sink appends the rows. The checkpoint holds the source
offsets and the sink's commit log, so a restarted query resumes after the
last committed batch and never rewrites committed files. Malformed records
yield no rows and never fail the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmetrics.functions.timeparse import parse_poll_time
from tickmetrics.operators.messages import parse_flatten
from tickmetrics.session import run_dir
from tickmetrics.sources.tables import read_tick_table, table_path
from tickmetrics.sources.topic import read_topic_stream

DEFAULT_TRIGGER = "30 seconds"


def start_tick_ingest(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    partition_by_date: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest query from a streaming DataFrame of topic records.

    ``available_now`` processes everything present at start and stops (a
    backfill); otherwise a micro-batch runs every ``processing_time``. With
    ``partition_by_date`` the table gains a ``dt`` column (the poll date,
    NULL when unparseable) and is partitioned by it, so lookback reads prune
    old days.
    """
    ticks = parse_flatten(records)
    if partition_by_date:
        ticks = ticks.withColumn("dt", parse_poll_time("timestamp").cast("date"))
    writer = (
        ticks.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by_date:
        writer = writer.partitionBy("dt")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def backfill(spark: SparkSession, records: DataFrame, table: str, checkpoint: str) -> None:
    """Process every record available now into ``table`` and stop.

    Rerunning with the same checkpoint adds only records that arrived since.
    """
    start_tick_ingest(records, table, checkpoint, available_now=True).awaitTermination()


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over the landed topic records until caught up; return the table."""
    out = run_dir(spark, "ticks")
    records = read_topic_stream(spark, folder=table_path(tables_dir, "messages"))
    backfill(spark, records, f"{out}/table", f"{out}/checkpoint")
    return read_tick_table(spark, f"{out}/table")


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the tick table up in one run, then rerun on the same checkpoint.

    The rerun finds no new records and adds nothing; the table is returned.
    """
    out = run_dir(spark, "backfill")
    folder = table_path(tables_dir, "messages")
    for _ in range(2):
        backfill(spark, read_topic_stream(spark, folder=folder), f"{out}/table", f"{out}/checkpoint")
    return read_tick_table(spark, f"{out}/table")
