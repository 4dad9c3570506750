"""Streaming publish: landed API responses to keyless topic records.

Each landed response is published once, whenever it lands: late rows simply
arrive in a later micro-batch. With a file sink the checkpoint's commit log
makes delivery exactly-once across restarts; Spark's Kafka sink is
at-least-once, so a restart may repeat the records of the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmetrics.operators.responses import publish_records
from tickmetrics.schemas import RESPONSE
from tickmetrics.sources.topic import DEFAULT_TOPIC, file_stream

DEFAULT_TRIGGER = "30 seconds"


def read_response_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream of files (or one landed file)."""
    return file_stream(spark, RESPONSE, folder, max_files_per_trigger)


def start_publish(
    responses: DataFrame,
    checkpoint: str,
    *,
    folder: str | None = None,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start publishing: records go to Kafka when servers are given, else to a
    Parquet folder of ``key, value`` records."""
    records = publish_records(responses)
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    elif folder:
        writer = writer.format("parquet").option("path", folder)
    else:
        raise ValueError("give Kafka bootstrap servers or a folder to publish into")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The records a folder sink holds."""
    return spark.read.schema("key binary, value binary").parquet(folder)
