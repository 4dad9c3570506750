"""Topic sources and sinks.

With bootstrap servers given, records come from and go to Kafka through
Spark's Kafka connector. Without them, a folder of Parquet files with the
Kafka source's columns (``key, value, topic, partition, offset, timestamp,
timestampType``) stands in for the topic: the same streaming plan runs on it,
which is how landed topic dumps are replayed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickmetrics.schemas import TOPIC_RECORD

DEFAULT_TOPIC = "coin-snapshots"


def stream_glob(path: str) -> str:
    """``path`` as a one-match glob, so a file stream accepts a single landed
    file as well as a folder of files (a plain file path is refused as the
    stream's base folder)."""
    head, _, last = str(path).rstrip("/").rpartition("/")
    if not last or last[0] in "[]{}*?\\":
        return path
    return f"{head}/[{last[0]}]{last[1:]}" if head else f"[{last[0]}]{last[1:]}"


def file_stream(
    spark: SparkSession,
    schema: T.StructType,
    path: str,
    max_files_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Parquet files that land in a folder as a stream, oldest first.

    As with a topic whose old offsets expire, files that were deleted before
    their turn are passed over, unless ``fail_on_data_loss``.
    """
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def kafka_read_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    *,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Kafka source options: replay from the earliest offset and keep going
    when retained offsets were already deleted."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    options.update(extra or {})
    return options


def read_topic_stream(
    spark: SparkSession,
    *,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records (Kafka, or a folder of records)."""
    if servers:
        known = kafka_read_options(servers, topic, fail_on_data_loss=fail_on_data_loss, extra=options)
        return spark.readStream.format("kafka").options(**known).load()
    if folder is None:
        raise ValueError("give Kafka bootstrap servers or a folder of topic records")
    return file_stream(spark, TOPIC_RECORD, folder, max_files_per_trigger, fail_on_data_loss)


def write_topic(records: DataFrame, *, servers: str | None = None, topic: str = DEFAULT_TOPIC,
                folder: str | None = None) -> None:
    """Batch-publish ``key, value`` records to Kafka, or append them to a folder."""
    if servers:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give Kafka bootstrap servers or a folder to publish into")
    records.select("key", "value").write.mode("append").parquet(folder)
