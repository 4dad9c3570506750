"""Database and Kafka wiring, checked against recording stand-ins.

No database or broker runs here, so these tests record the calls the sinks
and sources make, the way the feed's own unit tests mock its producer.
"""

from __future__ import annotations

from unittest import mock

from tickmetrics.sources.jdbc import append_rows, replace_rows
from tickmetrics.sources.topic import kafka_read_options, read_topic_stream, write_topic

# Made-up connection settings for the recorded calls.
URL = "jdbc:postgresql://db.invalid:5432/feed"
PROPS = {"user": "feed", "password": "not-a-real-password", "driver": "org.postgresql.Driver"}


def test_history_rows_are_appended():
    df = mock.MagicMock()
    append_rows(df, URL, "metrics_history", PROPS)
    df.write.jdbc.assert_called_once_with(URL, "metrics_history", mode="append", properties=PROPS)


def test_boards_are_truncated_and_refilled():
    df = mock.MagicMock()
    replace_rows(df, URL, "gainers", PROPS)
    df.write.option.assert_called_once_with("truncate", "true")
    df.write.option.return_value.jdbc.assert_called_once_with(URL, "gainers", mode="overwrite", properties=PROPS)


def test_kafka_source_replays_from_the_start_and_tolerates_lost_offsets():
    options = kafka_read_options("broker.invalid:9092")
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "coin-snapshots",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    spark = mock.MagicMock()
    read_topic_stream(spark, servers="broker.invalid:9092", options={"maxOffsetsPerTrigger": "10000"})
    spark.readStream.format.assert_called_once_with("kafka")
    used = spark.readStream.format.return_value.options.call_args.kwargs
    assert used["maxOffsetsPerTrigger"] == "10000" and used["startingOffsets"] == "earliest"


def test_kafka_publish_writes_key_and_value_to_the_topic():
    records = mock.MagicMock()
    write_topic(records, servers="broker.invalid:9092", topic="coin-snapshots")
    records.select.assert_called_once_with("key", "value")
    writer = records.select.return_value.write
    writer.format.assert_called_once_with("kafka")
    chain = writer.format.return_value.option
    chain.assert_called_once_with("kafka.bootstrap.servers", "broker.invalid:9092")
    chain.return_value.option.assert_called_once_with("topic", "coin-snapshots")
