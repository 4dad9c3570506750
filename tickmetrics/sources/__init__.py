"""Sources and sinks: Parquet tables, topic records and database tables."""

from tickmetrics.sources.catalog import CycleTables, append_to_table, replace_table_rows
from tickmetrics.sources.jdbc import append_rows, read_rows, replace_rows
from tickmetrics.sources.tables import (
    append_ticks,
    read_messages,
    read_responses,
    read_table,
    read_tick_table,
    read_ticks,
    table_path,
)
from tickmetrics.sources.topic import DEFAULT_TOPIC, kafka_read_options, read_topic_stream, write_topic

__all__ = [
    "CycleTables",
    "DEFAULT_TOPIC",
    "append_rows",
    "append_ticks",
    "append_to_table",
    "kafka_read_options",
    "read_messages",
    "read_responses",
    "read_rows",
    "read_table",
    "read_tick_table",
    "read_ticks",
    "read_topic_stream",
    "replace_rows",
    "replace_table_rows",
    "table_path",
    "write_topic",
]
