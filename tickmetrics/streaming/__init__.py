"""Structured Streaming jobs: ingest, publish and the live cycle replay."""

from tickmetrics.streaming.ingest import (
    backfill,
    backfill_ingest,
    read_tick_table,
    start_tick_ingest,
    stream_ingest,
)
from tickmetrics.streaming.publish import read_published, read_response_stream, start_publish
from tickmetrics.streaming.replay import CycleRefresher, read_cycle_table, read_tick_stream, start_cycle_replay

__all__ = [
    "CycleRefresher",
    "backfill",
    "backfill_ingest",
    "read_cycle_table",
    "read_published",
    "read_response_stream",
    "read_tick_stream",
    "read_tick_table",
    "start_cycle_replay",
    "start_publish",
    "start_tick_ingest",
    "stream_ingest",
]
