"""Physical plans: pruned scans, pushed filters, one shuffle, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

from tickmetrics.plans import analytics, replay, wire
from tickmetrics.plans.cycle import lookback_metrics
from tickmetrics.schemas import METRIC_COLUMNS
from tickmetrics.sources.tables import read_messages, read_ticks
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.ingest import start_tick_ingest


def _count(text: str, operator: str) -> int:
    """How many times ``operator`` appears in the plan's numbered node list."""
    return len(re.findall(rf"^\(\d+\) {operator}\b", text, flags=re.MULTILINE))


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cycle_reads_four_columns_and_pushes_the_lookback(spark, sf001):
    text = _formatted(lookback_metrics(read_ticks(spark, sf001), analytics.DEFAULT_AS_OF).select(*METRIC_COLUMNS))
    assert "ReadSchema: struct<timestamp:string,id:string,symbol:string,price:double>" in text
    assert "GreaterThanOrEqual(timestamp,2026-03-02)" in text
    # One shuffle moves the ticks; the two others only the last rows of each bucket, cut before they move.
    assert _count(text, "Exchange") == 3 and "WindowGroupLimit" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_board_is_a_per_partition_top_k(spark, sf001):
    text = _formatted(analytics.top_gainers(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert _count(text, "Exchange") == 1


def test_cycle_boards_read_the_ticks_once(spark, sf001):
    text = _formatted(replay.cycle_leaderboards(spark, sf001))
    assert "WindowGroupLimit" in text
    assert _count(text, "Scan parquet") == 1


def test_board_state_reads_the_ticks_once(spark, sf001):
    text = _formatted(replay.leaderboard_state_replay(spark, sf001))
    assert _count(text, "Scan parquet") == 1


def test_wire_jobs_are_narrow(spark, sf001):
    for job in (wire.parse_flatten, wire.responses_to_ticks, wire.publish_envelopes, wire.records_per_poll):
        text = _formatted(job(spark, sf001))
        assert _count(text, "Exchange") == 0, job.__name__
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text, job.__name__


def test_snapshot_trims_each_series_before_the_shuffle(spark, sf001):
    text = _formatted(analytics.latest_snapshot(spark, sf001))
    partial = text.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in text
    assert _count(text, "Exchange") == 1


def test_lookback_prunes_date_partitions(spark, sf001, scratch):
    source = f"{scratch}/topic"
    read_messages(spark, sf001).write.parquet(source)
    start_tick_ingest(read_topic_stream(spark, folder=source), f"{scratch}/ticks.parquet", f"{scratch}/cp",
                      available_now=True, partition_by_date=True).awaitTermination()
    job = lookback_metrics(read_ticks(spark, scratch), "2026-03-03 00:05:00").select(*METRIC_COLUMNS)
    text = _formatted(job)
    assert "PartitionFilters: [" in text and "dt" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert job.count() == 0
    assert analytics.analytics_cycle(spark, scratch).count() > 0
