"""Streaming jobs: ingest equals batch, restarts add nothing, live replay equals batch."""

from __future__ import annotations

import glob
import time

from pyspark.sql import functions as F

from conftest import same_rows
from tickmetrics.operators.cycles import cycle_metrics, cycle_replay
from tickmetrics.operators.lookback import normalize_ticks
from tickmetrics.operators.messages import parse_flatten
from tickmetrics.operators.responses import publish_records, responses_to_ticks
from tickmetrics.sources.tables import read_messages, read_responses, read_ticks
from tickmetrics.sources.topic import read_topic_stream, stream_glob, write_topic
from tickmetrics.streaming.ingest import backfill, read_tick_table, start_tick_ingest
from tickmetrics.streaming.publish import read_published, read_response_stream, start_publish
from tickmetrics.streaming.replay import CycleRefresher, read_cycle_table, read_tick_stream, start_cycle_replay


def _split(df, n):
    """Cut a table into n arrival-ordered DataFrames by a monotone column."""
    ordered = df.withColumn("_arrival", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_arrival").alias("lo"), F.max("_arrival").alias("hi")).first()
    width = (bounds.hi - bounds.lo) // n + 1
    return [
        ordered.where(F.floor((F.col("_arrival") - bounds.lo) / width) == i).drop("_arrival") for i in range(n)
    ]


def test_stream_glob_accepts_files_and_folders():
    assert stream_glob("/data/sf/messages.parquet") == "/data/sf/[m]essages.parquet"
    assert stream_glob("/data/topic/") == "/data/[t]opic"


def test_ingest_matches_batch_and_rerun_adds_nothing(spark, sf001, scratch):
    source, table, cp = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/cp"
    parts = _split(read_messages(spark, sf001), 3)
    parts[0].write.parquet(source)
    backfill(spark, read_topic_stream(spark, folder=source), table, cp)
    first = read_tick_table(spark, table).count()
    assert 0 < first
    backfill(spark, read_topic_stream(spark, folder=source), table, cp)
    assert read_tick_table(spark, table).count() == first
    for p in parts[1:]:
        p.write.mode("append").parquet(source)
    backfill(spark, read_topic_stream(spark, folder=source), table, cp)
    expected = parse_flatten(read_messages(spark, sf001)).collect()
    ok, why = same_rows(read_tick_table(spark, table).collect(), expected)
    assert ok, why


def test_ingest_partitioned_by_date(spark, sf001, scratch):
    source, table, cp = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/cp"
    read_messages(spark, sf001).write.parquet(source)
    q = start_tick_ingest(read_topic_stream(spark, folder=source, max_files_per_trigger=1), table, cp,
                          available_now=True, partition_by_date=True)
    q.awaitTermination()
    written = spark.read.parquet(table)
    assert "dt" in written.columns
    ok, why = same_rows(read_tick_table(spark, table).collect(), parse_flatten(read_messages(spark, sf001)).collect())
    assert ok, why


def test_publish_stream_equals_batch(spark, sf001, scratch):
    source, out, cp = f"{scratch}/landed", f"{scratch}/records", f"{scratch}/cp"
    for part in _split(read_responses(spark, sf001), 3):
        part.write.mode("append").parquet(source)
        start_publish(read_response_stream(spark, source), cp, folder=out, available_now=True).awaitTermination()
    got = [(r.key, bytes(r.value)) for r in read_published(spark, out).collect()]
    exp = [(r.key, bytes(r.value)) for r in publish_records(read_responses(spark, sf001)).collect()]
    assert sorted(got, key=str) == sorted(exp, key=str)


def test_live_cycle_replay_equals_batch(spark, sf001, scratch):
    source = f"{scratch}/ticks"
    for part in _split(read_ticks(spark, sf001), 4):
        part.coalesce(1).write.mode("append").parquet(source)
    q = start_cycle_replay(read_tick_stream(spark, source, max_files_per_trigger=1), f"{scratch}/store",
                           f"{scratch}/out", f"{scratch}/cp", available_now=True)
    q.awaitTermination()
    expected = cycle_replay(cycle_metrics(normalize_ticks(read_ticks(spark, sf001)))).collect()
    ok, why = same_rows(read_cycle_table(spark, f"{scratch}/out").collect(), expected)
    assert ok, why


def test_retried_batch_changes_nothing(spark, sf001, scratch):
    ticks = read_ticks(spark, sf001)
    first, second = _split(ticks, 2)
    refresher = CycleRefresher(f"{scratch}/store", f"{scratch}/out")
    refresher(first, 0)
    refresher(second, 1)
    once = read_cycle_table(spark, f"{scratch}/out").collect()
    refresher(second, 1)
    ok, why = same_rows(read_cycle_table(spark, f"{scratch}/out").collect(), once)
    assert ok, why
    expected = cycle_replay(cycle_metrics(normalize_ticks(ticks))).collect()
    ok, why = same_rows(once, expected)
    assert ok, why


def test_long_histories_are_kept_in_few_folders(spark, scratch):
    ticks = spark.range(600).selectExpr(
        "cast(timestamp_ntz'2026-03-02 00:00:00' + make_dt_interval(0, 0, cast(id as int)) as string) timestamp",
        "'a' id", "'a' symbol", "cast(id as double) price",
    )
    refresher = CycleRefresher(f"{scratch}/store", f"{scratch}/out")
    refresher(ticks, 0)
    kept = read_cycle_table(spark, f"{scratch}/out")
    assert kept.select("cycle_end").distinct().count() > 100
    assert max(len(glob.glob(f"{scratch}/{name}/slot=*")) for name in ("store", "out")) <= 5
    ok, why = same_rows(kept.collect(), cycle_replay(cycle_metrics(normalize_ticks(ticks))).collect())
    assert ok, why


def test_published_folder_feeds_the_ingest(spark, sf001, scratch):
    topic, table, cp = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/cp"
    landed = read_responses(spark, sf001)
    write_topic(publish_records(landed), folder=topic)
    backfill(spark, read_topic_stream(spark, folder=topic), table, cp)
    ok, why = same_rows(read_tick_table(spark, table).collect(), responses_to_ticks(landed).collect())
    assert ok, why


def test_ingest_stopped_mid_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    source, table, cp = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/cp"
    for part in _split(read_messages(spark, sf001), 4):
        part.coalesce(1).write.mode("append").parquet(source)
    first = start_tick_ingest(read_topic_stream(spark, folder=source, max_files_per_trigger=1), table, cp,
                              processing_time="3 seconds")
    deadline = time.monotonic() + 120
    while not any(p.get("numInputRows", 0) > 0 for p in first.recentProgress) and time.monotonic() < deadline:
        time.sleep(0.2)
    first.stop()
    done_first = sum(p.get("numInputRows", 0) for p in first.recentProgress)
    assert 0 < done_first < read_messages(spark, sf001).count()
    backfill(spark, read_topic_stream(spark, folder=source, max_files_per_trigger=1), table, cp)
    ok, why = same_rows(read_tick_table(spark, table).collect(), parse_flatten(read_messages(spark, sf001)).collect())
    assert ok, why
