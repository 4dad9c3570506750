"""The whole feed in one job, and streams that go on when waiting files are gone."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from conftest import same_rows
from tickmetrics.operators.cycles import cycle_latest, cycle_metrics, cycle_replay, leaderboard_state_replay
from tickmetrics.operators.lookback import normalize_ticks
from tickmetrics.operators.messages import parse_flatten
from tickmetrics.operators.responses import responses_to_ticks
from tickmetrics.plans import feed
from tickmetrics.sources.tables import read_messages, read_responses, read_tick_table
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.ingest import start_tick_ingest
from tickmetrics.streaming.replay import read_cycle_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_equals_its_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW responses AS SELECT * FROM read_parquet('{tables_dir}/responses.parquet')")
    ok, why = same_rows(feed.feed_replay(spark, tables_dir).collect(), con.execute(feed.FEED_REPLAY_SQL).fetchall())
    assert ok, why


def test_feed_run_again_takes_up_new_responses_only(spark, sf001, scratch):
    landed, base = f"{scratch}/landed", f"{scratch}/feed"
    early, late = read_responses(spark, sf001).randomSplit([0.6, 0.4], seed=4)
    for part in (early, late):
        part.write.mode("append").parquet(landed)
        feed.run_feed(spark, landed, base)
    ticks = normalize_ticks(responses_to_ticks(read_responses(spark, sf001)))
    ok, why = same_rows(read_cycle_table(spark, f"{base}/history").collect(), cycle_replay(cycle_metrics(ticks)).collect())
    assert ok, why
    boards = leaderboard_state_replay(cycle_latest(ticks))
    ok, why = same_rows(spark.read.parquet(f"{base}/boards").collect(), boards.collect())
    assert ok, why


def test_ingest_goes_on_when_a_waiting_file_is_deleted(spark, sf001, scratch):
    source, table = f"{scratch}/topic", f"{scratch}/ticks"
    read_messages(spark, sf001).repartition(4).write.parquet(source)
    seen = []

    class Deleter:
        """Deletes one file that still waits, after the first batch has listed them all."""

        def __call__(self, batch, batch_id):
            parse_flatten(batch).write.mode("append").parquet(table)
            seen.append(batch_id)
            if batch_id == 0:
                with open(f"{scratch}/cp/sources/0/0") as log:
                    done = log.read()
                waiting = [f for f in glob.glob(f"{source}/*.parquet") if os.path.basename(f) not in done]
                assert len(waiting) == len(glob.glob(f"{source}/*.parquet")) - 1
                os.remove(waiting[0])

    records = read_topic_stream(spark, folder=source, max_files_per_trigger=1)
    query = records.writeStream.foreachBatch(Deleter()).option("checkpointLocation", f"{scratch}/cp")
    query.trigger(availableNow=True).start().awaitTermination()
    assert len(seen) >= 3
    ok, why = same_rows(read_tick_table(spark, table).collect(), parse_flatten(spark.read.parquet(source)).collect())
    assert ok, why
    again = start_tick_ingest(read_topic_stream(spark, folder=source), f"{scratch}/t2", f"{scratch}/cp2", available_now=True)
    again.awaitTermination()
    assert read_tick_table(spark, f"{scratch}/t2").count() == read_tick_table(spark, table).count()
