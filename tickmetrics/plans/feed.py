"""The whole feed as one job: landed responses to topic, ticks, metrics history and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.operators.cycles import DEFAULT_INTERVAL, cycle_latest, leaderboard_state_replay
from tickmetrics.operators.lookback import DEFAULT_LOOKBACK, normalize_ticks
from tickmetrics.plans.replay import CYCLE_REPLAY_SQL
from tickmetrics.plans.wire import RESPONSES_TO_TICKS_SQL
from tickmetrics.session import run_dir
from tickmetrics.sources.tables import read_tick_table, table_path
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.ingest import backfill
from tickmetrics.streaming.publish import read_response_stream, start_publish
from tickmetrics.streaming.replay import read_cycle_table, read_tick_stream, start_cycle_replay


def run_feed(
    spark: SparkSession, responses: str, base: str, lookback: str = DEFAULT_LOOKBACK, interval: str = DEFAULT_INTERVAL
) -> None:
    """Bring everything under ``base`` up to date with the landed responses.

    Writes ``topic`` (envelopes), ``ticks``, ``history`` (the rows of every
    cycle) and ``boards`` (both boards as stored after each cycle). Each part
    keeps its own checkpoint and starts from what the part before has stored, so
    a run that died is simply run again. A later run publishes and ingests only
    new responses and computes only the cycles they reach; boards carry over
    from cycle to cycle and are written anew.
    """
    landed = read_response_stream(spark, responses)
    start_publish(landed, f"{base}/state/publish", folder=f"{base}/topic", available_now=True).awaitTermination()
    backfill(spark, read_topic_stream(spark, folder=f"{base}/topic"), f"{base}/ticks", f"{base}/state/ingest")
    start_cycle_replay(
        read_tick_stream(spark, f"{base}/ticks"), f"{base}/state/cycles", f"{base}/history", f"{base}/state/replay",
        lookback=lookback, interval=interval, available_now=True,
    ).awaitTermination()
    latest = cycle_latest(normalize_ticks(read_tick_table(spark, f"{base}/ticks")), lookback, interval)
    leaderboard_state_replay(latest, interval).write.mode("overwrite").parquet(f"{base}/boards")


def feed_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics history after the whole feed ran over the landed ``responses``."""
    base = run_dir(spark, "feed")
    run_feed(spark, table_path(tables_dir, "responses"), base)
    return read_cycle_table(spark, f"{base}/history")


# The same result in DuckDB SQL.
FEED_REPLAY_SQL = f"WITH ticks AS ({RESPONSES_TO_TICKS_SQL}) {CYCLE_REPLAY_SQL}"
