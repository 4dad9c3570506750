"""Landed responses through publish, topic, ingest and one analytics cycle."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import same_rows
from helpers import ListSink
from tickmetrics.operators.responses import publish_records, responses_to_ticks
from tickmetrics.plans.cycle import CycleSinks, lookback_metrics, run_analytics_cycle
from tickmetrics.sources.tables import read_responses
from tickmetrics.schemas import METRIC_COLUMNS
from tickmetrics.sources.topic import read_topic_stream, write_topic
from tickmetrics.streaming.ingest import backfill


def test_feed_end_to_end(spark, sf001, scratch):
    landed = read_responses(spark, sf001)
    topic, table, cp = f"{scratch}/topic", f"{scratch}/ticks.parquet", f"{scratch}/cp"
    write_topic(publish_records(landed), folder=topic)
    backfill(spark, read_topic_stream(spark, folder=topic), table, cp)

    latest_fetch = landed.agg(F.max("fetched_at")).first()[0]
    as_of = latest_fetch.strftime("%Y-%m-%d %H:%M:%S")
    history, gainers, losers = ListSink(), ListSink(), ListSink()
    outcome = run_analytics_cycle(spark.read.parquet(table), as_of, CycleSinks(history, gainers, losers),
                                  lookback="3 hours")
    assert outcome.ran and outcome.n_ticks > 0

    direct = lookback_metrics(responses_to_ticks(landed), as_of, "3 hours").select(*METRIC_COLUMNS)
    ok, why = same_rows(history.batches[0], direct.collect())
    assert ok, why
    assert 0 < len(gainers.batches[0]) <= 5 and len(losers.batches[0]) == len(gainers.batches[0])
