"""Output columns and types of every named job."""

from __future__ import annotations

import pytest

from tickmetrics.__main__ import JOBS

EXPECTED = {
    "analytics_cycle": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "build_envelopes": (
        "fetch_id bigint, timestamp string, "
        "data array<struct<id:string,symbol:string,current_price:double,market_cap:bigint,total_volume:double,high_24h:double,low_24h:double,last_updated:string>>"
    ),
    "cycle_counts": "cycle_end timestamp_ntz, n_ticks bigint, n_keys bigint",
    "cycle_leaderboards": "cycle_end timestamp_ntz, board string, rank int, id string, symbol string",
    "cycle_replay": (
        "cycle_end timestamp_ntz, timestamp timestamp_ntz, id string, symbol string, price double, "
        "change_1min double, change_5min double, sma double, ema double, volatility double"
    ),
    "cycle_history_latest": (
        "cycle_end timestamp_ntz, timestamp timestamp_ntz, id string, symbol string, price double, "
        "change_1min double, change_5min double, sma double, ema double, volatility double"
    ),
    "cycle_snapshots": (
        "cycle_end timestamp_ntz, timestamp timestamp_ntz, id string, symbol string, price double, "
        "change_1min double, change_5min double, sma double, ema double, volatility double"
    ),
    "duplicate_ticks": (
        "timestamp string, id string, symbol string, price double, market_cap bigint, total_volume double, "
        "high_24h double, low_24h double, last_updated string, n_copies bigint"
    ),
    "full_history_metrics": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "lagged_prices": (
        "timestamp timestamp_ntz, id string, symbol string, price double, price_lag2 double, "
        "price_lag10 double"
    ),
    "latest_per_key": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "latest_snapshot": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "leaderboard_state_replay": "cycle_end timestamp_ntz, board string, rank int, id string, symbol string",
    "lookback_count": "n_ticks bigint",
    "lookback_filter": "timestamp timestamp_ntz, id string, symbol string, price double",
    "malformed_messages": "topic string, partition int, offset bigint",
    "metrics_preview": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "moving_average": "timestamp timestamp_ntz, id string, symbol string, price double, sma double",
    "normalize_ticks": "timestamp timestamp_ntz, id string, symbol string, price double",
    "parse_envelopes": (
        "topic string, partition int, offset bigint, timestamp string, "
        "data array<struct<id:string,symbol:string,current_price:double,market_cap:bigint,total_volume:double,high_24h:double,low_24h:double,last_updated:string>>"
    ),
    "parse_flatten": (
        "timestamp string, id string, symbol string, price double, market_cap bigint, total_volume double, "
        "high_24h double, low_24h double, last_updated string"
    ),
    "poll_gaps": "id string, gap_start timestamp_ntz, gap_end timestamp_ntz, gap_seconds double",
    "poll_outcomes": (
        "period_start timestamp_ntz, n_polls bigint, n_accepted bigint, n_http_status bigint, "
        "n_not_array bigint, n_records bigint"
    ),
    "price_changes": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double"
    ),
    "publish_envelopes": "key binary, value binary",
    "rankable_latest": (
        "timestamp timestamp_ntz, id string, symbol string, price double, change_1min double, "
        "change_5min double, sma double, ema double, volatility double"
    ),
    "records_per_poll": "fetch_id bigint, fetched_at timestamp_ntz, n_records int",
    "rejected_responses": "fetch_id bigint, fetched_at timestamp_ntz, status int, reason string",
    "responses_to_ticks": (
        "timestamp string, id string, symbol string, price double, market_cap bigint, total_volume double, "
        "high_24h double, low_24h double, last_updated string"
    ),
    "short_average": "timestamp timestamp_ntz, id string, symbol string, price double, ema double",
    "ticks_per_message": "topic string, partition int, offset bigint, n_ticks int",
    "top_gainers": "rank int, id string, symbol string",
    "top_losers": "rank int, id string, symbol string",
    "validate_responses": "fetch_id bigint, fetched_at timestamp_ntz, status int, body string",
    "volatility": "timestamp timestamp_ntz, id string, symbol string, price double, volatility double",
    "whitelist_fields": (
        "fetch_id bigint, fetched_at timestamp_ntz, pos int, id string, symbol string, current_price double, "
        "market_cap bigint, total_volume double, high_24h double, low_24h double, last_updated string"
    ),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.001")
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]


def test_every_batch_job_has_a_schema():
    assert set(JOBS) - set(EXPECTED) == {"stream_ingest", "backfill_ingest"}
