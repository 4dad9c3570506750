"""Every named job against its DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import same_rows
from tickmetrics.plans import analytics, replay, wire

JOBS = [
    (analytics, name)
    for name in (
        "normalize_ticks",
        "lookback_filter",
        "lookback_count",
        "lagged_prices",
        "price_changes",
        "moving_average",
        "short_average",
        "volatility",
        "analytics_cycle",
        "latest_per_key",
        "rankable_latest",
        "top_gainers",
        "top_losers",
        "metrics_preview",
        "full_history_metrics",
        "latest_snapshot",
        "duplicate_ticks",
        "poll_gaps",
        "price_candles",
        "market_dominance",
    )
] + [
    (replay, name)
    for name in ("cycle_replay", "cycle_history_latest", "cycle_snapshots", "cycle_leaderboards", "cycle_counts",
                 "leaderboard_state_replay", "board_follow_up")
] + [
    (wire, name)
    for name in (
        "validate_responses",
        "rejected_responses",
        "records_per_poll",
        "poll_outcomes",
        "whitelist_fields",
        "responses_to_ticks",
        "parse_flatten",
        "malformed_messages",
        "ticks_per_message",
    )
]


def _duck(tables_dir: str):
    con = duckdb.connect()
    for t in ("ticks", "messages", "responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, data_root, scale, module, name):
    tables_dir = os.path.join(data_root, scale)
    df = getattr(module, name)(spark, tables_dir)
    sql = getattr(module, name.upper() + "_SQL")
    ok, why = same_rows(df.collect(), _duck(tables_dir).execute(sql).fetchall())
    assert ok, why
