"""DataFrame operators of the feed: wire formats, lookback, series metrics,
rankings and the cycle replay. Each is a function from DataFrames to a
DataFrame built from Spark's built-in expressions."""

from tickmetrics.operators.cycles import (
    assign_cycles,
    cycle_counts,
    cycle_leaderboards,
    cycle_metrics,
    cycle_replay,
    cycle_snapshots,
    leaderboard_state_replay,
)
from tickmetrics.operators.lookback import (
    lookback_count,
    lookback_filter,
    lookback_ticks,
    normalize_ticks,
    raw_lookback_prefilter,
)
from tickmetrics.operators.messages import (
    flatten_envelopes,
    malformed_messages,
    parse_envelopes,
    parse_flatten,
    ticks_per_message,
)
from tickmetrics.operators.quality import duplicate_ticks, poll_gaps
from tickmetrics.operators.ranking import boards_by_group, latest_per_key, preview, rankable, top_board
from tickmetrics.operators.responses import (
    build_envelopes,
    poll_outcomes,
    publish_records,
    records_per_poll,
    rejected_responses,
    responses_to_ticks,
    validate_responses,
    whitelist_fields,
)
from tickmetrics.operators.series import SeriesSpec, with_series_metrics

__all__ = [
    "SeriesSpec",
    "assign_cycles",
    "boards_by_group",
    "build_envelopes",
    "cycle_counts",
    "cycle_leaderboards",
    "cycle_metrics",
    "cycle_replay",
    "cycle_snapshots",
    "duplicate_ticks",
    "flatten_envelopes",
    "latest_per_key",
    "leaderboard_state_replay",
    "lookback_count",
    "lookback_filter",
    "lookback_ticks",
    "malformed_messages",
    "normalize_ticks",
    "parse_envelopes",
    "parse_flatten",
    "poll_gaps",
    "poll_outcomes",
    "preview",
    "publish_records",
    "rankable",
    "raw_lookback_prefilter",
    "records_per_poll",
    "rejected_responses",
    "responses_to_ticks",
    "ticks_per_message",
    "top_board",
    "validate_responses",
    "whitelist_fields",
    "with_series_metrics",
]
