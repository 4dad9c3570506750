"""Run one named job over a folder of feed tables and write its result.

    python -m tickmetrics top_gainers /data/feed /data/out/gainers --as-of "2026-03-02 12:00:00"
    python -m tickmetrics cycle_leaderboards /data/feed /data/out/boards

The result is written as Parquet to the output folder (replacing it). The
session comes from ``SparkSession.builder``, so the usual ``spark-submit``
or ``PYSPARK_SUBMIT_ARGS`` settings pick the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickmetrics.plans import analytics, replay, wire
from tickmetrics.streaming import ingest

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (analytics, ("normalize_ticks", "lookback_filter", "lookback_count", "lagged_prices", "price_changes",
                     "moving_average", "short_average", "volatility", "analytics_cycle", "latest_per_key",
                     "rankable_latest", "top_gainers", "top_losers", "metrics_preview", "full_history_metrics",
                     "latest_snapshot", "duplicate_ticks", "poll_gaps")),
        (replay, ("cycle_replay", "cycle_history_latest", "cycle_snapshots", "cycle_leaderboards",
                  "cycle_counts", "leaderboard_state_replay")),
        (wire, ("validate_responses", "rejected_responses", "records_per_poll", "poll_outcomes", "whitelist_fields",
                "build_envelopes", "publish_envelopes", "responses_to_ticks", "parse_envelopes", "parse_flatten",
                "malformed_messages", "ticks_per_message")),
        (ingest, ("stream_ingest", "backfill_ingest")),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding ticks.parquet, messages.parquet, responses.parquet")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--as-of", help="cycle time, yyyy-MM-dd HH:mm:ss (lookback jobs)")
    parser.add_argument("--lookback", help="lookback such as '7 minutes'")
    parser.add_argument("--interval", help="cycle interval such as '6 minutes' (replay jobs)")
    parser.add_argument("--start", help="replay only cycles ending after this time (replay jobs)")
    parser.add_argument("--end", help="replay only cycles ending at or before this time (replay jobs)")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs (off by default)")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    given = (("as_of", args.as_of), ("lookback", args.lookback), ("interval", args.interval),
             ("start", args.start), ("end", args.end))
    options = {k: v for k, v in given if v is not None}
    unknown = sorted(set(options) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    builder = SparkSession.builder.appName(f"tickmetrics-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    job(spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
