"""End-to-end jobs: the analytics cycle with its sinks, and named jobs that
run over a folder of feed tables (``analytics``, ``replay``, ``wire``)."""

from tickmetrics.plans.cycle import (
    CycleOutcome,
    CycleSinks,
    lookback_metrics,
    run_analytics_cycle,
    run_cycle_into_tables,
)

__all__ = ["CycleOutcome", "CycleSinks", "lookback_metrics", "run_analytics_cycle", "run_cycle_into_tables"]
