"""The analytics cycle: ticks in the lookback to metrics, history and boards.

One cycle uses a single ``as_of`` for every output, so the history rows and
both boards describe the same ticks. The metrics are computed once, kept for
the cycle's actions and released at the end. If executors holding cached
blocks are lost, Spark recomputes them from the same input: the tick table's
file list is fixed when the cycle's DataFrame is built, so files the stream
appends meanwhile do not leak into one output and not another.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tickmetrics.operators.lookback import DEFAULT_LOOKBACK, lookback_ticks
from tickmetrics.operators.ranking import TOP_K, latest_per_key, rankable, top_board
from tickmetrics.operators.series import with_series_metrics
from tickmetrics.schemas import METRIC_COLUMNS
from tickmetrics.sources.catalog import CycleTables

Sink = Callable[[DataFrame], None]


def lookback_metrics(
    ticks: DataFrame,
    as_of: str | _dt.datetime,
    lookback: str = DEFAULT_LOOKBACK,
    end: str | _dt.datetime | None = None,
    **series_options,
) -> DataFrame:
    """Per-tick metrics over the lookback (plus ``is_last`` and the lags).

    Only rows inside the lookback take part: earlier ticks give no history,
    so each cycle starts its series afresh.
    """
    return with_series_metrics(lookback_ticks(ticks, as_of, lookback, end), **series_options)


@dataclass
class CycleSinks:
    """Where a cycle writes: each is called with a DataFrame, or skipped if None."""

    history: Sink | None = None
    gainers: Sink | None = None
    losers: Sink | None = None


@dataclass
class CycleOutcome:
    """What one cycle did, and the folder its outputs were written to first, if they were."""

    ran: bool
    n_ticks: int
    folder: str | None = None


def run_analytics_cycle(
    ticks: DataFrame,
    as_of: str | _dt.datetime,
    sinks: CycleSinks,
    lookback: str = DEFAULT_LOOKBACK,
    k: int = TOP_K,
    **series_options,
) -> CycleOutcome:
    """Run one cycle and write its outputs.

    An empty lookback writes nothing at all, so the stored boards stay as
    they were. Otherwise the history gets every metric row appended and each
    board is replaced by the new ranking, which may be empty.
    """
    metrics = lookback_metrics(ticks, as_of, lookback, **series_options).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_ticks = metrics.count()
        if n_ticks == 0:
            return CycleOutcome(ran=False, n_ticks=0)
        ranked = rankable(latest_per_key(metrics))
        if sinks.history is not None:
            sinks.history(metrics.select(*METRIC_COLUMNS))
        if sinks.gainers is not None:
            sinks.gainers(top_board(ranked, "gainers", k))
        if sinks.losers is not None:
            sinks.losers(top_board(ranked, "losers", k))
        return CycleOutcome(ran=True, n_ticks=n_ticks)
    finally:
        metrics.unpersist()


def run_cycle_into_tables(
    ticks: DataFrame, as_of: str | _dt.datetime, tables: CycleTables, lookback: str = DEFAULT_LOOKBACK, k: int = TOP_K,
    **series_options,
) -> CycleOutcome:
    """Run one cycle and commit its outputs to catalog tables.

    Running a cycle again replaces its own rows and adds none. A cycle that was
    interrupted while it was committed is completed first, even by a cycle that
    itself has no ticks.
    """
    tables.finish()
    folder = tables.new_folder()

    def to(name: str) -> Sink:
        return lambda df: df.write.parquet(f"{folder}/{name}")

    outcome = run_analytics_cycle(ticks, as_of, CycleSinks(to("history"), to("gainers"), to("losers")), lookback, k, **series_options)
    if outcome.ran:
        outcome.folder = folder
        tables.commit(str(as_of), folder)
    return outcome
