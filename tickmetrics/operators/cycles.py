"""Replaying the scheduled analytics cycle over the whole tick history.

A scheduled cycle that ends at ``e`` sees the ticks with
``e - lookback <= time < e``. Cycle ends fall every ``interval`` after
1970-01-01 00:00:00 (shifted by the lookback), so with a 7-minute lookback
and a 6-minute interval each tick lies in one or two cycles. Instead of
running the cycle once per end, every tick is tagged with the ends of the
cycles that contain it and all cycles are computed in one pass, with
``(cycle_end, id)`` as the series key. A cycle's rows equal those of the
single cycle run with ``as_of = cycle_end`` and an exclusive upper bound there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.changes import percent_change
from tickmetrics.functions.timeparse import (
    duration_micros,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    minus_duration,
    ntz_literal,
)
from tickmetrics.operators.lookback import DEFAULT_LOOKBACK
from tickmetrics.operators.ranking import TOP_K, boards_by_group, rankable
from tickmetrics.operators.series import SeriesSpec, last_row_metrics, with_series_metrics
from tickmetrics.schemas import METRIC_COLUMNS

DEFAULT_INTERVAL = "6 minutes"
CYCLE_SPEC = SeriesSpec(keys=("cycle_end", "id"))


def assign_cycles(
    typed: DataFrame, lookback: str = DEFAULT_LOOKBACK, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """Tag each typed tick with the end of every cycle containing it.

    Adds ``cycle_end``; a tick in several cycles appears once per cycle.
    Ticks with a NULL time belong to no cycle. The cycle numbers come from
    integer arithmetic on the tick's own time, so no calendar is joined.
    """
    look = duration_micros(lookback)
    step = duration_micros(interval)
    t = epoch_micros("timestamp")
    first = floor_div(t - F.lit(look), step) + F.lit(1)
    last = floor_div(t, step)
    # With a lookback shorter than the interval, some ticks lie between two cycles; they explode to nothing.
    tagged = typed.withColumn("_k", F.explode(F.when(first <= last, F.sequence(first, F.greatest(first, last)))))
    return tagged.withColumn("cycle_end", from_epoch_micros(F.col("_k") * F.lit(step) + F.lit(look))).drop("_k")


def ticks_for_cycles(typed: DataFrame, lookback: str = DEFAULT_LOOKBACK, start=None, end=None) -> DataFrame:
    """The typed ticks that cycles ending in ``(start, end]`` can see.

    A cycle ending at ``e`` sees ``[e - lookback, e)``, so those cycles need
    exactly the ticks in ``[start - lookback, end)``. Either bound may be
    omitted. Pair with ``cycles_between`` on the output: cycles outside the
    range would be missing ticks.
    """
    if start is not None:
        typed = typed.where(F.col("timestamp") >= minus_duration(ntz_literal(start), lookback))
    if end is not None:
        typed = typed.where(F.col("timestamp") < ntz_literal(end))
    return typed


def cycles_between(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of the cycles with ``start < cycle_end <= end``."""
    if start is not None:
        rows = rows.where(F.col("cycle_end") > ntz_literal(start))
    if end is not None:
        rows = rows.where(F.col("cycle_end") <= ntz_literal(end))
    return rows


def cycle_metrics(
    typed: DataFrame,
    lookback: str = DEFAULT_LOOKBACK,
    interval: str = DEFAULT_INTERVAL,
    **series_options,
) -> DataFrame:
    """Every replayed cycle's per-tick metrics plus ``is_last``, keyed by ``cycle_end``."""
    tagged = assign_cycles(typed, lookback, interval)
    return with_series_metrics(tagged, CYCLE_SPEC, **{"bucket": None, **series_options})


def cycle_latest(
    typed: DataFrame,
    lookback: str = DEFAULT_LOOKBACK,
    interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Each series' last row in every replayed cycle, with that cycle's metrics.

    Only the last rows of each (cycle, series) are shuffled; see
    ``last_row_metrics``.
    """
    return last_row_metrics(assign_cycles(typed, lookback, interval), CYCLE_SPEC)


def cycle_replay(metrics: DataFrame) -> DataFrame:
    """The metrics history that repeated cycles would append."""
    return metrics.select("cycle_end", *METRIC_COLUMNS)


def last_cycle_rows(
    replayed: DataFrame, lookback: str = DEFAULT_LOOKBACK, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """Of the ``cycle_replay`` rows, keep each tick's row from the last cycle
    that saw it.

    Overlapping lookbacks put a tick into one or two cycles, so the appended
    history holds some ticks twice with different metrics. The last cycle
    containing time ``t`` starts at ``floor(t / interval) * interval``, so
    this is a filter on each row's own columns: no join, no shuffle.
    """
    look = duration_micros(lookback)
    step = duration_micros(interval)
    last_end = from_epoch_micros(floor_div(epoch_micros("timestamp"), step) * F.lit(step) + F.lit(look))
    return replayed.where(F.col("cycle_end") == last_end)


def cycle_snapshots(latest: DataFrame) -> DataFrame:
    """The snapshot each scheduled run saw: ``cycle_latest`` rows, metric columns."""
    return latest.select("cycle_end", *METRIC_COLUMNS)


def cycle_leaderboards(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` gainers and losers of every replayed cycle, from ``cycle_latest`` rows."""
    return boards_by_group(rankable(latest), ["cycle_end"], k)


def board_follow_up(latest: DataFrame, interval: str = DEFAULT_INTERVAL, later: str = "1 hour") -> DataFrame:
    """Each board coin's price in its cycle, in the next one and ``later``, with the percent changes.

    A coin without a row in exactly that cycle has a NULL price and change
    there. One join finds all three prices: each board row asks for the three
    cycles, and only the few board rows are repeated.
    """
    ahead = {"price": 0, "price_next": duration_micros(interval), "price_hour": duration_micros(later)}
    wanted = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.lit(us).alias("us")) for n, us in ahead.items())))
    asked = cycle_leaderboards(latest).select("cycle_end", "board", "rank", "id", wanted.alias("_ask"))
    asked = asked.withColumn("_at", from_epoch_micros(epoch_micros("cycle_end") + F.col("_ask.us")))
    prices = latest.select(F.col("cycle_end").alias("_end"), F.col("id").alias("_id"), F.col("price").alias("_price"))
    found = asked.join(prices, (F.col("_at") == F.col("_end")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    rows = found.groupBy("cycle_end", "board", "rank", "id").agg(
        *(F.max(F.when(F.col("_ask.name") == n, F.col("_price"))).alias(n) for n in ahead)
    )
    return rows.withColumns({
        "change_next": percent_change(F.col("price_next"), F.col("price")),
        "change_hour": percent_change(F.col("price_hour"), F.col("price")),
    })


def cycle_counts(
    typed: DataFrame, lookback: str = DEFAULT_LOOKBACK, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """``cycle_end, n_ticks, n_keys`` for every cycle that holds a tick.

    ``n_keys`` counts distinct non-NULL ids. The distinct count runs as a
    two-level aggregate keyed by ``(cycle_end, id)`` first, so a cycle's ids
    are spread over many tasks before the per-cycle totals.
    """
    tagged = assign_cycles(typed, lookback, interval)
    per_key = tagged.groupBy("cycle_end", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("cycle_end").agg(
        F.sum("_n").cast("long").alias("n_ticks"),
        F.count("id").cast("long").alias("n_keys"),
    )


def leaderboard_state_replay(
    latest: DataFrame, interval: str = DEFAULT_INTERVAL, k: int = TOP_K
) -> DataFrame:
    """The stored boards after every scheduled cycle from the first to the last.

    ``latest`` holds ``cycle_latest`` rows, so every cycle whose window held a
    tick has at least one row. A cycle without ticks leaves both boards as
    they were; any other cycle replaces them with its own ranking, possibly
    empty. One ranking pass per cycle keeps each cycle's board rows plus one
    marker row; on those few rows per cycle, a window in time order finds the
    next cycle that ran, and each board row is repeated for the scheduled
    cycles up to it. The marker table grows with the time span, not the data.
    """
    step = duration_micros(interval)
    change = F.col("change_5min")
    # NULL changes rank after every value in both orders, so they never take a
    # board place; the gainers' first row marks that the cycle ran.
    w_g = Window.partitionBy("cycle_end").orderBy(change.desc_nulls_last(), F.col("id").asc_nulls_first())
    w_l = Window.partitionBy("cycle_end").orderBy(change.asc_nulls_last(), F.col("id").asc_nulls_first())
    ranked = latest.withColumns({"_g": F.row_number().over(w_g), "_l": F.row_number().over(w_l)})
    on_board = change.isNotNull() & ((F.col("_g") <= k) | (F.col("_l") <= k))
    kept = ranked.where(on_board | (F.col("_g") == 1)).select(
        "cycle_end", "id", "symbol", "_g", "_l", on_board.alias("_on_board"), epoch_micros("cycle_end").alias("_us")
    )
    # In falling order the frame only grows, so the window takes one pass.
    later = Window.orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    spans = kept.withColumn("_next", F.min("_us").over(later)).where("_on_board")
    last_held = F.coalesce(F.col("_next") - F.lit(step), F.col("_us"))
    entries = F.explode(
        F.array(
            F.struct(F.lit("gainers").alias("board"), F.col("_g").alias("rank")),
            F.struct(F.lit("losers").alias("board"), F.col("_l").alias("rank")),
        )
    )
    held = spans.select(
        "id", "symbol", entries.alias("_entry"), F.sequence("_us", last_held, F.lit(step)).alias("_held")
    ).where(F.col("_entry.rank") <= k)
    return held.select("id", "symbol", "_entry", F.explode("_held").alias("_at")).select(
        from_epoch_micros(F.col("_at")).alias("cycle_end"),
        F.col("_entry.board").alias("board"),
        F.col("_entry.rank").cast("int").alias("rank"),
        "id",
        "symbol",
    )
