"""Data-quality views of the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.timeparse import duration_micros, epoch_micros, floor_div, from_epoch_micros
from tickmetrics.schemas import TICK_COLUMNS


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Tick rows stored more than once, with ``n_copies``.

    Double-landed polls and producer retries append identical rows; the
    analytics keep them (they count as repeated ticks), so this view shows how
    many there are. Rows are equal when every column is equal, NULL matching
    NULL and NaN matching NaN. One aggregate, combined on each input
    partition first, so a value repeated very often costs one row per task.
    """
    return (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def poll_gaps(typed: DataFrame, min_gap: str = "60 seconds") -> DataFrame:
    """Stretches of at least ``min_gap`` between consecutive ticks of a coin.

    Columns: ``id``, ``gap_start`` (the last tick before the gap),
    ``gap_end`` (the first tick after it) and ``gap_seconds``. Polls arrive
    about every 30 seconds, so a gap of 60 seconds or more marks polls that
    quoted the coin nowhere.

    Ticks are first reduced to the first and last time per coin and
    ``min_gap``-wide bucket (a partial aggregate, so a coin quoted by every
    poller costs one row per bucket and task). Two ticks in one bucket are
    closer than ``min_gap``, so every gap lies between consecutive non-empty
    buckets, and a window over the bucket table (one row per coin and
    bucket) finds them exactly.
    """
    width = duration_micros(min_gap)
    t = epoch_micros("timestamp")
    buckets = (
        typed.where(F.col("timestamp").isNotNull())
        .withColumn("_t", t)
        .groupBy("id", floor_div(F.col("_t"), width).alias("_b"))
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )
    w = Window.partitionBy("id").orderBy("_b")
    nxt = buckets.withColumn("_next", F.lead("_first").over(w))
    gaps = nxt.where(F.col("_next") - F.col("_last") >= F.lit(width))
    return gaps.select(
        "id",
        from_epoch_micros(F.col("_last")).alias("gap_start"),
        from_epoch_micros(F.col("_next")).alias("gap_end"),
        ((F.col("_next") - F.col("_last")) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )
