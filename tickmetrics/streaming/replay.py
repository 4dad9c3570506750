"""Keeping replayed cycle metrics current while ticks arrive as a stream.

Row-frame windows cannot run on a streaming DataFrame, and a late tick changes
the metrics of every row after it in its cycle. So the cycles are the slots of
a ``SlotRefresher``: each micro-batch computes the cycles it touches anew and
leaves the others as they are. Once all ticks are in, the table equals the
batch replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmetrics.functions.timeparse import duration_micros, epoch_micros, floor_div
from tickmetrics.operators.cycles import CYCLE_SPEC, DEFAULT_INTERVAL, assign_cycles, cycle_replay
from tickmetrics.operators.lookback import DEFAULT_LOOKBACK, normalize_ticks
from tickmetrics.operators.series import with_series_metrics
from tickmetrics.schemas import TICK
from tickmetrics.sources.topic import file_stream
from tickmetrics.streaming.slots import DEFAULT_TRIGGER, MOST_PIECES, SlotRefresher, start_refresh


def read_tick_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw tick files as a stream (or one landed file)."""
    return file_stream(spark, TICK, folder, max_files_per_trigger)


class CycleRefresher(SlotRefresher):
    """The per-batch work of the streaming replay, with one slot per cycle."""

    def __init__(self, store: str, output: str, lookback: str = DEFAULT_LOOKBACK, interval: str = DEFAULT_INTERVAL,
                 most_pieces: int = MOST_PIECES, **series_options):
        options = {"bucket": None, **series_options}
        number = floor_div(epoch_micros("cycle_end") - F.lit(duration_micros(lookback)), duration_micros(interval))

        def place(batch: DataFrame) -> DataFrame:
            return assign_cycles(normalize_ticks(batch), lookback, interval).withColumn("slot", number)

        def compute(stored: DataFrame) -> DataFrame:
            metrics = with_series_metrics(stored.drop("slot"), CYCLE_SPEC, **options)
            return cycle_replay(metrics).withColumn("slot", number)

        super().__init__(store, output, place, compute, most_pieces)


def start_cycle_replay(
    ticks: DataFrame,
    store: str,
    output: str,
    checkpoint: str,
    *,
    lookback: str = DEFAULT_LOOKBACK,
    interval: str = DEFAULT_INTERVAL,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    **series_options,
) -> StreamingQuery:
    """Start keeping ``output`` equal to the cycle replay of all ticks so far."""
    refresher = CycleRefresher(store, output, lookback, interval, **series_options)
    return start_refresh(ticks, refresher, checkpoint, processing_time=processing_time, available_now=available_now)


def read_cycle_table(spark: SparkSession, output: str) -> DataFrame:
    """The replayed metrics the stream keeps, without its partition column."""
    return spark.read.parquet(output).drop("slot")
