"""Per-series window metrics: lagged prices, percent changes, moving means and
volatility, computed over row frames of each keyed time series.

A series is the rows sharing the key columns, ordered by time, then price
(NULL first, NaN after every number), then symbol. All frames count rows, not
time, and trail the current row.

Skew. One series may hold a large share of all rows (a coin every poller
quotes). A plain ``Window.partitionBy(key)`` would send all of it to one task,
so every series is cut into fixed time buckets counted from 1970-01-01. Each
bucket is computed in its own window partition together with a *halo*: the
last rows of the series before the bucket, as many as the deepest frame looks
back. The halo rows only feed the frames and are dropped afterwards, so the
result is exactly that of the single window. The plan is the same at every
size, and building it reads no data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.changes import percent_change
from tickmetrics.functions.timeparse import duration_micros, epoch_micros, floor_div

# Frame sizes of the feed's metrics: lags of 2 and 10 rows, a 5-row simple
# mean and volatility, and the 3-row mean the feed calls ema.
SHORT_LAG = 2
LONG_LAG = 10
SMA_ROWS = 5
EMA_ROWS = 3

# Width of the time buckets that series are cut into (see module doc). A task
# holds at least one bucket of one series, so denser feeds want shorter ones.
DEFAULT_BUCKET = "6 hours"
# Where a row stands in a bucket: a copy before it, one of its own, a copy behind it.
BEFORE, WITHIN, BEHIND = 0, 1, 2


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns form a series and how its rows are ordered."""

    keys: tuple[str, ...] = ("id",)
    time: str = "timestamp"
    value: str = "price"
    tiebreak: tuple[str, ...] = ("symbol",)

    def order(self) -> list[Column]:
        cols = [self.time, self.value, *self.tiebreak]
        return [F.col(c).asc_nulls_first() for c in cols]

    def reverse_order(self) -> list[Column]:
        cols = [self.time, self.value, *self.tiebreak]
        return [F.col(c).desc_nulls_last() for c in cols]


def _metric_columns(w: Window, value: str, lags: Sequence[int], sma_rows: int, ema_rows: int) -> dict[str, Column]:
    price = F.col(value)
    lag_short, lag_long = lags
    prev_short = F.lag(price, lag_short).over(w)
    prev_long = F.lag(price, lag_long).over(w)
    return {
        f"price_lag{lag_short}": prev_short,
        f"price_lag{lag_long}": prev_long,
        "change_1min": percent_change(price, prev_short),
        "change_5min": percent_change(price, prev_long),
        "sma": F.avg(price).over(w.rowsBetween(-(sma_rows - 1), Window.currentRow)),
        "ema": F.avg(price).over(w.rowsBetween(-(ema_rows - 1), Window.currentRow)),
        "volatility": F.stddev_samp(price).over(w.rowsBetween(-(sma_rows - 1), Window.currentRow)),
        "is_last": F.lead(F.lit(1)).over(w).isNull(),
    }


def with_series_metrics(
    df: DataFrame,
    spec: SeriesSpec = SeriesSpec(),
    *,
    lags: tuple[int, int] = (SHORT_LAG, LONG_LAG),
    sma_rows: int = SMA_ROWS,
    ema_rows: int = EMA_ROWS,
    bucket: str | None = DEFAULT_BUCKET,
) -> DataFrame:
    """Add per-series metrics to every row of ``df``.

    Added columns: ``price_lag{a}``, ``price_lag{b}`` (the value ``a`` and ``b``
    rows earlier, counting NULL-value rows), ``change_1min`` and
    ``change_5min`` (percent change against those lags, 2 decimals), ``sma``
    (mean of non-NULL values over the current and ``sma_rows - 1`` earlier
    rows), ``ema`` (the plain, unweighted mean over ``ema_rows`` rows, kept
    under the feed's historical name), ``volatility`` (sample standard
    deviation of values, not returns, over the ``sma_rows`` frame) and
    ``is_last`` (true on the series' final row).

    ``bucket`` is the width of the time buckets that are computed apart; it
    changes how the work is dealt out, never the result. Rows without a time
    come first in their series and share one bucket. ``None`` is for series
    that span minutes by their key, such as those of one cycle: each is one
    window, with a single shuffle.
    """
    if bucket is None:
        w = Window.partitionBy(*spec.keys).orderBy(*spec.order())
        return df.withColumns(_metric_columns(w, spec.value, lags, sma_rows, ema_rows))
    depth = max(max(lags), sma_rows - 1, ema_rows - 1)
    columns = df.columns
    keys = list(spec.keys)
    before_all = F.lit(-(1 << 62))
    number = F.coalesce(floor_div(epoch_micros(spec.time), duration_micros(bucket)), before_all)
    rows = df.withColumn("_bucket", number)

    # The last `depth` rows of every bucket; the partial window-group limit
    # keeps this shuffle to `depth` rows per bucket and task.
    w_rev = Window.partitionBy(*keys, "_bucket").orderBy(*spec.reverse_order())
    tails = rows.withColumn("_r", F.row_number().over(w_rev)).where(F.col("_r") <= depth)

    # A bucket's final row (`_r == 1`) names the next bucket that has rows. Each
    # tail row goes before the next bucket of every bucket that ends within
    # `depth` tail rows of it. A final row with a successor also goes behind its
    # own bucket, which shows that the series goes on.
    w_tail = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc(), F.col("_r").desc())
    following = F.collect_list("_next").over(w_tail.rowsBetween(Window.currentRow, depth - 1))
    before = F.transform("_following", lambda b: F.struct(b.alias("bucket"), F.lit(BEFORE).alias("place")))
    behind = F.array(F.struct(F.col("_bucket").alias("bucket"), F.lit(BEHIND).alias("place")))
    halo = (
        tails.withColumn("_next", F.when(F.col("_r") == 1, F.lead("_bucket").over(w_tail)))
        .withColumn("_following", following)
        .withColumn("_at", F.explode(F.when(F.col("_next").isNotNull(), F.concat(before, behind)).otherwise(before)))
        .select(*columns, F.col("_at.bucket").alias("_bucket"), F.col("_at.place").alias("_place"))
    )

    w = Window.partitionBy(*keys, "_bucket").orderBy("_place", *spec.order())
    placed = rows.withColumn("_place", F.lit(WITHIN)).unionByName(halo)
    out = placed.withColumns(_metric_columns(w, spec.value, lags, sma_rows, ema_rows))
    return out.where(F.col("_place") == WITHIN).drop("_bucket", "_place")


def last_row_metrics(
    df: DataFrame,
    spec: SeriesSpec = SeriesSpec(),
    *,
    lags: tuple[int, int] = (SHORT_LAG, LONG_LAG),
    sma_rows: int = SMA_ROWS,
    ema_rows: int = EMA_ROWS,
) -> DataFrame:
    """Each series' final row with its metrics, from the series' last rows only.

    The final row's metrics look back at most ``depth`` rows (the longest lag
    or frame), so only the last ``depth + 1`` rows of each series are kept:
    ``row_number() <= depth + 1`` over the reversed order plans as a
    window-group limit that trims every series to that many rows per input
    partition *before* the shuffle. A hot series therefore moves a few rows
    per task instead of its whole history, and no split is needed. The
    metrics equal those ``with_series_metrics`` gives the final row; rows
    tied on every order column are interchangeable.
    """
    depth = max(max(lags), sma_rows - 1, ema_rows - 1)
    w_rev = Window.partitionBy(*spec.keys).orderBy(*spec.reverse_order())
    last = df.withColumn("_r", F.row_number().over(w_rev)).where(F.col("_r") <= depth + 1).drop("_r")
    w = Window.partitionBy(*spec.keys).orderBy(*spec.order())
    metrics = last.withColumns(_metric_columns(w, spec.value, lags, sma_rows, ema_rows))
    return metrics.where(F.col("is_last"))
