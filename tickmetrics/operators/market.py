"""Charts and shares: price bars per coin, and each coin's part of the whole market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.timeparse import epoch_micros, floor_div, from_epoch_micros

MINUTE_US = 60_000_000
BAR_MINUTES = (1, 5, 60, 1440)


def _start_of(time: str, minutes: Column | int) -> Column:
    """The start of the stretch of so many minutes, counted from 1970-01-01, that holds ``time``."""
    width = F.lit(minutes).cast("long") * MINUTE_US if isinstance(minutes, int) else minutes.cast("long") * MINUTE_US
    return from_epoch_micros(floor_div(epoch_micros(time), width) * width)


def price_candles(typed: DataFrame, widths: tuple[int, ...] = BAR_MINUTES) -> DataFrame:
    """Open, high, low and close price per coin for bars of each width in minutes.

    Ticks without a time or with a NULL or NaN price are left out. The open is
    the price at the bar's earliest time (the lowest of several), the close that
    at its latest (the highest of several). Ticks are first combined into
    one-minute bars on each task, and every width is made from those, so a coin
    with many ticks moves one row per minute and task. Widths are whole minutes.
    """
    priced = typed.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    at = F.struct("timestamp", "price")
    minutes = priced.groupBy(_start_of("timestamp", 1).alias("minute"), "id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("n"),
    )
    each = minutes.withColumn("minutes", F.explode(F.array(*(F.lit(w) for w in widths))))
    bars = each.groupBy("minutes", _start_of("minute", F.col("minutes")).alias("start"), "id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.sum("n").alias("n_ticks"),
    )
    return bars.select(
        "minutes", "start", "id", F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "n_ticks",
    )


def market_dominance(capped: DataFrame) -> DataFrame:
    """Per hour and coin the last market cap, the hour's total and the coin's percentage of it.

    ``capped`` has ``timestamp`` (typed), ``id`` and ``market_cap``; rows
    missing a time or cap are left out. Of several caps at the last time the
    highest counts. The total is exact; a total of 0 gives a NULL share.
    """
    known = capped.where(F.col("timestamp").isNotNull() & F.col("market_cap").isNotNull())
    last = F.max(F.struct("timestamp", "market_cap"))["market_cap"]
    caps = known.groupBy(_start_of("timestamp", 60).alias("hour"), "id").agg(last.alias("market_cap"))
    total = F.sum(F.col("market_cap").cast("decimal(20,0)")).cast("decimal(38,0)")
    share = F.try_divide(F.col("market_cap").cast("double"), F.col("total_cap").cast("double")) * 100
    totals = caps.groupBy("hour").agg(total.alias("total_cap"))
    return caps.join(totals, "hour").select("hour", "id", "market_cap", "total_cap", share.alias("share"))
