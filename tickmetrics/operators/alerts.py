"""Alerts for prices that moved fast.

A tick is compared with the lowest and the highest price of its coin in the
minutes before it. Ticks are dealt into slots as wide as that look back, and
each tick also stands in the next slot, so every slot can be judged by itself:
a whole history is one parallel job, and a stream revises only what late ticks
reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.changes import percent_change
from tickmetrics.functions.timeparse import duration_micros, epoch_micros, floor_div
from tickmetrics.operators.lookback import normalize_ticks

DEFAULT_WITHIN = "5 minutes"
DEFAULT_LEAST_CHANGE = 5.0


def place_prices(ticks: DataFrame, within: str = DEFAULT_WITHIN) -> DataFrame:
    """``slot, timestamp, id, price``: usable ticks in their slot and in the next.

    Ticks without a time or with a price that is NULL, NaN or not above 0 drop.
    """
    typed = normalize_ticks(ticks).where(F.col("timestamp").isNotNull() & (F.col("price") > 0) & ~F.isnan("price"))
    own = floor_div(epoch_micros("timestamp"), duration_micros(within))
    return typed.select(F.explode(F.array(own, own + 1)).alias("slot"), "timestamp", "id", "price")


def slot_alerts(placed: DataFrame, within: str = DEFAULT_WITHIN, least_change: float = DEFAULT_LEAST_CHANGE) -> DataFrame:
    """The alerts of every slot, from ``place_prices`` rows: the alert columns and ``slot``.

    Prices of one coin and moment are gathered first, so a window runs over
    moments, however many pollers quote the coin.
    """
    width = duration_micros(within)
    moments = placed.groupBy("slot", "id", "timestamp").agg(
        F.min("price").alias("_low"), F.max("price").alias("_high"), F.collect_set("price").alias("_prices"),
        F.first(epoch_micros("timestamp")).alias("_us"),
    )
    before = Window.partitionBy("slot", "id").orderBy("_us").rangeBetween(-width, -1)
    moments = moments.withColumns({"_low": F.min("_low").over(before), "_high": F.max("_high").over(before)})
    own = moments.where(F.col("slot") == floor_div(F.col("_us"), width))
    directions = F.array(
        F.struct(F.lit("up").alias("direction"), F.col("_low").alias("base_price")),
        F.struct(F.lit("down").alias("direction"), F.col("_high").alias("base_price")),
    )
    priced = own.select("slot", "timestamp", "id", F.explode("_prices").alias("price"), directions.alias("_to"))
    compared = priced.select("slot", "timestamp", "id", "price", F.inline("_to"))
    compared = compared.withColumn("change", percent_change(F.col("price"), F.col("base_price")))
    moved = F.when(F.col("direction") == "up", F.col("change") >= least_change).otherwise(F.col("change") <= -least_change)
    return compared.where(moved)


def price_alerts(ticks: DataFrame, within: str = DEFAULT_WITHIN, least_change: float = DEFAULT_LEAST_CHANGE) -> DataFrame:
    """``timestamp, id, price, direction, base_price, change`` for prices that moved ``least_change`` percent or more.

    ``up`` compares with the coin's lowest price in the time ``within`` before
    the tick, ``down`` with its highest; a tick can raise both. Ticks at the same
    moment don't count as before. Repeated ticks raise one alert.
    """
    return slot_alerts(place_prices(ticks, within), within, least_change).drop("slot")
