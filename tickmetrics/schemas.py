"""Schemas of the market feed: coin records, envelopes, ticks, metrics and boards.

Every field is nullable: the price API, the pollers and the topic all let
values go missing, and the jobs keep such rows rather than failing on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight coin fields the feed keeps from each API record, in wire order.
COIN_FIELDS = (
    "id",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "last_updated",
)

COIN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("last_updated", T.StringType()),
    ]
)

# One poll as published on the topic: {"timestamp": "...", "data": [coin, ...]}.
ENVELOPE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("data", T.ArrayType(COIN)),
    ]
)

# The flat tick table the ingest stream appends to.
TICK = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("last_updated", T.StringType()),
    ]
)
TICK_COLUMNS = tuple(f.name for f in TICK.fields)

# Topic records as a Kafka source presents them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed API answers, one row per request.
RESPONSE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Per-tick analytics output, as stored in the metrics history table.
METRIC_COLUMNS = (
    "timestamp",
    "id",
    "symbol",
    "price",
    "change_1min",
    "change_5min",
    "sma",
    "ema",
    "volatility",
)

METRICS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("change_1min", T.DoubleType()),
        T.StructField("change_5min", T.DoubleType()),
        T.StructField("sma", T.DoubleType()),
        T.StructField("ema", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
    ]
)

# A gainers or losers board as stored: rank 1..k, never NULL.
BOARD = T.StructType(
    [
        T.StructField("rank", T.IntegerType(), nullable=False),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)
