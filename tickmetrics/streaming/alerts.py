"""Watching the topic for prices that move fast, late ticks included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmetrics.operators.alerts import DEFAULT_LEAST_CHANGE, DEFAULT_WITHIN, place_prices, slot_alerts
from tickmetrics.operators.messages import parse_flatten
from tickmetrics.plans.analytics import TYPED_TICKS_SQL, percent_change_sql
from tickmetrics.plans.wire import PARSE_FLATTEN_SQL
from tickmetrics.session import run_dir
from tickmetrics.sources.tables import table_path
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.slots import DEFAULT_TRIGGER, MOST_PIECES, SlotRefresher, start_refresh

ALERT = (
    "timestamp timestamp_ntz, id string, price double, direction string, base_price double, change double"
)


def alert_refresher(store: str, output: str, within: str = DEFAULT_WITHIN, least_change: float = DEFAULT_LEAST_CHANGE,
                    most_pieces: int = MOST_PIECES) -> SlotRefresher:
    """Per-batch work that keeps ``output`` equal to the alerts of all records so far."""
    return SlotRefresher(
        store, output, lambda records: place_prices(parse_flatten(records), within),
        lambda stored: slot_alerts(stored, within, least_change), most_pieces,
    )


def start_price_alerts(
    records: DataFrame,
    store: str,
    output: str,
    checkpoint: str,
    *,
    within: str = DEFAULT_WITHIN,
    least_change: float = DEFAULT_LEAST_CHANGE,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start raising alerts from a stream of topic records.

    A late tick also revises the alerts of the ticks after it: each slot's
    alerts are replaced as a whole.
    """
    refresher = alert_refresher(store, output, within, least_change)
    return start_refresh(records, refresher, checkpoint, processing_time=processing_time, available_now=available_now)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that the stream keeps, none before its first tick."""
    return spark.read.schema(ALERT + ", slot long").parquet(output).drop("slot")


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for prices that moved 5 percent within 5 minutes, from the landed topic read as a stream."""
    base = run_dir(spark, "alerts")
    records = read_topic_stream(spark, folder=table_path(tables_dir, "messages"))
    start_price_alerts(records, f"{base}/store", f"{base}/alerts", f"{base}/checkpoint", available_now=True).awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


# The same result in DuckDB SQL.
STREAM_PRICE_ALERTS_SQL = f"""
WITH ticks AS ({PARSE_FLATTEN_SQL}), typed AS ({TYPED_TICKS_SQL}), compared AS (
  SELECT "timestamp", id, price, min(price) OVER before AS low, max(price) OVER before AS high
  FROM typed WHERE "timestamp" IS NOT NULL AND price > 0 AND NOT isnan(price)
  WINDOW before AS (PARTITION BY id ORDER BY "timestamp"
                    RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), changes AS (
  SELECT DISTINCT "timestamp", id, price, 'up' AS direction, low AS base_price, {percent_change_sql("price", "low")} AS change
  FROM compared
  UNION ALL
  SELECT DISTINCT "timestamp", id, price, 'down', high, {percent_change_sql("price", "high")} FROM compared
)
SELECT * FROM changes WHERE CASE direction WHEN 'up' THEN change >= 5 ELSE change <= -5 END
"""
