"""Named analytics jobs over a folder of feed tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the cycle
settings (``as_of``, lookback, board size) are keyword arguments with the
feed's defaults. The SQL constants beside the jobs state the same results in
DuckDB's dialect over views named ``ticks``, ``messages`` and ``responses``;
the test suite checks each job against its SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.timeparse import parse_poll_time
from tickmetrics.operators import lookback as lb
from tickmetrics.operators import market, quality, ranking
from tickmetrics.operators.series import last_row_metrics, with_series_metrics
from tickmetrics.plans.cycle import lookback_metrics, run_cycle_into_tables
from tickmetrics.schemas import METRIC_COLUMNS, METRICS
from tickmetrics.session import run_dir
from tickmetrics.sources.catalog import CycleTables
from tickmetrics.sources.tables import read_ticks

# The replay point the named jobs use when no as_of is given.
DEFAULT_AS_OF = "2026-03-02 00:50:00"
LOOKBACK = lb.DEFAULT_LOOKBACK


def _metrics(spark: SparkSession, tables_dir: str, as_of, lookback: str) -> DataFrame:
    return lookback_metrics(read_ticks(spark, tables_dir), as_of, lookback)


def _latest(spark: SparkSession, tables_dir: str, as_of, lookback: str) -> DataFrame:
    return last_row_metrics(lb.lookback_ticks(read_ticks(spark, tables_dir), as_of, lookback))


def normalize_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks: ``timestamp`` (TIMESTAMP_NTZ or NULL), ``id``, ``symbol``, ``price``."""
    return lb.normalize_ticks(read_ticks(spark, tables_dir))


def lookback_filter(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Typed ticks with ``time >= as_of - lookback`` (no upper bound)."""
    return lb.lookback_ticks(read_ticks(spark, tables_dir), as_of, lookback)


def lookback_count(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """``n_ticks`` in the lookback; zero means the cycle would be skipped."""
    return lb.lookback_count(lookback_filter(spark, tables_dir, as_of, lookback))


def lagged_prices(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Each lookback tick with the price 2 and 10 rows earlier in its series."""
    m = _metrics(spark, tables_dir, as_of, lookback)
    return m.select("timestamp", "id", "symbol", "price", "price_lag2", "price_lag10")


def price_changes(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Percent change against 2 and 10 rows earlier (``change_1min``, ``change_5min``)."""
    m = _metrics(spark, tables_dir, as_of, lookback)
    return m.select("timestamp", "id", "symbol", "price", "change_1min", "change_5min")


def moving_average(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """5-row simple moving average of price (``sma``)."""
    return _metrics(spark, tables_dir, as_of, lookback).select("timestamp", "id", "symbol", "price", "sma")


def short_average(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """3-row plain mean of price, stored under the feed's name ``ema``."""
    return _metrics(spark, tables_dir, as_of, lookback).select("timestamp", "id", "symbol", "price", "ema")


def volatility(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """5-row sample standard deviation of price."""
    return _metrics(spark, tables_dir, as_of, lookback).select("timestamp", "id", "symbol", "price", "volatility")


def analytics_cycle(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Run one cycle into the tables ``metrics_history``, ``gainers`` and ``losers``; return the rows it appended.

    The tables are created under the shared folder if the catalog lacks them.
    """
    tables = CycleTables(spark, location=run_dir(spark, "cycle-tables"))
    outcome = run_cycle_into_tables(read_ticks(spark, tables_dir), as_of, tables, lookback)
    if not outcome.ran:
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(f"{outcome.folder}/history")


def latest_per_key(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Each series' final lookback row with its metrics."""
    return _latest(spark, tables_dir, as_of, lookback).select(*METRIC_COLUMNS)


def rankable_latest(
    spark: SparkSession, tables_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF, lookback: str = LOOKBACK
) -> DataFrame:
    """Latest rows whose own ``change_5min`` exists."""
    return ranking.rankable(_latest(spark, tables_dir, as_of, lookback)).select(*METRIC_COLUMNS)


def top_gainers(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    lookback: str = LOOKBACK,
    k: int = ranking.TOP_K,
) -> DataFrame:
    """``rank, id, symbol`` of the ``k`` highest latest ``change_5min``."""
    return ranking.top_board(ranking.rankable(_latest(spark, tables_dir, as_of, lookback)), "gainers", k)


def top_losers(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    lookback: str = LOOKBACK,
    k: int = ranking.TOP_K,
) -> DataFrame:
    """``rank, id, symbol`` of the ``k`` lowest latest ``change_5min``."""
    return ranking.top_board(ranking.rankable(_latest(spark, tables_dir, as_of, lookback)), "losers", k)


def metrics_preview(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    lookback: str = LOOKBACK,
    n: int = ranking.PREVIEW_ROWS,
) -> DataFrame:
    """The ``n`` oldest metric rows of the cycle, as the job prints them."""
    return ranking.preview(_metrics(spark, tables_dir, as_of, lookback), n)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.normalize_ticks(read_ticks(spark, tables_dir)).where(F.col("timestamp").isNotNull())


def full_history_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tick metrics over the entire history, with no lookback cut."""
    return with_series_metrics(_history(spark, tables_dir)).select(*METRIC_COLUMNS)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' newest tick over the whole history, with those metrics.

    Only the last rows of each series are shuffled, not the history.
    """
    return last_row_metrics(_history(spark, tables_dir)).select(*METRIC_COLUMNS)


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows stored more than once, with how many copies."""
    return quality.duplicate_ticks(read_ticks(spark, tables_dir))


def poll_gaps(spark: SparkSession, tables_dir: str, min_gap: str = "60 seconds") -> DataFrame:
    """Stretches of at least ``min_gap`` with no tick of a coin."""
    return quality.poll_gaps(_history(spark, tables_dir), min_gap)


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close per coin and minute, five minutes, hour and day."""
    return market.price_candles(_history(spark, tables_dir))


def market_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly market capitalisation of all coins, and each coin's share of it."""
    ticks = read_ticks(spark, tables_dir)
    time = parse_poll_time("timestamp", ticks.schema["timestamp"].dataType).cast("timestamp_ntz")
    return market.market_dominance(ticks.select(time.alias("timestamp"), "id", "market_cap"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

# Typed ticks: poll text trimmed and parsed only when it looks like a date-time.
TYPED_TICKS_SQL = r"""
SELECT CASE WHEN regexp_full_match(trim(CAST("timestamp" AS VARCHAR)),
                                   '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
            THEN TRY_CAST(trim(CAST("timestamp" AS VARCHAR)) AS TIMESTAMP) END AS "timestamp",
       id, symbol, CAST(price AS DOUBLE) AS price
FROM ticks
"""


def percent_change_sql(price: str, earlier: str) -> str:
    """Percent change rounded half up from the double's shortest decimal text."""
    raw = f"((({price}) - ({earlier})) / ({earlier})) * 100"
    return (
        f"CASE WHEN {price} IS NULL OR {earlier} IS NULL OR {earlier} = 0 THEN NULL "
        f"WHEN isnan({price}) OR isnan({earlier}) THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(round(CAST(CAST({raw} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END"
    )


def series_metrics_sql(source: str, keys: str = "id") -> str:
    """Lags, changes, means, volatility and the last-row flag over ``source``."""
    return f"""
SELECT *, {percent_change_sql("price", "price_lag2")} AS change_1min,
          {percent_change_sql("price", "price_lag10")} AS change_5min
FROM (
  SELECT s.*,
         lag(price, 2) OVER w AS price_lag2,
         lag(price, 10) OVER w AS price_lag10,
         avg(price) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma,
         avg(price) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ema,
         stddev_samp(price) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility,
         (lead(1) OVER w) IS NULL AS is_last
  FROM ({source}) s
  WINDOW w AS (PARTITION BY {keys}
               ORDER BY "timestamp" ASC NULLS FIRST, price ASC NULLS FIRST, symbol ASC NULLS FIRST)
) m
"""


LOOKBACK_TICKS_SQL = f"""
SELECT * FROM ({TYPED_TICKS_SQL}) t
WHERE "timestamp" >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 7 MINUTE
"""

LOOKBACK_METRICS_SQL = series_metrics_sql(LOOKBACK_TICKS_SQL)

_METRIC_LIST = ", ".join(f'"{c}"' if c == "timestamp" else c for c in METRIC_COLUMNS)

NORMALIZE_TICKS_SQL = TYPED_TICKS_SQL
LOOKBACK_FILTER_SQL = LOOKBACK_TICKS_SQL
LOOKBACK_COUNT_SQL = f"SELECT count(*) AS n_ticks FROM ({LOOKBACK_TICKS_SQL}) k"
LAGGED_PRICES_SQL = f'SELECT "timestamp", id, symbol, price, price_lag2, price_lag10 FROM ({LOOKBACK_METRICS_SQL}) x'
PRICE_CHANGES_SQL = f'SELECT "timestamp", id, symbol, price, change_1min, change_5min FROM ({LOOKBACK_METRICS_SQL}) x'
MOVING_AVERAGE_SQL = f'SELECT "timestamp", id, symbol, price, sma FROM ({LOOKBACK_METRICS_SQL}) x'
SHORT_AVERAGE_SQL = f'SELECT "timestamp", id, symbol, price, ema FROM ({LOOKBACK_METRICS_SQL}) x'
VOLATILITY_SQL = f'SELECT "timestamp", id, symbol, price, volatility FROM ({LOOKBACK_METRICS_SQL}) x'
ANALYTICS_CYCLE_SQL = f"SELECT {_METRIC_LIST} FROM ({LOOKBACK_METRICS_SQL}) x"
LATEST_PER_KEY_SQL = f"SELECT {_METRIC_LIST} FROM ({LOOKBACK_METRICS_SQL}) x WHERE is_last"
RANKABLE_LATEST_SQL = f"SELECT {_METRIC_LIST} FROM ({LOOKBACK_METRICS_SQL}) x WHERE is_last AND change_5min IS NOT NULL"


def board_sql(rankable_sql: str, board: str, k: int = ranking.TOP_K) -> str:
    """Top ``k`` of a board over rankable rows (NaN is above every number)."""
    direction = "DESC" if board == "gainers" else "ASC"
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, id, symbol FROM (
  SELECT row_number() OVER (ORDER BY change_5min {direction}, id ASC NULLS FIRST) AS rank, id, symbol
  FROM ({rankable_sql}) r
) b WHERE rank <= {k}
"""


TOP_GAINERS_SQL = board_sql(RANKABLE_LATEST_SQL, "gainers")
TOP_LOSERS_SQL = board_sql(RANKABLE_LATEST_SQL, "losers")
METRICS_PREVIEW_SQL = f"""
SELECT {_METRIC_LIST} FROM ({LOOKBACK_METRICS_SQL}) x
ORDER BY "timestamp" ASC NULLS FIRST, id ASC NULLS FIRST, price ASC NULLS FIRST, symbol ASC NULLS FIRST
LIMIT {ranking.PREVIEW_ROWS}
"""

FULL_HISTORY_METRICS_SQL_BASE = series_metrics_sql(f'SELECT * FROM ({TYPED_TICKS_SQL}) t WHERE "timestamp" IS NOT NULL')
FULL_HISTORY_METRICS_SQL = f"SELECT {_METRIC_LIST} FROM ({FULL_HISTORY_METRICS_SQL_BASE}) x"
LATEST_SNAPSHOT_SQL = f"SELECT {_METRIC_LIST} FROM ({FULL_HISTORY_METRICS_SQL_BASE}) x WHERE is_last"

DUPLICATE_TICKS_SQL = """
SELECT "timestamp", id, symbol, price, market_cap, total_volume, high_24h, low_24h, last_updated,
       count(*) AS n_copies
FROM ticks
GROUP BY "timestamp", id, symbol, price, market_cap, total_volume, high_24h, low_24h, last_updated
HAVING count(*) > 1
"""

POLL_GAPS_SQL = f"""
SELECT id, "timestamp" AS gap_start, next_time AS gap_end,
       (epoch_us(next_time) - epoch_us("timestamp")) / 1000000.0 AS gap_seconds
FROM (
  SELECT id, "timestamp", lead("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS next_time
  FROM ({TYPED_TICKS_SQL}) t WHERE "timestamp" IS NOT NULL
) g
WHERE epoch_us(next_time) - epoch_us("timestamp") >= 60000000
"""

PRICE_CANDLES_SQL = f"""
SELECT minutes, time_bucket(to_minutes(minutes), "timestamp", TIMESTAMP '1970-01-01') AS start, id,
       arg_min(price, ("timestamp", price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", price)) AS close, count(*) AS n_ticks
FROM ({TYPED_TICKS_SQL}) t, (VALUES (1), (5), (60), (1440)) w(minutes)
WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
"""

MARKET_DOMINANCE_SQL = f"""
SELECT *, CASE WHEN total_cap <> 0 THEN CAST(market_cap AS DOUBLE) / CAST(total_cap AS DOUBLE) * 100 END AS share
FROM (
  SELECT hour, id, market_cap, CAST(sum(market_cap) OVER (PARTITION BY hour) AS DECIMAL(38, 0)) AS total_cap
  FROM (
    SELECT date_trunc('hour', "timestamp") AS hour, id, arg_max(market_cap, ("timestamp", market_cap)) AS market_cap
    FROM ({TYPED_TICKS_SQL.replace("id, symbol,", "id, market_cap,")}) t
    WHERE "timestamp" IS NOT NULL AND market_cap IS NOT NULL GROUP BY ALL
  ) c
) s
"""
