"""Named replay jobs: what the repeating analytics cycle would have produced
over the whole tick history, computed in one pass (see ``operators.cycles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.operators import cycles
from tickmetrics.operators.lookback import normalize_ticks, raw_lookback_prefilter
from tickmetrics.plans.analytics import TYPED_TICKS_SQL, percent_change_sql, series_metrics_sql
from tickmetrics.schemas import METRIC_COLUMNS
from tickmetrics.sources.tables import read_ticks

LOOKBACK = "7 minutes"
INTERVAL = cycles.DEFAULT_INTERVAL


def _typed(spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, start=None, end=None) -> DataFrame:
    raw = read_ticks(spark, tables_dir)
    if start is not None:
        raw = raw_lookback_prefilter(raw, start, lookback)
    return cycles.ticks_for_cycles(normalize_ticks(raw), lookback, start, end)


def cycle_replay(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL, start=None, end=None
) -> DataFrame:
    """The metrics history of every scheduled cycle, tagged with ``cycle_end``.

    ``start`` and ``end`` limit the replay to cycles ending in ``(start, end]``
    and read only the ticks those cycles see, so history can be replayed a
    day at a time.
    """
    typed = _typed(spark, tables_dir, lookback, start, end)
    rows = cycles.cycle_replay(cycles.cycle_metrics(typed, lookback, interval))
    return cycles.cycles_between(rows, start, end)


def cycle_history_latest(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL, start=None, end=None
) -> DataFrame:
    """The replayed history with one row per tick: the last cycle that saw it."""
    return cycles.last_cycle_rows(cycle_replay(spark, tables_dir, lookback, interval, start, end), lookback, interval)


def cycle_snapshots(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL, start=None, end=None
) -> DataFrame:
    """Each series' last row in every cycle (optionally cycles ending in ``(start, end]``)."""
    typed = _typed(spark, tables_dir, lookback, start, end)
    rows = cycles.cycle_snapshots(cycles.cycle_latest(typed, lookback, interval))
    return cycles.cycles_between(rows, start, end)


def board_follow_up(spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL) -> DataFrame:
    """Did board coins keep moving? Their price in the next cycle and an hour later."""
    return cycles.board_follow_up(cycles.cycle_latest(_typed(spark, tables_dir), lookback, interval), interval)


def cycle_leaderboards(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL, start=None, end=None
) -> DataFrame:
    """``cycle_end, board, rank, id, symbol`` for every cycle's two boards."""
    typed = _typed(spark, tables_dir, lookback, start, end)
    rows = cycles.cycle_leaderboards(cycles.cycle_latest(typed, lookback, interval))
    return cycles.cycles_between(rows, start, end)


def cycle_counts(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL, start=None, end=None
) -> DataFrame:
    """``cycle_end, n_ticks, n_keys`` for every cycle holding a tick."""
    typed = _typed(spark, tables_dir, lookback, start, end)
    return cycles.cycles_between(cycles.cycle_counts(typed, lookback, interval), start, end)


def leaderboard_state_replay(
    spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK, interval: str = INTERVAL
) -> DataFrame:
    """The stored boards after each scheduled cycle, carried over empty ones."""
    latest = cycles.cycle_latest(_typed(spark, tables_dir), lookback, interval)
    return cycles.leaderboard_state_replay(latest, interval)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL (7-minute cycles every 6 minutes).

_LOOK_US = 7 * 60 * 1_000_000
_STEP_US = 6 * 60 * 1_000_000

CYCLE_TICKS_SQL = f"""
SELECT t.*, make_timestamp(k * {_STEP_US} + {_LOOK_US}) AS cycle_end FROM (
  SELECT *, epoch_us("timestamp") // {_STEP_US} AS k FROM ({TYPED_TICKS_SQL}) a WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT *, epoch_us("timestamp") // {_STEP_US} - 1 AS k FROM ({TYPED_TICKS_SQL}) b WHERE "timestamp" IS NOT NULL
) t
WHERE k * {_STEP_US} <= epoch_us("timestamp") AND epoch_us("timestamp") < k * {_STEP_US} + {_LOOK_US}
"""

CYCLE_METRICS_SQL = series_metrics_sql(CYCLE_TICKS_SQL, keys="cycle_end, id")
_METRIC_LIST = ", ".join(f'"{c}"' if c == "timestamp" else c for c in METRIC_COLUMNS)

CYCLE_REPLAY_SQL = f"SELECT cycle_end, {_METRIC_LIST} FROM ({CYCLE_METRICS_SQL}) x"
CYCLE_HISTORY_LATEST_SQL = f"""
SELECT cycle_end, {_METRIC_LIST} FROM ({CYCLE_METRICS_SQL}) x
WHERE cycle_end = make_timestamp((epoch_us("timestamp") // {_STEP_US}) * {_STEP_US} + {_LOOK_US})
"""
CYCLE_SNAPSHOTS_SQL = f"SELECT cycle_end, {_METRIC_LIST} FROM ({CYCLE_METRICS_SQL}) x WHERE is_last"
CYCLE_COUNTS_SQL = f"""
SELECT cycle_end, count(*) AS n_ticks, count(DISTINCT id) AS n_keys FROM ({CYCLE_TICKS_SQL}) c GROUP BY cycle_end
"""


def _cycle_board_sql(board: str) -> str:
    direction = "DESC" if board == "gainers" else "ASC"
    return f"""
SELECT cycle_end, '{board}' AS board, CAST(rank AS INTEGER) AS rank, id, symbol FROM (
  SELECT cycle_end, id, symbol,
         row_number() OVER (PARTITION BY cycle_end ORDER BY change_5min {direction}, id ASC NULLS FIRST) AS rank
  FROM ({CYCLE_METRICS_SQL}) x WHERE is_last AND change_5min IS NOT NULL
) b WHERE rank <= 5
"""


CYCLE_LEADERBOARDS_SQL = f"{_cycle_board_sql('gainers')} UNION ALL {_cycle_board_sql('losers')}"

LEADERBOARD_STATE_REPLAY_SQL = f"""
WITH ran AS (SELECT DISTINCT cycle_end FROM ({CYCLE_TICKS_SQL}) c),
cal AS (
  SELECT unnest(generate_series((SELECT min(cycle_end) FROM ran), (SELECT max(cycle_end) FROM ran),
                                INTERVAL 6 MINUTE)) AS cycle_end
),
src AS (SELECT cal.cycle_end, ran.cycle_end AS source FROM cal ASOF JOIN ran ON cal.cycle_end >= ran.cycle_end),
boards AS ({CYCLE_LEADERBOARDS_SQL})
SELECT src.cycle_end, boards.board, boards.rank, boards.id, boards.symbol
FROM src JOIN boards ON boards.cycle_end = src.source
"""

BOARD_FOLLOW_UP_SQL = f"""
WITH seen AS ({CYCLE_SNAPSHOTS_SQL}), boards AS ({CYCLE_LEADERBOARDS_SQL})
SELECT *, {percent_change_sql("price_next", "price")} AS change_next,
          {percent_change_sql("price_hour", "price")} AS change_hour
FROM (
  SELECT b.cycle_end, b.board, b.rank, b.id, s.price, n.price AS price_next, h.price AS price_hour
  FROM boards b
  LEFT JOIN seen s ON s.cycle_end = b.cycle_end AND s.id IS NOT DISTINCT FROM b.id
  LEFT JOIN seen n ON n.cycle_end = b.cycle_end + INTERVAL 6 MINUTE AND n.id IS NOT DISTINCT FROM b.id
  LEFT JOIN seen h ON h.cycle_end = b.cycle_end + INTERVAL 60 MINUTE AND h.id IS NOT DISTINCT FROM b.id
) p
"""
