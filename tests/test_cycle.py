"""The analytics cycle's writes: one as_of, skip when empty, boards replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from test_series import AS_OF, hand_series
from helpers import ListSink
from tickmetrics.operators.cycles import assign_cycles, cycle_metrics, cycle_replay, leaderboard_state_replay
from tickmetrics.operators.lookback import normalize_ticks
from tickmetrics.plans import analytics, replay
from tickmetrics.plans.cycle import CycleSinks, lookback_metrics, run_analytics_cycle, run_cycle_into_tables
from tickmetrics.schemas import METRIC_COLUMNS
from tickmetrics.sources.catalog import CycleTables, append_to_table, replace_table_rows
from tickmetrics.sources.tables import read_ticks


def _sinks():
    history, gainers, losers = ListSink(), ListSink(), ListSink()
    return CycleSinks(history=history, gainers=gainers, losers=losers), history, gainers, losers


def test_cycle_writes_history_and_boards(spark):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")
    sinks, history, gainers, losers = _sinks()
    outcome = run_analytics_cycle(ticks, AS_OF, sinks)
    assert outcome.ran and outcome.n_ticks == 117
    assert len(history.batches) == 1 and len(history.batches[0]) == 117
    assert [r.id for r in sorted(gainers.batches[0], key=lambda r: r.rank)] == ["stale", "gap", "up", "flat_a",
                                                                               "flat_b"]
    assert [r.rank for r in sorted(losers.batches[0], key=lambda r: r.rank)] == [1, 2, 3, 4, 5]


def test_empty_lookback_writes_nothing(spark):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")
    sinks, history, gainers, losers = _sinks()
    outcome = run_analytics_cycle(ticks, "2026-01-01 01:07:00", sinks)
    assert not outcome.ran
    assert history.batches == gainers.batches == losers.batches == []


def test_nothing_rankable_still_replaces_boards(spark):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")
    sinks, history, gainers, losers = _sinks()
    run_analytics_cycle(ticks.where(F.col("id") == "short"), AS_OF, sinks)
    assert len(history.batches[0]) == 10
    assert gainers.batches == [[]] and losers.batches == [[]]


def test_each_replayed_cycle_equals_a_bounded_cycle(spark, sf001):
    ticks = read_ticks(spark, sf001)
    replayed = cycle_replay(cycle_metrics(normalize_ticks(ticks)))
    ends = sorted({r.cycle_end for r in replayed.select("cycle_end").distinct().collect()})
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        text = end.strftime("%Y-%m-%d %H:%M:%S")
        single = lookback_metrics(ticks, text, "7 minutes", end=text).select(*METRIC_COLUMNS)
        one = replayed.where(F.col("cycle_end") == F.lit(text).cast("timestamp_ntz")).select(*METRIC_COLUMNS)
        ok, why = same_rows(one.collect(), single.collect())
        assert ok, (end, why)


def test_cycle_into_catalog_tables(spark, scratch):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")
    spark.sql(f"CREATE TABLE cycle_history (timestamp TIMESTAMP_NTZ, id STRING, symbol STRING, price DOUBLE, "
              f"change_1min DOUBLE, change_5min DOUBLE, sma DOUBLE, ema DOUBLE, volatility DOUBLE) "
              f"USING parquet LOCATION '{scratch}/history'")
    for board in ("cycle_gainers", "cycle_losers"):
        spark.sql(f"CREATE TABLE {board} (rank INT, id STRING, symbol STRING) USING parquet "
                  f"LOCATION '{scratch}/{board}'")
    try:
        sinks = CycleSinks(
            history=lambda df: append_to_table(df, "cycle_history"),
            gainers=lambda df: replace_table_rows(df, "cycle_gainers"),
            losers=lambda df: replace_table_rows(df, "cycle_losers"),
        )
        run_analytics_cycle(ticks, AS_OF, sinks)
        run_analytics_cycle(ticks, AS_OF, sinks)
        assert spark.table("cycle_history").count() == 2 * 117
        assert spark.table("cycle_gainers").count() == 5
        run_analytics_cycle(ticks.where(F.col("id") == "short"), AS_OF, sinks)
        assert spark.table("cycle_gainers").count() == 0 and spark.table("cycle_losers").count() == 0
        assert spark.table("cycle_history").count() == 2 * 117 + 10
        run_analytics_cycle(ticks, "2026-01-01 01:07:00", sinks)
        assert spark.table("cycle_history").count() == 2 * 117 + 10
        fields = {f.name: f.dataType.simpleString() for f in spark.table("cycle_gainers").schema.fields}
        assert fields == {"rank": "int", "id": "string", "symbol": "string"}
    finally:
        for t in ("cycle_history", "cycle_gainers", "cycle_losers"):
            spark.sql(f"DROP TABLE IF EXISTS {t}")


@pytest.fixture()
def cycle_tables(spark, scratch):
    names = ("t_history", "t_gainers", "t_losers")
    yield CycleTables(spark, *names, location=scratch)
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _stored(spark):
    history = spark.table("t_history").groupBy("cycle").count().collect()
    boards = [[r.id for r in spark.table(t).orderBy("rank").collect()] for t in ("t_gainers", "t_losers")]
    return {r["cycle"]: r["count"] for r in history}, *boards


def test_a_repeated_cycle_adds_nothing(spark, cycle_tables):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")
    outcome = run_cycle_into_tables(ticks, AS_OF, cycle_tables)
    once = _stored(spark)
    assert outcome.ran and once[0] == {AS_OF: 117}
    assert once[1] == ["stale", "gap", "up", "flat_a", "flat_b"] and len(once[2]) == 5
    run_cycle_into_tables(ticks, AS_OF, cycle_tables)
    assert _stored(spark) == once
    run_cycle_into_tables(ticks.where("id = 'short'"), "2026-01-01 00:07:01", cycle_tables)
    assert _stored(spark) == ({AS_OF: 117, "2026-01-01 00:07:01": 10}, [], [])
    assert not run_cycle_into_tables(ticks, "2026-01-01 01:07:00", cycle_tables).ran
    assert [f.simpleString() for f in spark.table("t_gainers").schema] == ["rank:int", "id:string", "symbol:string"]


def test_an_interrupted_commit_is_completed_by_the_next_cycle(spark, cycle_tables, monkeypatch):
    ticks = spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")

    def fail(*_):
        raise OSError("made up for the test: the job dies between two tables")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr("tickmetrics.sources.catalog.replace_table_rows", fail)
        run_cycle_into_tables(ticks, AS_OF, cycle_tables)
    assert _stored(spark)[0] == {AS_OF: 117} and _stored(spark)[1] == []
    assert not run_cycle_into_tables(ticks, "2026-01-01 01:07:00", cycle_tables).ran
    assert _stored(spark)[0] == {AS_OF: 117} and _stored(spark)[1] == ["stale", "gap", "up", "flat_a", "flat_b"]


def test_the_named_cycle_fills_all_three_tables(spark, sf001):
    for _ in range(2):
        rows = analytics.analytics_cycle(spark, sf001)
    cycle = F.col("cycle") == analytics.DEFAULT_AS_OF
    ok, why = same_rows(spark.table("metrics_history").where(cycle).drop("cycle").collect(), rows.collect())
    assert ok and rows.count() > 0, why
    for table, board in (("gainers", analytics.top_gainers), ("losers", analytics.top_losers)):
        assert sorted(spark.table(table).collect()) == sorted(board(spark, sf001).collect())


def test_a_replay_window_equals_the_same_cycles_of_the_full_replay(spark, sf001):
    start, end = "2026-03-02 02:00:00", "2026-03-02 03:00:00"
    for job in (replay.cycle_replay, replay.cycle_snapshots, replay.cycle_leaderboards, replay.cycle_counts):
        full = job(spark, sf001).where(
            (F.col("cycle_end") > F.lit(start).cast("timestamp_ntz"))
            & (F.col("cycle_end") <= F.lit(end).cast("timestamp_ntz")))
        part = job(spark, sf001, start=start, end=end)
        ok, why = same_rows(part.collect(), full.collect())
        assert ok, (job.__name__, why)
        assert part.count() > 0


def test_cycle_input_is_fixed_when_the_frame_is_built(spark, sf001, scratch):
    table = f"{scratch}/ticks.parquet"
    read_ticks(spark, sf001).write.parquet(table)
    metrics = lookback_metrics(spark.read.parquet(table), "2026-03-02 00:50:00")
    before = metrics.count()
    late = read_ticks(spark, sf001).where(F.col("timestamp") >= "2026-03-02 01:00:00").limit(50)
    late.write.mode("append").parquet(table)
    assert metrics.count() == before
    assert lookback_metrics(spark.read.parquet(table), "2026-03-02 00:50:00").count() > before


def test_history_latest_keeps_one_row_per_tick(spark, sf001):
    ticks = normalize_ticks(read_ticks(spark, sf001)).where(F.col("timestamp").isNotNull())
    latest = replay.cycle_history_latest(spark, sf001)
    assert latest.count() == ticks.count()
    ok, why = same_rows(latest.select("timestamp", "id", "symbol", "price").collect(), ticks.collect())
    assert ok, why


def test_ticks_between_two_short_lookbacks_belong_to_no_cycle(spark):
    """With 3 minutes every 6, a tick appears only in cycles that contain it."""
    typed = spark.sql("select timestamp_ntz'2026-03-02 00:00:00' + make_interval(0,0,0,0,0,m) timestamp, m from range(12) t(m)")
    tagged = assign_cycles(typed, "3 minutes", "6 minutes").selectExpr("m", "minute(cycle_end) as e").collect()
    assert sorted((r.m, r.e) for r in tagged) == [(m, 3 if m < 6 else 9) for m in (0, 1, 2, 6, 7, 8)]


def test_stored_boards_carry_over_and_empty(spark):
    """Cycle 2 saw no tick, so boards stay; cycle 3 had nothing to rank, so they empty; ties go by id."""
    rows = [(6, "b", "B", 1.0), (6, "a", "A", 1.0), (6, None, "N", float("nan")), (18, "a", "A", None), (24, "c", "C", 2.0)]
    latest = spark.createDataFrame(rows, "m int, id string, symbol string, change_5min double").selectExpr(
        "timestamp_ntz'2026-03-02 00:00:00' + make_interval(0,0,0,0,0,m) cycle_end", "id", "symbol", "change_5min")
    state = leaderboard_state_replay(latest).selectExpr("minute(cycle_end) m", "board", "rank", "id").collect()
    first = {("gainers", 1, None), ("gainers", 2, "a"), ("gainers", 3, "b"), ("losers", 1, "a"), ("losers", 2, "b"), ("losers", 3, None)}
    want = {(m, *r) for m in (6, 12) for r in first} | {(24, "gainers", 1, "c"), (24, "losers", 1, "c")}
    assert {tuple(r) for r in state} == want and len(state) == len(want)
