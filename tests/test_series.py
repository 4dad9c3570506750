"""Series metrics: hand-built series, a plain-Python check and the skew split."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from helpers import series_metrics
from tickmetrics.operators import ranking
from tickmetrics.operators.lookback import normalize_ticks
from tickmetrics.operators.series import SeriesSpec, last_row_metrics, with_series_metrics
from tickmetrics.plans.cycle import lookback_metrics
from tickmetrics.sources.tables import read_ticks

START = dt.datetime(2026, 1, 1)
AS_OF = "2026-01-01 00:07:00"
# Wide enough to hold every series whole, like a single window.
ONE_BUCKET = "1000000 hours"


def _stamp(i: int) -> str:
    return (START + dt.timedelta(seconds=30 * i)).strftime("%Y-%m-%d %H:%M:%S")


def hand_series():
    """Nine short series whose metrics were worked out by hand."""
    rows = []

    def add(key, indexes, price):
        for i in indexes:
            rows.append((_stamp(i), key, key, price(i)))

    add("up", range(14), lambda i: 100.0 + i)
    rows.append(("2025-12-31 23:59:59", "up", "up", 999.0))
    add("down", range(14), lambda i: 200.0 - 2 * i)
    add("flat_a", range(14), lambda i: 50.0)
    add("flat_b", range(14), lambda i: 7.0)
    add("gap", [i for i in range(14) if i not in (5, 6)], lambda i: 100.0 + i)
    add("hole", range(14), lambda i: None if i == 13 else 30.0 + i)
    add("short", range(4, 14), lambda i: 10.0 + i)
    add("stale", range(11), lambda i: 100.0 + 5 * i)
    add("zero", range(14), lambda i: 0.0 if i == 3 else 20.0)
    return rows


@pytest.fixture(scope="module")
def hand_ticks(spark):
    return spark.createDataFrame(hand_series(), "timestamp string, id string, symbol string, price double")


@pytest.mark.parametrize("bucket", [ONE_BUCKET, "1 minute"])
def test_hand_series_counts_and_latest(hand_ticks, bucket):
    m = lookback_metrics(hand_ticks, AS_OF, bucket=bucket)
    rows = m.collect()
    assert len(rows) == 117
    assert sum(r.change_1min is not None for r in rows) == 97
    assert sum(r.change_5min is not None for r in rows) == 25

    up = {r.timestamp: r for r in rows if r.id == "up"}

    def t(i):
        return START + dt.timedelta(seconds=30 * i)

    warm = {
        0: (None, None, 100, 100, None),
        1: (None, None, 100.5, 100.5, 0.707107),
        2: (2.0, None, 101, 101, 1.0),
        3: (1.98, None, 101.5, 102, 1.290994),
        9: (1.87, None, 107, 108, 1.581139),
        10: (1.85, 10.0, 108, 109, 1.581139),
    }
    for i, (c1, c5, sma, ema, vol) in warm.items():
        r = up[t(i)]
        assert (r.change_1min, r.change_5min) == (c1, c5)
        assert round(r.sma, 6) == sma and round(r.ema, 6) == ema
        assert (r.volatility is None) if vol is None else round(r.volatility, 6) == vol

    latest = {r.id: r for r in rows if r.is_last}
    expected = {
        "down": (174, -2.25, -10.31, 178, 176, 3.162278),
        "flat_a": (50, 0.0, 0.0, 50, 50, 0.0),
        "flat_b": (7, 0.0, 0.0, 7, 7, 0.0),
        "gap": (113, 1.8, 11.88, 111, 112, 1.581139),
        "hole": (None, None, None, 40.5, 41.5, 1.290994),
        "short": (23, 9.52, None, 21, 22, 1.581139),
        "stale": (150, 7.14, 50.0, 140, 145, 7.905694),
        "up": (113, 1.8, 9.71, 111, 112, 1.581139),
        "zero": (20, 0.0, None, 20, 20, 0.0),
    }
    assert set(latest) == set(expected)
    for key, (price, c1, c5, sma, ema, vol) in expected.items():
        r = latest[key]
        assert (r.price, r.change_1min, r.change_5min) == (price, c1, c5), key
        assert (round(r.sma, 6), round(r.ema, 6), round(r.volatility, 6)) == (sma, ema, vol), key


def test_hand_series_boards(hand_ticks):
    ranked = ranking.rankable(ranking.latest_per_key(lookback_metrics(hand_ticks, AS_OF)))
    gainers = [r.id for r in ranking.top_board(ranked, "gainers").orderBy("rank").collect()]
    losers = [r.id for r in ranking.top_board(ranked, "losers").orderBy("rank").collect()]
    assert gainers == ["stale", "gap", "up", "flat_a", "flat_b"]
    assert losers == ["down", "flat_a", "flat_b", "up", "gap"]


def test_short_alone_ranks_nothing_and_late_as_of_is_empty(hand_ticks):
    short = hand_ticks.where(F.col("id") == "short")
    ranked = ranking.rankable(ranking.latest_per_key(lookback_metrics(short, AS_OF)))
    assert ranking.top_board(ranked, "gainers").count() == 0
    assert lookback_metrics(hand_ticks, "2026-01-01 01:07:00").count() == 0


def _odd_rows(n_keys=6, n_rows=900, seed=7):
    """Random ticks with ties, repeats, NULL ids, NULL and NaN prices and NULL symbols."""
    rng = random.Random(seed)
    keys = [f"k{i}" for i in range(n_keys)] + [None]
    weights = [40] + [5] * (n_keys - 1) + [2]
    rows = []
    for _ in range(n_rows):
        t = START + dt.timedelta(seconds=rng.randrange(0, 3600, 15))
        price = rng.choice([None, math.nan, 0.0] + [round(rng.uniform(1, 3), 3)] * 20)
        symbol = rng.choice([None, "a", "b"])
        row = {"timestamp": t, "id": rng.choices(keys, weights)[0], "symbol": symbol, "price": price}
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(dict(row))
    return rows


@pytest.mark.parametrize("bucket", [ONE_BUCKET, "1 hour", "7 minutes", "15 seconds"])
def test_metrics_match_plain_python(spark, bucket):
    rows = _odd_rows()
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, id string, symbol string, price double")
    got = with_series_metrics(df, bucket=bucket)
    cols = ["timestamp", "id", "symbol", "price", "price_lag2", "price_lag10", "change_1min", "change_5min",
            "sma", "ema", "volatility", "is_last"]
    expected = [tuple(r[c] for c in cols) for r in series_metrics(rows)]
    # Rows tied on every order column are interchangeable, except that only
    # one of them is the last; compare the last-row flag per series separately.
    ok, why = same_rows([tuple(r[c] for c in cols[:-1]) for r in got.collect()], [e[:-1] for e in expected])
    assert ok, why
    last_got = sorted(((r.id or "~"), str(r.timestamp), str(r.price), str(r.symbol)) for r in got.where("is_last").collect())
    last_exp = sorted(((e[1] or "~"), str(e[0]), str(e[3]), str(e[2])) for e in expected if e[-1])
    assert last_got == last_exp


@pytest.mark.parametrize("keys", [("id",), ("cycle_end", "id")])
def test_split_equals_single_window_on_ticks(spark, sf001, keys):
    typed = normalize_ticks(read_ticks(spark, sf001)).where(F.col("timestamp").isNotNull())
    typed = typed.withColumn("cycle_end", F.date_trunc("hour", "timestamp").cast("timestamp_ntz"))
    spec = SeriesSpec(keys=keys)
    plain = with_series_metrics(typed, spec, bucket=ONE_BUCKET)
    split = with_series_metrics(typed, spec, bucket="3 minutes")
    ok, why = same_rows(split.collect(), plain.collect())
    assert ok, why


def test_building_the_metrics_runs_no_job(spark, sf001):
    typed = normalize_ticks(read_ticks(spark, sf001))
    spark.sparkContext.setJobGroup("building", "metrics are only planned")
    try:
        with_series_metrics(typed)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_results_ignore_input_order_and_partitioning(spark, sf001):
    typed = normalize_ticks(read_ticks(spark, sf001)).where(F.col("timestamp").isNotNull())
    base = with_series_metrics(typed, bucket=ONE_BUCKET).collect()
    shuffled = typed.repartition(13).orderBy(F.rand(3))
    ok, why = same_rows(with_series_metrics(shuffled, bucket=ONE_BUCKET).collect(), base)
    assert ok, why


@pytest.mark.parametrize("keys", [("id",), ("cycle_end", "id")])
def test_last_row_metrics_equal_full_metrics(spark, keys):
    rows = _odd_rows(seed=11)
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, id string, symbol string, price double")
    df = df.withColumn("cycle_end", F.date_trunc("hour", "timestamp").cast("timestamp_ntz"))
    spec = SeriesSpec(keys=keys)
    cols = ["cycle_end", "timestamp", "id", "symbol", "price", "change_1min", "change_5min", "sma", "ema",
            "volatility"]
    full = with_series_metrics(df, spec, bucket=ONE_BUCKET).where("is_last").select(*cols).collect()
    last = last_row_metrics(df, spec).select(*cols).collect()
    ok, why = same_rows(last, full)
    assert ok, why


def test_split_handles_gaps_ties_and_missing_times(spark):
    rng = random.Random(3)
    rows = []
    # One hot series with a long silent stretch, bursts of equal timestamps and
    # a few rows without a time; a second, small series alongside.
    for i in range(120):
        rows.append({"timestamp": START + dt.timedelta(seconds=i), "id": "hot", "symbol": "h",
                     "price": float(rng.randint(1, 9))})
    for i in range(60):
        rows.append({"timestamp": START + dt.timedelta(days=3), "id": "hot", "symbol": rng.choice(["a", "b"]),
                     "price": rng.choice([1.0, 2.0, None, math.nan])})
    for i in range(40):
        rows.append({"timestamp": START + dt.timedelta(days=9, seconds=i // 7), "id": "hot", "symbol": "h",
                     "price": float(i % 5)})
    for i in range(5):
        rows.append({"timestamp": None, "id": "hot", "symbol": "h", "price": float(i)})
    for i in range(30):
        rows.append({"timestamp": START + dt.timedelta(minutes=i), "id": "cold", "symbol": "c", "price": 1.0 + i})
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, id string, symbol string, price double")
    plain = with_series_metrics(df, bucket=ONE_BUCKET).collect()
    for bucket in ("1 second", "17 seconds", "1 hour", "48 hours"):
        split = with_series_metrics(df, bucket=bucket).collect()
        ok, why = same_rows(split, plain)
        assert ok, (bucket, why)
