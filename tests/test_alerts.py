"""Price alerts: batch and stream against a brute-force pass, in shuffled arrival orders."""

from __future__ import annotations

import datetime as dt
import glob
import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import same_rows
from tickmetrics.operators.alerts import price_alerts
from tickmetrics.operators.messages import parse_flatten
from tickmetrics.sources.tables import read_messages
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.alerts import alert_refresher, read_alerts, start_price_alerts

START = dt.datetime(2026, 3, 2, 0, 57)


def made_up_ticks(n=400, seed=3):
    """Ticks of a few coins with jumps, repeats, equal times and unusable prices, made up for the test."""
    rng = random.Random(seed)
    ticks = []
    for _ in range(n):
        coin = rng.choice(["a", "b", "A ", None])
        price = round(100.0 * (1 + rng.choice([0, 0.01, 0.05, -0.06, 0.1])), 2)
        ticks.append((str(START + dt.timedelta(seconds=rng.randrange(0, 2400, 20))), coin, price))
    ticks += ticks[:20] + [("no time", "a", 500.0), (None, "a", 500.0), (str(START), "a", None), (str(START), "a", 0.0),
                           (str(START), "b", float("nan")), (str(START), "b", -5.0)]
    return ticks


def brute_force(ticks):
    rows = set()
    good = [(dt.datetime.fromisoformat(t), i, p) for t, i, p in ticks if t and t[0] == "2" and p is not None and p > 0]
    for t, coin, price in good:
        earlier = [p for u, i, p in good if i == coin and t - dt.timedelta(minutes=5) <= u < t]
        for direction, base in (("up", min(earlier, default=None)), ("down", max(earlier, default=None))):
            if base is not None:
                change = float(Decimal(repr((price - base) / base * 100)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                if change >= 5 if direction == "up" else change <= -5:
                    rows.add((t, coin, price, direction, base, change))
    return rows


def as_records(spark, ticks):
    rows = [(bytearray(json.dumps({"timestamp": t, "data": [{"id": i, "current_price": p}]}).encode()),) for t, i, p in ticks]
    return spark.createDataFrame(rows, "value binary")


def test_batch_alerts_equal_brute_force(spark):
    ticks = made_up_ticks()
    want = brute_force(ticks)
    found = price_alerts(spark.createDataFrame(ticks, "timestamp string, id string, price double").selectExpr("*", "id symbol"))
    ok, why = same_rows(found.collect(), want)
    assert ok, why
    assert {r[3] for r in want} == {"up", "down"}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_same_alerts_and_few_files(spark, scratch, seed):
    ticks = made_up_ticks(200)
    want = brute_force(ticks)
    random.Random(seed).shuffle(ticks)
    refresher = alert_refresher(f"{scratch}/store", f"{scratch}/out", most_pieces=1)
    n = 5
    for batch in range(n):
        records = as_records(spark, ticks[batch * len(ticks) // n : (batch + 1) * len(ticks) // n])
        refresher(records, batch)
        if batch in (2, n - 1):  # a batch that fails after its work is run again
            refresher(records, batch)
    ok, why = same_rows(read_alerts(spark, f"{scratch}/out").collect(), want)
    assert ok, why
    for slot in glob.glob(f"{scratch}/store/slot=*"):
        assert len(glob.glob(f"{slot}/batch=*/merged=*/*.parquet")) <= 4


def test_stream_over_landed_records_equals_the_batch(spark, sf001, scratch):
    source = f"{scratch}/topic"
    read_messages(spark, sf001).repartition(3).write.parquet(source)
    start_price_alerts(read_topic_stream(spark, folder=source, max_files_per_trigger=1), f"{scratch}/store",
                       f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    ok, why = same_rows(read_alerts(spark, f"{scratch}/out").collect(),
                        price_alerts(parse_flatten(read_messages(spark, sf001))).collect())
    assert ok, why


def test_a_topic_without_ticks_gives_no_alerts(spark, scratch):
    refresher = alert_refresher(f"{scratch}/store", f"{scratch}/out")
    refresher(as_records(spark, [("never", "a", 1.0)]), 0)
    refresher(as_records(spark, [(str(START), "a", 1.0)]), 1)
    assert read_alerts(spark, f"{scratch}/out").collect() == []
