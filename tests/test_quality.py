"""Data-quality views: repeated ticks and gaps between a coin's ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import same_rows
from tickmetrics.operators.quality import duplicate_ticks, poll_gaps

START = dt.datetime(2026, 3, 2)


def _typed(spark, rows):
    return spark.createDataFrame(rows, "timestamp timestamp_ntz, id string")


def _brute_gaps(rows, width=60.0):
    by_id = {}
    for t, key in rows:
        if t is not None:
            by_id.setdefault(key, []).append(t)
    out = []
    for key, times in by_id.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() >= width:
                out.append((key, a, b, (b - a).total_seconds()))
    return out


def test_gaps_match_a_sorted_scan(spark):
    # Made-up poll times: exact 60 s and just-under gaps, bucket edges, repeats.
    offsets = [0, 0, 30, 59.999999, 119.999999, 179.999999, 239.0, 299.5, 300.0, 420.0, 420.0, 481.0]
    rows = [(START + dt.timedelta(seconds=s), "hot") for s in offsets]
    rows += [(START + dt.timedelta(seconds=s), None) for s in (0, 61, 62, 200)]
    rows += [(None, "hot"), (START + dt.timedelta(hours=5), "late")]
    got = poll_gaps(_typed(spark, rows)).collect()
    ok, why = same_rows(got, _brute_gaps(rows))
    assert ok, why


def test_repeated_ticks_are_counted(spark):
    cols = "timestamp string, id string, symbol string, price double, market_cap bigint, total_volume double, " \
           "high_24h double, low_24h double, last_updated string"
    base = ("2026-03-02 00:00:00", "a", "x", float("nan"), None, 1.0, 2.0, 0.5, None)
    other = ("2026-03-02 00:00:30", "a", "x", 1.0, 5, 1.0, 2.0, 0.5, "z")
    df = spark.createDataFrame([base, base, base, other], cols)
    rows = duplicate_ticks(df).collect()
    assert len(rows) == 1 and rows[0].n_copies == 3 and rows[0].market_cap is None
    assert duplicate_ticks(df.where(F.col("price") == 1.0)).count() == 0
