"""Results do not depend on the session time zone, DST gaps included."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import same_rows
from tickmetrics.functions.timeparse import epoch_micros, from_epoch_micros
from tickmetrics.operators.cycles import assign_cycles, cycle_counts
from tickmetrics.operators.lookback import lookback_filter, normalize_ticks
from tickmetrics.plans import analytics, replay, wire

# Made-up poll times around the 2026 daylight-saving changes in New York.
STAMPS = ["2026-03-08 01:59:00", "2026-03-08 02:30:00", "2026-03-08 03:01:00", "2026-11-01 01:30:00",
          "2026-07-01 12:00:00", "1969-12-31 23:58:00"]


def _ticks(spark):
    rows = [(s, "c", "c", float(i)) for i, s in enumerate(STAMPS)]
    return spark.createDataFrame(rows, "timestamp string, id string, symbol string, price double")


def _run(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        typed = normalize_ticks(_ticks(spark))
        micros = typed.select("timestamp", epoch_micros("timestamp").alias("us"),
                              from_epoch_micros(epoch_micros("timestamp")).alias("back")).collect()
        cycles = assign_cycles(typed).select("timestamp", "cycle_end").collect()
        counts = cycle_counts(typed).collect()
        kept = lookback_filter(typed, "2026-03-08 02:35:00", "7 minutes").collect()
        return micros, cycles, counts, kept
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_zone_free_arithmetic(spark):
    utc = _run(spark, "UTC")
    for zone in ("America/New_York", "Asia/Kolkata"):
        other = _run(spark, zone)
        for a, b in zip(utc, other):
            ok, why = same_rows(a, b)
            assert ok, (zone, why)
    for row in utc[0]:
        assert row.back == row.timestamp
    gap = [r for r in utc[0] if r.timestamp.hour == 2 and r.timestamp.minute == 30][0]
    assert gap.us == 1772937000000000
    kept = sorted(r.timestamp.strftime("%Y-%m-%d %H:%M") for r in utc[3])
    assert kept == ["2026-03-08 02:30", "2026-03-08 03:01", "2026-07-01 12:00", "2026-11-01 01:30"]


def test_cycles_before_the_epoch(spark):
    typed = normalize_ticks(_ticks(spark)).where(F.year("timestamp") == 1969)
    ends = sorted(r.cycle_end.strftime("%Y-%m-%d %H:%M") for r in assign_cycles(typed).collect())
    assert ends == ["1970-01-01 00:01"]


def test_named_jobs_ignore_session_settings(spark, sf001):
    jobs = [analytics.analytics_cycle, analytics.top_gainers, replay.cycle_replay, replay.cycle_counts,
            wire.parse_flatten, wire.poll_outcomes, wire.responses_to_ticks]
    before = [job(spark, sf001).collect() for job in jobs]
    settings = {"spark.sql.session.timeZone": "America/Los_Angeles", "spark.sql.ansi.enabled": "false",
                "spark.sql.shuffle.partitions": "3"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        after = [job(spark, sf001).collect() for job in jobs]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    for job, a, b in zip(jobs, before, after):
        ok, why = same_rows(b, a)
        assert ok, (job.__name__, why)
