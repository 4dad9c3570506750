"""The command-line runner writes a named job's result as Parquet."""

from __future__ import annotations

import pytest

from tickmetrics.__main__ import JOBS, main


def test_runner_writes_the_job_result(spark, sf001, scratch):
    out = f"{scratch}/gainers"
    main(["top_gainers", sf001, out, "--as-of", "2026-03-02 01:00:00"])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


def test_runner_rejects_options_a_job_does_not_take(sf001, scratch):
    with pytest.raises(SystemExit):
        main(["parse_flatten", sf001, f"{scratch}/x", "--as-of", "2026-03-02 01:00:00"])


def test_runner_knows_every_named_job():
    assert {"analytics_cycle", "cycle_replay", "parse_flatten", "stream_ingest"} <= set(JOBS)


def test_runner_replays_a_range_of_cycles(spark, sf001, scratch):
    out = f"{scratch}/counts"
    main(["cycle_counts", sf001, out, "--start", "2026-03-02 02:00:00", "--end", "2026-03-02 03:00:00"])
    ends = [r.cycle_end for r in spark.read.parquet(out).collect()]
    assert ends and all("2026-03-02 02:00:00" < e.strftime("%Y-%m-%d %H:%M:%S") <= "2026-03-02 03:00:00"
                        for e in ends)
