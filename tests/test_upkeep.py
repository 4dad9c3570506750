"""Repairing, compacting and replaying stored ticks."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb
import pytest

from conftest import same_rows
from tickmetrics.operators.messages import parse_envelopes, parse_flatten
from tickmetrics.operators.responses import build_envelopes, whitelist_fields
from tickmetrics.operators.upkeep import envelope_records, missing_ticks, regrouped_envelopes
from tickmetrics.plans import upkeep
from tickmetrics.schemas import TICK
from tickmetrics.sources.tables import read_messages, read_responses, read_tick_table, read_ticks
from tickmetrics.sources.topic import read_topic_stream
from tickmetrics.streaming.ingest import backfill


def tick(time, coin, price=1.0, cap=None):
    return (time, coin, coin, price, cap, None, None, None, None)


def counted(df):
    return collections.Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_missing_rows_are_counted_with_their_copies(spark):
    nan = math.nan
    topic = [tick("t", "a")] * 3 + [tick(None, None, None)] * 2 + [tick("t", "n", nan)] * 2 + [tick("t", "b")]
    table = [tick("t", "a")] + [tick(None, None, None)] * 3 + [tick("t", "n", nan)] + [tick("t ", "b")]
    found = missing_ticks(spark.createDataFrame(topic, TICK), spark.createDataFrame(table, TICK))
    assert counted(found) == {tick("t", "a"): 2, tick("t", "n", "NaN"): 1, tick("t", "b"): 1}


def test_repair_restores_a_table_and_a_second_run_adds_nothing(spark, sf001, scratch):
    records, table = read_messages(spark, sf001), f"{scratch}/ticks"
    expected = counted(parse_flatten(records))
    stored = parse_flatten(records).sample(0.7, seed=1)
    stored.union(stored.limit(5)).write.parquet(table)
    before = counted(read_tick_table(spark, table))
    added = counted(upkeep.repair_ticks(spark, records, table))
    after = counted(read_tick_table(spark, table))
    assert after == before | expected and added == expected - before and added
    assert upkeep.repair_ticks(spark, records, table).count() == 0


def test_repair_of_a_table_that_a_stream_writes(spark, sf001, scratch):
    """The topic grew while the checkpoint was lost; readers of the stream's table see the repaired rows."""
    source, table = f"{scratch}/topic", f"{scratch}/ticks"
    first, second = read_messages(spark, sf001).randomSplit([0.5, 0.5], seed=2)
    first.write.parquet(source)
    backfill(spark, read_topic_stream(spark, folder=source), table, f"{scratch}/cp")
    second.write.mode("append").parquet(source)
    upkeep.repair_ticks(spark, spark.read.parquet(source), table)
    assert counted(read_tick_table(spark, table)) == counted(parse_flatten(read_messages(spark, sf001)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacted_table_equals_its_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ticks AS SELECT * FROM read_parquet('{tables_dir}/ticks.parquet')")
    ok, why = same_rows(upkeep.compact_ticks(spark, tables_dir).collect(), con.execute(upkeep.COMPACT_TICKS_SQL).fetchall())
    assert ok, why


def test_compaction_accounts_for_every_row_and_changes_nothing_twice(spark, sf001, scratch):
    source = f"{scratch}/small"
    read_ticks(spark, sf001).repartition(40).write.parquet(source)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{source}/*")}
    once = upkeep.compact_table(spark.read.parquet(source), f"{scratch}/one", f"{scratch}/q1")
    assert once.read == once.kept + once.copies + once.quarantined == read_ticks(spark, sf001).count()
    assert once.copies > 0 and once.quarantined > 0
    assert files == {f: os.path.getmtime(f) for f in glob.glob(f"{source}/*")}
    days = glob.glob(f"{scratch}/one/dt=*")
    assert len(glob.glob(f"{scratch}/one/dt=*/*.parquet")) == len(days)
    compacted = upkeep.read_compacted(spark, f"{scratch}/one")
    twice = upkeep.compact_table(compacted, f"{scratch}/two", f"{scratch}/q2")
    assert (twice.read, twice.kept, twice.copies, twice.quarantined) == (once.kept, once.kept, 0, 0)
    assert counted(upkeep.read_compacted(spark, f"{scratch}/two")) == counted(compacted)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refilled_topic_yields_exactly_the_stored_ticks(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr("tickmetrics.operators.upkeep.RUN_ROWS", 7)  # timestamps spread over several runs
    ticks = read_ticks(spark, os.path.join(data_root, folder))
    odd = [tick("same", "x", p) for p in (math.inf, -math.inf, math.nan, 1e-9, 1e300)] * 9
    odd += [tick('"NaN" \\ {', '"current_price":"NaN"', 2.0, 7), tick(None, None, None)]
    ticks = ticks.union(spark.createDataFrame(odd, TICK))
    records = envelope_records(ticks)
    assert counted(parse_flatten(records)) == counted(ticks)
    sizes = collections.defaultdict(list)
    for r in parse_envelopes(records, keep=()).collect():
        sizes[r.timestamp].append(len(r.data))
    assert all(0 < min(s) and max(s) <= 20 and sum(n < 20 for n in s) <= 1 for s in sizes.values())


def test_regrouped_envelopes_equal_the_built_ones(spark, sf001):
    landed = read_responses(spark, sf001)
    built = build_envelopes(landed).where("size(data) > 0")
    found = regrouped_envelopes(whitelist_fields(landed))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, built.collect()))
    assert [f.name for f in found.schema] == [f.name for f in built.schema]
