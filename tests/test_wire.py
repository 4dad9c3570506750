"""Wire format: message edge cases, response acceptance and the publish round trip."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tickmetrics.functions.timeparse import duration_micros, parse_poll_time
from tickmetrics.operators import messages, responses
from tickmetrics.schemas import COIN_FIELDS, TOPIC_RECORD
from tickmetrics.sources.tables import read_messages, read_responses

# Made-up topic values covering each malformed and mistyped case.
GOOD = {"id": "aurelium", "symbol": "aur", "current_price": 41000.5, "market_cap": 820000000000,
        "total_volume": 1.5e10, "high_24h": 42000.0, "low_24h": 40000.0, "last_updated": "2026-03-02T00:00:00.000Z"}
CASES = [
    ("extra key", json.dumps({"timestamp": "2026-03-02 00:00:00", "data": [{**GOOD, "name": "Aurelium"}]}), 1),
    ("number", "10000", 0),
    ("console junk", "AUR 4120", 0),
    ("null value", None, 0),
    ("cut off", '{"timestamp": "2026-03-02 00:00:00", "data": [{"id": "a"}, {"id": "b", "sym', 0),
    ("data missing", '{"timestamp": "2026-03-02 00:00:00"}', 0),
    ("data empty", '{"timestamp": "2026-03-02 00:00:00", "data": []}', 0),
    ("data object", '{"timestamp": "2026-03-02 00:00:00", "data": {"id": "a"}}', 0),
    ("wrapped in array", '[{"timestamp": "2026-03-02 00:00:00", "data": [{"id": "a"}]}]', 0),
    ("null element", '{"timestamp": "2026-03-02 00:00:00", "data": [null]}', 1),
    ("timestamp missing", '{"data": [{"id": "a"}]}', 1),
    ("fractional market cap", '{"timestamp": "t", "data": [{"id": "a", "market_cap": 7.5, "current_price": 2}, '
                              '{"id": "b", "market_cap": 7.0}]}', 2),
    ("string price", '{"timestamp": "t", "data": [{"id": "a", "current_price": "5", "symbol": "x"}]}', 1),
    ("NaN price", '{"timestamp": "t", "data": [{"id": "a", "current_price": NaN}]}', 1),
    ("numeric id", '{"timestamp": "t", "data": [{"id": 12}]}', 1),
    ("trailing junk", '{"timestamp": "t", "data": [{"id": "a"}]} AUR 4120', 0),
    ("closing brace after", '{"timestamp": "t", "data": [{"id": "a"}]} junk }', 0),
    ("two objects", '{"timestamp": "t", "data": [{"id": "a"}]} {"x": 1}', 0),
    ("single quotes", "{'timestamp': 't', 'data': [{'id': 'a'}]}", 0),
    ("padded", '\n {"timestamp": "t", "data": [{"id": "p"}]}\r\n', 1),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(None if v is None else v.encode("utf-8"), "coin-snapshots", 0, i) for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    return df.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def test_ticks_per_case(records):
    counts = {r.offset: r.n_ticks for r in messages.ticks_per_message(records).collect()}
    assert [counts[i] for i in range(len(CASES))] == [n for _, _, n in CASES]
    malformed = {r.offset for r in messages.malformed_messages(records).collect()}
    assert malformed == {i for i, (_, _, n) in enumerate(CASES) if n == 0}


def test_field_rules(records):
    ticks = messages.parse_flatten(records).collect()
    assert len(ticks) == sum(n for _, _, n in CASES)
    by_id = {}
    for t in ticks:
        by_id.setdefault(t.id, []).append(t)
    assert by_id["aurelium"][0].price == 41000.5
    assert by_id["aurelium"][0].market_cap == 820000000000
    assert by_id["12"][0].id == "12"
    assert [t for t in by_id["a"] if t.price == 2.0][0].market_cap is None
    assert by_id["b"][0].market_cap is None
    assert any(t.price is None and t.symbol == "x" for t in by_id["a"])
    assert any(t.price is not None and math.isnan(t.price) for t in by_id["a"])
    null_rows = [t for t in ticks if t.id is None]
    assert len(null_rows) == 1 and all(getattr(null_rows[0], c) is None for c in null_rows[0].__fields__[1:])
    assert any(t.timestamp is None for t in by_id["a"])


def test_parse_envelopes_keeps_every_record(records):
    env = messages.parse_envelopes(records).orderBy("offset").collect()
    assert len(env) == len(CASES)
    wrapped = env[[c[0] for c in CASES].index("wrapped in array")]
    assert wrapped.timestamp is None and wrapped.data is None
    obj = env[[c[0] for c in CASES].index("data object")]
    assert obj.timestamp is not None and obj.data is None


# Made-up API answers: accepted arrays and rejected errors.
BODIES = [
    (1, 200, '[{"id": "a", "symbol": "x", "current_price": 1.5, "name": "A", "roi": {"times": 2}}, null]', True),
    (2, 200, "[]", True),
    (3, None, ' [{"id": "b", "current_price": 2, "market_cap": 7}] ', True),
    (4, 429, '{"status": {"error_code": 429}}', False),
    (5, 200, '{"error": "coin list temporarily unavailable"}', False),
    (6, 503, "<html><body>upstream unavailable</body></html>", False),
    (7, 200, '[{"id": "a", "symbol": "x"', False),
    (8, 200, "oops", False),
    (9, 302, "[]", False),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(fid, f"2026-03-02 00:00:0{fid}.999999", status, body) for fid, status, body, _ in BODIES]
    df = spark.createDataFrame(rows, "fetch_id long, fetched_at string, status int, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def test_acceptance_and_reasons(landed):
    accepted = {r.fetch_id for r in responses.validate_responses(landed).collect()}
    assert accepted == {fid for fid, _, _, ok in BODIES if ok}
    reasons = {r.fetch_id: r.reason for r in responses.rejected_responses(landed).collect()}
    assert reasons == {4: "http_status", 5: "not_array", 6: "http_status", 7: "not_array", 8: "not_array",
                       9: "http_status"}
    counts = {r.fetch_id: r.n_records for r in responses.records_per_poll(landed).collect()}
    assert counts == {1: 2, 2: 0, 3: 1}


def test_whitelist_and_envelopes(landed):
    rows = responses.whitelist_fields(landed).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos, r.id) for r in rows] == [(1, 0, "a"), (1, 1, None), (3, 0, "b")]
    assert rows[2].market_cap == 7 and rows[2].current_price == 2.0
    env = {r.fetch_id: r for r in responses.build_envelopes(landed).collect()}
    assert env[1].timestamp == "2026-03-02 00:00:01"
    assert env[2].data == []
    assert env[1].data[1] is not None and all(v is None for v in env[1].data[1])
    assert env[1].data[0].id == "a" and env[1].data[0].current_price == 1.5


def test_publish_round_trip(spark, landed):
    published = responses.publish_records(landed).collect()
    assert len(published) == 3 and all(r.key is None for r in published)
    decoded = [json.loads(bytes(r.value).decode("utf-8")) for r in published]
    for env in decoded:
        assert set(env) == {"timestamp", "data"}
        for coin in env["data"]:
            assert set(coin) == set(COIN_FIELDS)
    first = next(e for e in decoded if len(e["data"]) == 2)
    assert first["timestamp"] == "2026-03-02 00:00:01"
    assert first["data"][0]["current_price"] == 1.5 and first["data"][0]["market_cap"] is None
    assert all(v is None for v in first["data"][1].values())
    records = spark.createDataFrame([(r.key, r.value, "t", 0, i) for i, r in enumerate(published)],
                                    "key binary, value binary, topic string, partition int, offset bigint")
    ok, why = same_rows(messages.parse_flatten(records).collect(), responses.responses_to_ticks(landed).collect())
    assert ok, why


def test_topic_schema_has_kafka_columns():
    assert [f.name for f in TOPIC_RECORD.fields] == ["key", "value", "topic", "partition", "offset", "timestamp",
                                                     "timestampType"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-02 00:00:00", "2026-03-02 00:00:00"),
        (" 2026-03-02 00:00:01.5 ", "2026-03-02 00:00:01.500000"),
        ("2026-03-02", "2026-03-02 00:00:00"),
        ("2026-02-30 10:00:00", None),
        ("2026-03", None),
        ("", None),
        ("None", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_poll_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_poll_time("s").alias("t")).first().t
    assert (got.strftime("%Y-%m-%d %H:%M:%S.%f") if got and expected and "." in expected else
            (got.strftime("%Y-%m-%d %H:%M:%S") if got else None)) == expected


def test_durations():
    assert duration_micros("7 minutes") == 420_000_000
    assert duration_micros("30 s") == 30_000_000
    assert duration_micros(1.5) == 1_500_000
    with pytest.raises(ValueError):
        duration_micros("7 fortnights")


def test_publish_round_trip_on_landed_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        landed = read_responses(spark, os.path.join(data_root, scale))
        records = responses.publish_records(landed).select(
            "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"))
        ok, why = same_rows(messages.parse_flatten(records).collect(), responses.responses_to_ticks(landed).collect())
        assert ok, (scale, why)


def test_envelopes_flatten_to_the_parsed_ticks(spark, data_root):
    records = read_messages(spark, os.path.join(data_root, "odd"))
    via_envelopes = messages.flatten_envelopes(messages.parse_envelopes(records))
    ok, why = same_rows(via_envelopes.collect(), messages.parse_flatten(records).collect())
    assert ok, why


# A made-up API record with the eight kept fields and two extra keys.
SAMPLE_COIN = {"roi": None, "last_updated": "2026-03-05T17:21:09.514Z", "id": "quenta", "symbol": "qnt",
               "total_supply": 7310.5, "current_price": 3.875, "low_24h": 3.5, "high_24h": 4.125,
               "market_cap": 28318, "total_volume": 912.25}


def test_whitelist_keeps_eight_fields_and_fills_missing_ones(spark):
    bodies = [(1, json.dumps([SAMPLE_COIN])),
              (2, json.dumps([{"symbol": "vlm", "id": "velmar", "current_price": 12}]))]
    landed = spark.createDataFrame(bodies, "fetch_id long, body string").select(
        "fetch_id", F.lit("2026-03-05 17:21:31.75").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"), "body")
    rows = {r.fetch_id: r for r in responses.whitelist_fields(landed).collect()}
    full, short = rows[1], rows[2]
    assert set(full.asDict()) == {"fetch_id", "fetched_at", "pos", *COIN_FIELDS}
    assert (full.id, full.symbol, full.current_price, full.market_cap) == ("quenta", "qnt", 3.875, 28318)
    assert full.last_updated == "2026-03-05T17:21:09.514Z"
    assert (short.id, short.symbol, short.current_price) == ("velmar", "vlm", 12.0)
    assert all(getattr(short, f) is None for f in ("market_cap", "total_volume", "high_24h", "low_24h",
                                                    "last_updated"))
    envelope = {r.fetch_id: r for r in responses.build_envelopes(landed).collect()}[1]
    assert envelope.timestamp == "2026-03-05 17:21:31" and envelope.data[0].id == "quenta"
    published = json.loads(bytes(responses.publish_records(landed).orderBy("value").first().value))
    assert published["timestamp"] == "2026-03-05 17:21:31"


def test_bodies_wrapped_in_json_whitespace_are_accepted(spark):
    # Made-up answers padded with the whitespace JSON allows around a document.
    rows = [(1, 200, "\n[]\r\n"), (2, 200, '\t[{"id": "a"}]\n'), (3, 200, '\n{"id": "a"}\n')]
    landed = spark.createDataFrame(rows, "fetch_id long, status int, body string").withColumn(
        "fetched_at", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
    assert {r.fetch_id for r in responses.validate_responses(landed).collect()} == {1, 2}
    assert [r.id for r in responses.responses_to_ticks(landed).collect()] == ["a"]


def test_elements_that_are_no_objects_lose_only_themselves(spark):
    mixed = '[5, "x", [1], null, {"id": "a", "current_price": 2}]'  # made up
    landed = spark.createDataFrame([(1, 200, mixed)], "fetch_id long, status int, body string").withColumn(
        "fetched_at", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
    rows = responses.whitelist_fields(landed).orderBy("pos").collect()
    assert [r.id for r in rows] == [None] * 4 + ["a"] and rows[4].current_price == 2.0
    value = f'{{"timestamp": "t", "data": {mixed}}}'.encode()
    record = spark.createDataFrame([(value,)], "value binary")
    assert sorted((r.id or "") for r in messages.parse_flatten(record).collect()) == [""] * 4 + ["a"]


def test_only_complete_json_is_accepted_and_no_envelope_lacks_data(spark):
    # Made-up answers: text after the array, single quotes, and a repeated key, which JSON allows.
    bodies = ['[{"id": "a"}]]', "[] oops]", '[{"id": "a"}] [{"id": "b"}]', "[{'id': 'a'}]", '[{"id": "a", "id": "b"}]', '[{"id": "it\'s"}]']
    landed = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, status int, body string")
    landed = landed.withColumn("fetched_at", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
    assert {r.fetch_id for r in responses.validate_responses(landed).collect()} == {4, 5}
    assert all(len(json.loads(bytes(r.value))["data"]) == 1 for r in responses.publish_records(landed).collect())


def test_quoted_numbers_and_strings_that_read_like_objects_give_nulls(spark):
    # Made up for the test: values in quotes that a lenient parser would take for numbers or coins.
    coins = ('[{"id": "NaN", "current_price": "NaN", "high_24h" : "-Infinity", "low_24h": NaN, "total_volume": "+INF"}, '
             '"{\\"id\\":\\"a\\"}", 5, {"id": "b", "market_cap": 7.0, "current_price": 2}, null]')
    want = [("NaN", None, None), (None, None, None), (None, None, None), ("b", 2.0, None), (None, None, None)]
    value = '{"timestamp": "t", "data": %s}' % coins
    ticks = messages.parse_flatten(spark.createDataFrame([(bytearray(value.encode()),)], "value binary")).collect()
    assert [(r.id, r.price, r.market_cap) for r in ticks] == want
    assert ticks[0].high_24h is None and ticks[0].total_volume is None and ticks[0].low_24h != ticks[0].low_24h
    body = spark.createDataFrame([(1, None, 200, coins)], "fetch_id long, fetched_at timestamp_ntz, status int, body string")
    kept = sorted(responses.whitelist_fields(body).collect(), key=lambda r: r.pos)
    assert [(r.id, r.current_price, r.market_cap) for r in kept] == want
    only_objects = '[{"id": "x", "current_price": "Infinity"}]'
    body = spark.createDataFrame([(1, None, 200, only_objects)], body.schema)
    assert [(r.id, r.current_price) for r in responses.whitelist_fields(body).collect()] == [("x", None)]
