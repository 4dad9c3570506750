"""Nested wire outputs against a plain-Python parse of the same landed tables."""

from __future__ import annotations

import json
import math
import os

import pytest

from tickmetrics.operators import messages, responses
from tickmetrics.schemas import COIN_FIELDS
from tickmetrics.sources.tables import read_messages, read_responses

TEXT = ("id", "symbol", "last_updated")
DOUBLE = ("current_price", "total_volume", "high_24h", "low_24h")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def _coin(e):
    if e is None:
        return None
    out = []
    for f in COIN_FIELDS:
        v = e.get(f)
        if f in TEXT:
            out.append(_text(v))
        elif f in DOUBLE:
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        else:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
            out.append(v if ok else None)
    return tuple(out)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _envelope(value):
    """Python reading of one topic value: (timestamp, data) or (None, None)."""
    if value is None:
        return None, None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, None
    if not isinstance(doc, dict):
        return None, None
    data = doc.get("data")
    coins = [_coin(e) for e in data] if isinstance(data, list) else None
    return _text(doc.get("timestamp")), coins


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_envelopes_matches_python(spark, data_root, scale):
    records = read_messages(spark, os.path.join(data_root, scale))
    got = {
        (r.topic, r.partition, r.offset): (r.timestamp, None if r.data is None else [
            None if c is None else tuple(c) for c in r.data])
        for r in messages.parse_envelopes(records).collect()
    }
    want = {(r.topic, r.partition, r.offset): _envelope(r.value) for r in records.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert _norm(got[key]) == _norm(want[key]), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_envelopes_matches_python(spark, data_root, scale):
    landed = read_responses(spark, os.path.join(data_root, scale))
    want = []
    for r in landed.collect():
        if r.status is not None and not 200 <= r.status <= 299:
            continue
        try:
            body = json.loads(r.body.strip())
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        coins = [_coin(e) if e is not None else (None,) * len(COIN_FIELDS) for e in body]
        want.append((r.fetch_id, r.fetched_at.strftime("%Y-%m-%d %H:%M:%S"), _norm(coins)))
    got = [(r.fetch_id, r.timestamp, _norm([tuple(c) for c in r.data]))
           for r in responses.build_envelopes(landed).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_records_match_python(spark, data_root, scale):
    landed = read_responses(spark, os.path.join(data_root, scale))
    want = []
    for r in landed.collect():
        if r.status is not None and not 200 <= r.status <= 299:
            continue
        try:
            body = json.loads(r.body.strip())
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        data = [{f: (e or {}).get(f) for f in COIN_FIELDS} for e in body]
        want.append(json.dumps({"timestamp": r.fetched_at.strftime("%Y-%m-%d %H:%M:%S"), "data": data},
                               sort_keys=True))
    got = []
    for rec in responses.publish_records(landed).collect():
        assert rec.key is None
        got.append(json.dumps(json.loads(bytes(rec.value).decode("utf-8")), sort_keys=True))
    assert sorted(got) == sorted(want)
