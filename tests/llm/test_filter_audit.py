"""The filter audit against its SQL and against filters applied one by one."""

from __future__ import annotations

import collections
import itertools
import os
import re

import duckdb
import pytest

from tickmetrics.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, audit_filters, document_filter_audit

DOCS = "doc_id long, text string, source string, failed string"
LABELS = "doc_id long, quality int, toxic int, text string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_its_sql(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = os.path.join(data_root, folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    found = document_filter_audit(spark, os.path.join(data_root, folder)).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(DOCUMENT_FILTER_AUDIT_SQL).fetchall())


def failed(rows):
    """The letters each row fails, by the filters' definitions."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        yield i, source or "", "".join(k for k, v in checks.items() if v)


def test_every_order_equals_filters_applied_one_by_one(spark):
    clean = " ".join(f"w{i}" for i in range(250))
    rows = [
        (1, clean, "a"), (2, clean, "a"), (3, clean, "b"), (3, clean, "b"), (4, None, None), (5, "", ""), (6, " \t", "b"),
        (7, "x " * 300, "a"), (8, clean + " #", "a"), (9, clean.upper(), "a"), (10, "ABC | x", "a"), (None, clean, "a"),
        (11, "w w " * 3, None), (12, clean + " $" + " É" * 9, "b"),
    ]
    labels = [(1, 1, 0, "x"), (2, 1, 1, "x"), (2, 0, 0, "x"), (7, None, 1, None), (None, 1, 1, "x")]
    found = audit_filters(spark.createDataFrame([(*r, "x") for r in rows], DOCS), spark.createDataFrame(labels, LABELS))
    good, toxic = {1, 2}, {2, 7}
    fails, want, shapley = list(failed(rows)), {}, collections.Counter()
    for part, order in itertools.product({f[1] for f in fails}, itertools.permutations("ABCDE")):
        left = [f for f in fails if f[1] == part]
        gone = []
        for step, letter in enumerate(order, 1):
            out = [f for f in left if letter in f[2]]
            redundant = sum(letter in f[2] for f in gone)
            left, gone = [f for f in left if letter not in f[2]], gone + out
            alone = sum(f[2] == letter for f in fails if f[1] == part)
            lost = (sum(f[0] in good for f in out), sum(f[0] in toxic for f in out))
            want[part, "".join(order), step] = (len(left), len(out), redundant, alone, *lost)
            shapley[part, letter] += len(out)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_tables_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
