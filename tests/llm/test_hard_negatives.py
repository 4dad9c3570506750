"""Hard negatives against all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tickmetrics.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, score double"


def all_pairs(rows, every, scale=256):
    """The expected rows, from every pair of usable rows."""
    use = [(i, np.floor(np.array(e, np.float32).astype(float) * scale), y) for i, e, y, _ in rows
           if y is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    width = max((len(e) for _, e, _ in use), default=0)
    use = [(i, np.pad(e, (0, width - len(e))), y) for i, e, y in use]
    out = []
    for a, x, label in use:
        if a % every:
            continue
        scored = sorted((-int(x @ e), i, y) for i, e, y in use)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:5]:
            hard = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out += [(a, p, rank, n, -s, -score) for rank, (score, n, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up(n, seed):
    """Vectors around a few centres, some of them equal, with labels that don't always follow the centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(n):
        c = int(rng.integers(6))
        v = centres[c] + 0.4 * rng.normal(size=12) * (i % 5 > 0)
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], c if rng.random() < 0.8 else int(rng.integers(6)), 0.0))
    return rows


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)  # several blocks of anchors
    rows = made_up(600, 1)
    rows += [(1000, None, 1, 0.0), (1010, [1.0, None], 1, 0.0), (1020, [math.nan] * 12, 1, 0.0), (1030, [math.inf], 2, 0.0),
             (1040, rows[0][1], None, 0.0), (1050, [], 3, 0.0), (1060, [0.5, 0.5], 0, 0.0), (1070, [-0.5] * 12, 5, 0.0)]
    found = hn.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(5), F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == all_pairs(rows, 10) and len(got) > 200


def test_tables_without_anchors_or_rows_give_nothing(spark):
    for rows in ([], [(1, [1.0], 1, 0.0)], [(10, [1.0], 1, 0.0)], [(10, None, None, None)]):
        assert hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect() == []


def test_scores_outside_the_bounds_are_never_needed():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(80, 8)) * 50)
    rows = np.floor(rng.normal(size=(300, 8)) * 50)
    block = hn.AnchorBlock(np.arange(80), np.zeros(80, int), vectors)
    assert sorted(block.order.tolist()) == list(range(80)) and (block.parent == -1).sum() == 1
    for anchor, at, scores in block.scores(rows, lambda a: (3000.0, 9000.0)):
        exact = rows @ vectors[anchor]
        inside = np.flatnonzero((exact >= 3000) & (exact <= 9000))
        assert at.tolist() == inside.tolist() and scores.tolist() == exact[inside].tolist()
