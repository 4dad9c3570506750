"""Percent changes: Spark's rounding against a decimal computation in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from helpers import pct
from tickmetrics.functions.changes import percent_change


def _pairs(n=20000, seed=5):
    rng = random.Random(seed)
    pairs = [(1.005, 1.0), (100.0, 99.0), (0.0, 5.0), (5.0, 0.0), (5.0, -0.0), (None, 1.0), (1.0, None),
             (math.nan, 1.0), (1.0, math.nan), (2.675, 1.0), (-1.005, 1.0), (1e-7, 3e-7)]
    for _ in range(n):
        scale = 10 ** rng.uniform(-7, 5)
        earlier = round(rng.uniform(0.5, 2) * scale, rng.choice([2, 4, 8, 12]))
        price = earlier * (1 + rng.choice([0.00005, 0.0001, 0.001, 0.01, 0.1]) * rng.randint(-40, 40))
        pairs.append((price, earlier))
    return pairs


def test_percent_change_rounds_half_up_from_shortest_text(spark):
    pairs = _pairs()
    df = spark.createDataFrame(pairs, "price double, earlier double")
    got = df.select("price", "earlier", percent_change(F.col("price"), F.col("earlier")).alias("c")).collect()
    mismatches = []
    for r in got:
        want = pct(r.price, r.earlier)
        same = (want is None and r.c is None) or (
            want is not None and r.c is not None and ((math.isnan(want) and math.isnan(r.c)) or want == r.c)
        )
        if not same:
            mismatches.append((r.price, r.earlier, r.c, want))
    assert not mismatches, mismatches[:5]
