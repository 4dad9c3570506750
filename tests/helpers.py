"""Test helpers: plain-Python series metrics for checking Spark's results, and a
sink that keeps what a cycle writes."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal


def order_key(row):
    """Series order: time, then price (NULL first, NaN last), then symbol (NULL first)."""
    t, price, symbol = row["timestamp"], row["price"], row["symbol"]
    if price is None:
        p = (0, 0.0)
    elif math.isnan(price):
        p = (2, 0.0)
    else:
        p = (1, price)
    return (t is not None, t, p, symbol is not None, symbol or "")


def round_half_up(x: float, places: int = 2) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def pct(price, earlier):
    if price is None or earlier is None or earlier == 0:
        return None
    if math.isnan(price) or math.isnan(earlier):
        return math.nan
    return round_half_up(((price - earlier) / earlier) * 100)


def mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return math.nan
    return sum(vals) / len(vals)


def stdev(values):
    vals = [v for v in values if v is not None]
    if len(vals) < 2:
        return None
    if any(math.isnan(v) for v in vals):
        return math.nan
    m = sum(vals) / len(vals)
    return math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))


def series_metrics(rows, keys=("id",)):
    """Rows (dicts) with the metrics of their series, plus ``is_last``."""
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in keys), []).append(r)
    out = []
    for members in groups.values():
        members = sorted(members, key=order_key)
        prices = [m["price"] for m in members]
        for i, m in enumerate(members):
            lag2 = prices[i - 2] if i >= 2 else None
            lag10 = prices[i - 10] if i >= 10 else None
            out.append(
                {
                    **m,
                    "price_lag2": lag2,
                    "price_lag10": lag10,
                    "change_1min": pct(m["price"], lag2),
                    "change_5min": pct(m["price"], lag10),
                    "sma": mean(prices[max(0, i - 4): i + 1]),
                    "ema": mean(prices[max(0, i - 2): i + 1]),
                    "volatility": stdev(prices[max(0, i - 4): i + 1]),
                    "is_last": i == len(members) - 1,
                }
            )
    return out


class ListSink:
    """A cycle sink that keeps the rows of every write call, one list per call."""

    def __init__(self):
        self.batches = []

    def __call__(self, df):
        self.batches.append(df.collect())
