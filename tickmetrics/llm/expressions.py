"""Column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Running sums are taken in runs of this many elements, so that long arrays stay cheap.
RUN = 128


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sums_before(steps: Column) -> Column:
    """For each element the sum of those before it."""

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda s, x: s + x)

    def in_runs(runs: Column) -> Column:
        return let(
            F.transform(runs, total),
            lambda totals: F.flatten(
                F.transform(
                    runs,
                    lambda run, r: let(
                        total(F.slice(totals, 1, r)),
                        lambda base: F.transform(run, lambda _, i: base + total(F.slice(run, 1, i))),
                    ),
                )
            ),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(steps) - 1, F.lit(0)).cast("int"), F.lit(RUN))
    return let(F.transform(starts, lambda s: F.slice(steps, s + 1, RUN)), in_runs)
