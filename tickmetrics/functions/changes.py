"""Percent change of a price against an earlier price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(price: Column, earlier: Column, decimals: int = 2) -> Column:
    """``((price - earlier) / earlier) * 100`` rounded half up.

    The steps run in that order on doubles, then Spark's ``round`` rounds the
    double's shortest decimal form half up (1.005 gives 1.01). A missing,
    NULL or zero earlier price gives NULL rather than an error or infinity;
    NaN on either side gives NaN.
    """
    return F.round(F.try_divide(price - earlier, earlier) * F.lit(100.0), decimals)
