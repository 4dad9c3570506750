"""Typing the tick table and cutting it to an analytics lookback."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmetrics.functions.timeparse import duration_micros, minus_duration, ntz_literal, parse_poll_time

DEFAULT_LOOKBACK = "7 minutes"


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ``timestamp, id, symbol, price`` and type them for analytics.

    ``timestamp`` becomes TIMESTAMP_NTZ (unparseable text gives NULL; an
    already typed column passes through) and ``price`` a double. One row per
    input row; nothing is dropped here.
    """
    fields = {f.name: f.dataType for f in ticks.schema.fields}
    price = F.col("price")
    if not isinstance(fields.get("price"), T.DoubleType):
        price = price.try_cast("double")
    return ticks.select(
        parse_poll_time("timestamp", fields.get("timestamp")).cast("timestamp_ntz").alias("timestamp"),
        F.col("id").cast("string").alias("id"),
        F.col("symbol").cast("string").alias("symbol"),
        price.alias("price"),
    )


def _as_ntz(value: str | _dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ntz_literal(value)


def _cutoff_text(as_of: str | _dt.datetime, lookback: str) -> str | None:
    """Date text of the cutoff, for a scan-level pre-filter on raw poll text."""
    if isinstance(as_of, Column):
        return None
    start = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of).strip())
    cutoff = start - _dt.timedelta(microseconds=duration_micros(lookback))
    return cutoff.strftime("%Y-%m-%d")


def raw_lookback_prefilter(ticks: DataFrame, as_of, lookback: str = DEFAULT_LOOKBACK) -> DataFrame:
    """Cheap filter on the raw tick table that the Parquet scan can apply.

    Rows whose poll text sorts before the cutoff's date cannot parse to a time
    inside the lookback, unless the text starts with whitespace (those sort
    before ``'0'`` and are kept for the exact test). The predicate is pushed
    to the scan, so row groups and ``dt`` partitions older than the lookback
    are skipped. It only ever keeps a superset of the exact filter's rows.
    """
    fields = {f.name: f.dataType for f in ticks.schema.fields}
    day = _cutoff_text(as_of, lookback)
    if day is None:
        return ticks
    if "dt" in fields:
        ticks = ticks.where(F.col("dt").isNull() | (F.col("dt") >= F.lit(day).cast("date")))
    if isinstance(fields.get("timestamp"), T.StringType):
        ts = F.col("timestamp")
        ticks = ticks.where(ts.isNotNull() & ((ts >= F.lit(day)) | (ts < F.lit("0"))))
    return ticks


def lookback_filter(
    typed: DataFrame,
    as_of: str | _dt.datetime | Column,
    lookback: str = DEFAULT_LOOKBACK,
    end: str | _dt.datetime | Column | None = None,
) -> DataFrame:
    """Rows with ``as_of - lookback <= timestamp`` (and ``< end`` if given).

    Without ``end`` rows stamped after ``as_of`` stay, as a live cycle would
    see them. NULL times drop. ``as_of`` is one fixed value, so every output
    of a cycle sees the same rows.
    """
    cutoff = minus_duration(_as_ntz(as_of), lookback)
    cond = F.col("timestamp") >= cutoff
    if end is not None:
        cond = cond & (F.col("timestamp") < _as_ntz(end))
    return typed.where(cond)


def lookback_ticks(
    ticks: DataFrame,
    as_of: str | _dt.datetime,
    lookback: str = DEFAULT_LOOKBACK,
    end: str | _dt.datetime | None = None,
) -> DataFrame:
    """Raw ticks to typed ticks inside the lookback, with the scan pre-filter."""
    return lookback_filter(normalize_ticks(raw_lookback_prefilter(ticks, as_of, lookback)), as_of, lookback, end)


def lookback_count(typed_in_lookback: DataFrame) -> DataFrame:
    """One row, ``n_ticks``: the rows in the lookback, zero when there are none."""
    return typed_in_lookback.agg(F.count(F.lit(1)).alias("n_ticks"))
