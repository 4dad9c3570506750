"""Poll-time parsing and zone-free time arithmetic.

Poll times travel as zone-less text and are UTC by convention. They are typed
as TIMESTAMP_NTZ so no result depends on the session time zone, and all the
arithmetic below stays on that type.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted poll-time text: a date, optionally followed by a time of day with
# optional fractional seconds.
POLL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Duration units accepted in text such as "7 minutes" or "30 s".
_UNIT_MICROS = {
    "": 1_000_000,
    "us": 1,
    "microsecond": 1,
    "microseconds": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "milliseconds": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "seconds": 1_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "minutes": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "hours": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
    "days": 86_400_000_000,
}


def parse_poll_time(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Type a poll time as TIMESTAMP_NTZ.

    Text is trimmed and must look like ``yyyy-MM-dd[ HH:mm:ss[.fff]]``;
    anything else, impossible dates included, becomes NULL instead of failing
    the job. A column that is already a timestamp passes through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return c
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(POLL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that ignores the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ column.

    Taken from the day-time interval ``col - epoch``, which Spark computes on
    the zone-less values; going through the zoned type would shift times that
    fall in a daylight-saving gap of the session's zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    iv = c - F.expr(_EPOCH)
    days = F.extract(F.lit("DAY"), iv).cast("long")
    hours = F.extract(F.lit("HOUR"), iv).cast("long")
    minutes = F.extract(F.lit("MINUTE"), iv).cast("long")
    seconds = (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")
    return ((days * 24 + hours) * 60 + minutes) * F.lit(60_000_000) + seconds


def from_epoch_micros(col: Column) -> Column:
    """The TIMESTAMP_NTZ that lies ``col`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH))


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Integer floor division of longs, exact for negative values too.

    The dividend is first made an exact multiple of the divisor, so the
    division cannot round across an integer the way ``floor(a / b)`` on
    doubles can.
    """
    d = denominator if isinstance(denominator, Column) else F.lit(int(denominator))
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")


def duration_micros(duration: str | int | float | _dt.timedelta) -> int:
    """Microseconds in a duration given as seconds, a timedelta or text.

    Text is a number and a unit, for example ``"7 minutes"`` or ``"30 s"``.
    """
    if isinstance(duration, _dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(float(duration) * 1_000_000))
    match = re.fullmatch(r"\s*([0-9.]+)\s*([a-zA-Z]*)\s*", str(duration))
    unit = match.group(2).lower() if match else None
    if unit not in _UNIT_MICROS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(round(float(match.group(1)) * _UNIT_MICROS[unit]))


def minus_duration(col: Column, duration: str | int | float | _dt.timedelta) -> Column:
    """``col`` moved back by a duration, staying TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.lit(-duration_micros(duration)), col)
