"""Topic records: decoding, envelope parsing and flattening into ticks.

These operators are narrow projections and generators, so they run the same
on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.wire import decode_value, envelope_from_json
from tickmetrics.schemas import COIN_FIELDS, TICK_COLUMNS

RECORD_ID = ("topic", "partition", "offset")


def _data_length():
    # Written out so the result does not depend on the session's sizeOfNull setting.
    return F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data")).cast("int")


def parse_envelopes(records: DataFrame, keep: tuple[str, ...] = RECORD_ID) -> DataFrame:
    """``keep`` columns plus the parsed envelope's ``timestamp`` and ``data``.

    Values that are NULL, not UTF-8, junk, cut off, or JSON other than an
    object give NULL ``timestamp`` and ``data``; ``data`` is also NULL when it
    is missing or not an array.
    """
    env = envelope_from_json(decode_value("value"))
    # Taking the struct apart with `inline` parses each value once; selecting
    # its fields separately would let the optimizer split it into one parse
    # per field.
    return records.select(*keep, F.inline(F.array(env)))


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """One tick row per coin element; ``current_price`` becomes ``price``.

    A NULL or empty ``data`` yields no row; a null element yields a row whose
    coin columns are all NULL.
    """
    coins = envelopes.select("timestamp", F.explode("data").alias("coin"))
    return coins.select(
        "timestamp",
        *[F.col(f"coin.{f}").alias("price" if f == "current_price" else f) for f in COIN_FIELDS],
    ).select(*TICK_COLUMNS)


def parse_flatten(records: DataFrame) -> DataFrame:
    """Topic records to tick rows: decode, parse, flatten. Malformed records
    vanish without failing the job, as in the ingest stream."""
    return flatten_envelopes(parse_envelopes(records, keep=()))


def ticks_per_message(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, n_ticks``: the rows each record yields."""
    parsed = parse_envelopes(records)
    return parsed.select(*RECORD_ID, _data_length().alias("n_ticks"))


def malformed_messages(records: DataFrame) -> DataFrame:
    """``topic, partition, offset`` of the records that yield no tick."""
    parsed = parse_envelopes(records)
    return parsed.where(_data_length() == 0).select(*RECORD_ID)
