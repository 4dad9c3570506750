"""Landed API responses: acceptance, field whitelist, envelopes and ticks.

A poller accepts an answer when its HTTP status is 2xx (or was not recorded)
and its body is one JSON array, an empty one included; anything else is a
failed poll. All operators here are narrow: no shuffle, one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.timeparse import duration_micros, epoch_micros, floor_div, from_epoch_micros
from tickmetrics.functions.wire import (
    accepted_response,
    body_elements,
    coins_from_json,
    encode_envelope,
    poll_stamp,
    published_coin,
    trim_body,
    whitelist_coin,
)
from tickmetrics.schemas import COIN, COIN_FIELDS, TICK_COLUMNS


def validate_responses(responses: DataFrame) -> DataFrame:
    """The accepted responses, unchanged; identical rows each kept."""
    return responses.where(accepted_response("status", "body"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The responses a poll rejects, with ``reason``.

    ``http_status`` when a recorded status is outside 200-299, otherwise
    ``not_array`` (the body is an object, HTML, cut-off text, ...). Every
    response is in exactly one of this and ``validate_responses``.
    """
    status = F.col("status")
    reason = F.when(status.isNotNull() & ~status.between(200, 299), F.lit("http_status")).otherwise(
        F.lit("not_array")
    )
    return responses.where(~accepted_response("status", "body")).select(
        "fetch_id", "fetched_at", "status", reason.alias("reason")
    )


def records_per_poll(responses: DataFrame) -> DataFrame:
    """``fetch_id, fetched_at, n_records`` for each accepted response.

    Counts array elements without parsing them; null elements count.
    """
    return validate_responses(responses).select(
        "fetch_id", "fetched_at", F.json_array_length(trim_body("body")).cast("int").alias("n_records")
    )


def whitelist_fields(responses: DataFrame) -> DataFrame:
    """One row per coin element of each accepted response, typed.

    Columns: ``fetch_id, fetched_at, pos`` (0-based element position) and the
    eight kept coin fields. Extra keys are dropped, absent ones are NULL, a
    mistyped value is NULL, and a null element gives all-NULL fields.
    """
    coins = validate_responses(responses).select(
        "fetch_id", "fetched_at", F.posexplode(coins_from_json("body")).alias("pos", "coin")
    )
    return coins.select(
        "fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"), *[F.col(f"coin.{f}").alias(f) for f in COIN_FIELDS]
    )


def build_envelopes(responses: DataFrame) -> DataFrame:
    """``fetch_id, timestamp, data``: each accepted response as one envelope.

    ``timestamp`` is the fetch time to the second; ``data`` keeps the array's
    order with each element reduced to the eight typed coin fields. A null
    element becomes a coin whose eight fields are NULL, as it is published.
    """
    empty_coin = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in COIN.fields])
    data = F.transform(coins_from_json("body"), lambda c: F.when(c.isNull(), empty_coin).otherwise(c))
    return validate_responses(responses).select(
        "fetch_id",
        poll_stamp("fetched_at").alias("timestamp"),
        data.alias("data"),
    )


def publish_records(responses: DataFrame) -> DataFrame:
    """Keyless topic records (``key, value``), one per accepted response.

    The value is the UTF-8 JSON envelope. Each coin keeps exactly the eight
    wire keys with the element's own JSON value (strings stay strings, numbers
    stay numbers); absent keys and null elements are written as explicit
    nulls.
    """
    accepted = validate_responses(responses)
    # A coin that repeats a key has no JSON value; its typed fields are published.
    data = F.coalesce(
        F.transform(body_elements("body"), whitelist_coin), F.transform(coins_from_json("body"), published_coin)
    )
    return accepted.select(
        F.lit(None).cast("binary").alias("key"),
        encode_envelope(poll_stamp("fetched_at"), data).alias("value"),
    )


def responses_to_ticks(responses: DataFrame) -> DataFrame:
    """Tick rows straight from accepted responses, one per coin element.

    Equal to flattening the records ``publish_records`` makes, without the
    round trip through the topic.
    """
    coins = validate_responses(responses).select(
        poll_stamp("fetched_at").alias("timestamp"), F.explode(coins_from_json("body")).alias("coin")
    )
    return coins.select(
        "timestamp",
        *[F.col(f"coin.{f}").alias("price" if f == "current_price" else f) for f in COIN_FIELDS],
    ).select(*TICK_COLUMNS)


def poll_outcomes(responses: DataFrame, period: str = "1 hour") -> DataFrame:
    """Poll health per period of fetch time: how many polls were landed,
    accepted and rejected (by reason), and how many coin records the accepted
    ones carried.

    Columns: ``period_start`` (TIMESTAMP_NTZ), ``n_polls``, ``n_accepted``,
    ``n_http_status``, ``n_not_array``, ``n_records``. One partial aggregate
    keyed by period; repeated landings count each time.
    """
    step = duration_micros(period)
    status = F.col("status")
    accepted = accepted_response("status", "body")
    bad_status = status.isNotNull() & ~status.between(200, 299)
    start = from_epoch_micros(floor_div(epoch_micros(F.col("fetched_at").cast("timestamp_ntz")), step) * F.lit(step))
    tagged = responses.select(
        start.alias("period_start"),
        accepted.alias("_ok"),
        bad_status.alias("_bad_status"),
        F.when(accepted, F.json_array_length(trim_body("body"))).alias("_records"),
    )
    return tagged.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(F.col("_ok"), 1)).alias("n_accepted"),
        F.count(F.when(~F.col("_ok") & F.col("_bad_status"), 1)).alias("n_http_status"),
        F.count(F.when(~F.col("_ok") & ~F.col("_bad_status"), 1)).alias("n_not_array"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("n_records"),
    )
