"""Column functions for the wire format: API bodies, envelopes and topic values.

Everything here is a built-in Spark expression, so decoding and encoding run
in the executors' JVMs with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmetrics.schemas import COIN, COIN_FIELDS, ENVELOPE

# Whitespace JSON allows around a document: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"
_NUMBER_FIELDS = "|".join(f.name for f in COIN.fields if isinstance(f.dataType, T.DoubleType))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str) -> Column:
    """Topic value bytes as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def _finite(text: Column) -> Column:
    """``text`` with bare ``NaN`` and ``Infinity`` as 0, for parsers that refuse them."""
    odd = text.contains("NaN") | text.contains("Infinity")
    return F.when(odd, F.regexp_replace(text, r":\s*-?(NaN|Infinity)\b", ":0")).otherwise(text)


def complete_json(text: Column) -> Column:
    """True for text that is one JSON value with nothing after it.

    With one more element behind it, the text must make an array of exactly two,
    which text after the value can't do. A bare ``NaN`` or ``Infinity`` counts as
    a number; strings in single quotes don't count as JSON.
    """
    alone = F.json_array_length(F.concat(F.lit("["), _finite(text), F.lit(",0]"))) == 2
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    quoted = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(alone & (~text.contains("'") | quoted.isNotNull()), F.lit(False))


def _opens_with(text: Column, bracket: str) -> Column:
    """Whether the first character that is no JSON whitespace is ``bracket``; trimming would read the whole text."""
    return text.rlike(rf"^[{JSON_WHITESPACE}]*\{bracket}")


def _numbers_only(text: Column) -> Column:
    """``text`` with null for every string in a number field.

    The parser does that itself, but takes ``"NaN"`` and ``"Infinity"`` in quotes
    for numbers. Only texts that hold such a string are changed.
    """
    odd = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    return F.when(odd, F.regexp_replace(text, rf'("(?:{_NUMBER_FIELDS})"\s*:\s*)"[^"]*"', "$1null")).otherwise(text)


def _coins(elements: Column, values: Column) -> Column:
    """Coins of an array's elements, one by one, so that one that is no object loses nothing but itself.

    ``elements`` holds their texts and ``values`` their JSON values, which tell
    an object from a string that reads like one. Without values (a key stands
    twice in an object) every text is tried.
    """
    is_object = F.transform(values, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    checked = F.zip_with(elements, is_object, lambda e, known: F.from_json(F.when(known, e), COIN))
    return F.when(values.isNull(), F.transform(elements, lambda e: F.from_json(e, COIN))).otherwise(checked)


def _variants(text: Column, path: str) -> Column:
    return F.try_variant_get(F.try_parse_json(_finite(text)), path, "array<variant>")


def envelope_from_json(text: Column | str) -> Column:
    """Parse envelope text against the fixed envelope schema.

    Malformed text gives NULL rather than an error, and so does text with
    anything after the closing brace. Within a coin a mistyped field becomes
    NULL and its siblings survive: a string price (``"NaN"`` included), a
    fractional or out-of-range ``market_cap`` (7.5 and 7.0 alike). JSON numbers
    in text fields keep their decimal text, and a bare ``NaN`` price is kept. An
    element that is no object becomes a coin of NULLs.
    """
    t = _col(text)
    typed = _numbers_only(t)
    loose = F.from_json(typed, "timestamp string, data array<string>")
    coins = _coins(loose["data"], _variants(t, "$.data"))
    by_element = F.struct(loose["timestamp"].alias("timestamp"), coins.alias("data"))
    # An array around the parsed value lets it be read twice and parsed once.
    parsed = F.transform(
        F.array(F.from_json(typed, ENVELOPE)), lambda e: F.when(e["data"].isNotNull(), e).otherwise(by_element)
    )[0]
    return F.when(_opens_with(t, "{") & complete_json(t), parsed)


def coins_from_json(text: Column | str) -> Column:
    """Parse an API body (a JSON array of coins) into an array of coin structs, by the rules of ``envelope_from_json``."""
    t = _col(text)
    typed = _numbers_only(t)
    by_element = _coins(F.from_json(typed, "array<string>"), _variants(t, "$"))
    return F.coalesce(F.from_json(typed, "array<" + COIN.simpleString() + ">"), by_element)


def trim_body(body: Column | str) -> Column:
    """A response body without the whitespace JSON allows around it."""
    return F.btrim(_col(body), F.lit(JSON_WHITESPACE))


def accepted_response(status: Column | str, body: Column | str) -> Column:
    """True for an answer a poll accepts: a 2xx or unrecorded status and a body
    that is one complete JSON array (an empty one included)."""
    s = _col(status)
    text = _col(body)
    status_ok = s.isNull() | s.between(200, 299)
    is_array = _opens_with(text, "[") & complete_json(text)
    return status_ok & F.coalesce(is_array, F.lit(False))


def poll_stamp(fetched_at: Column | str) -> Column:
    """Fetch time cut to whole seconds as ``yyyy-MM-dd HH:mm:ss`` text.

    Cutting the cast text never rounds up and never consults a time zone.
    """
    return F.substring(_col(fetched_at).cast("timestamp_ntz").cast("string"), 1, 19)


def whitelist_coin(element: Column) -> Column:
    """Reduce one JSON element (a VARIANT) to the eight kept keys.

    Each kept key carries the element's own JSON value, whatever its type, so
    publishing loses nothing a consumer's parser would see. Absent keys and a
    null element give NULL fields.
    """
    return F.struct(
        *[F.try_variant_get(element, f"$.{name}", "variant").alias(name) for name in COIN_FIELDS]
    )


def published_coin(coin: Column) -> Column:
    """A typed coin with its fields as JSON values, for bodies that have no JSON values of their own."""
    return F.struct(*[coin[name].cast("variant").alias(name) for name in COIN_FIELDS])


def body_elements(body: Column | str) -> Column:
    """The elements of a JSON-array body as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(F.try_parse_json(_col(body)), "$", "array<variant>")


def encode_envelope(timestamp: Column, data: Column) -> Column:
    """UTF-8 JSON bytes of ``{"timestamp": ..., "data": [...]}``.

    Null fields are written as ``null`` rather than left out, and numbers that
    aren't finite as bare ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    envelope = F.struct(timestamp.alias("timestamp"), data.alias("data"))
    text = F.to_json(envelope, {"ignoreNullFields": "false"})
    odd = text.contains('"NaN"') | text.contains('Infinity"')
    bare = F.regexp_replace(text, rf'("(?:{_NUMBER_FIELDS})":)"(NaN|-?Infinity)"', "$1$2")
    return F.when(odd, bare).otherwise(text).cast("binary")
