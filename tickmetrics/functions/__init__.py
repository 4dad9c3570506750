"""Column functions: poll-time parsing, percent changes and the wire format."""

from tickmetrics.functions.changes import percent_change
from tickmetrics.functions.timeparse import (
    duration_micros,
    epoch_micros,
    from_epoch_micros,
    minus_duration,
    ntz_literal,
    parse_poll_time,
)
from tickmetrics.functions.wire import (
    accepted_response,
    decode_value,
    encode_envelope,
    envelope_from_json,
    poll_stamp,
    whitelist_coin,
)

__all__ = [
    "accepted_response",
    "decode_value",
    "duration_micros",
    "encode_envelope",
    "envelope_from_json",
    "epoch_micros",
    "from_epoch_micros",
    "minus_duration",
    "ntz_literal",
    "parse_poll_time",
    "percent_change",
    "poll_stamp",
    "whitelist_coin",
]
