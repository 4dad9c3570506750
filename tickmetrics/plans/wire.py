"""Named wire-format jobs over landed responses and topic records.

Each job takes ``(spark, tables_dir)``. The SQL constants state the flat
results in DuckDB's dialect over views named ``responses`` and ``messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.operators import messages as msg
from tickmetrics.operators import responses as resp
from tickmetrics.sources.tables import read_messages, read_responses


def validate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses a poll accepts: 2xx or unrecorded status, body one JSON array."""
    return resp.validate_responses(read_responses(spark, tables_dir))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses a poll rejects, with ``reason`` ``http_status`` or ``not_array``."""
    return resp.rejected_responses(read_responses(spark, tables_dir))


def records_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin records per accepted response."""
    return resp.records_per_poll(read_responses(spark, tables_dir))


def whitelist_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin element of accepted responses reduced to the eight kept fields."""
    return resp.whitelist_fields(read_responses(spark, tables_dir))


def build_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted response's coins under its poll timestamp."""
    return resp.build_envelopes(read_responses(spark, tables_dir))


def publish_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless topic records, one JSON envelope per accepted response."""
    return resp.publish_records(read_responses(spark, tables_dir))


def responses_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows straight from accepted responses."""
    return resp.responses_to_ticks(read_responses(spark, tables_dir))


def poll_outcomes(spark: SparkSession, tables_dir: str, period: str = "1 hour") -> DataFrame:
    """Landed, accepted and rejected polls and records carried, per hour of fetch time."""
    return resp.poll_outcomes(read_responses(spark, tables_dir), period)


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record with its parsed envelope (NULL when malformed)."""
    return msg.parse_envelopes(read_messages(spark, tables_dir))


def parse_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records flattened into tick rows in one batch."""
    return msg.parse_flatten(read_messages(spark, tables_dir))


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that yield no tick."""
    return msg.malformed_messages(read_messages(spark, tables_dir))


def ticks_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows each topic record yields."""
    return msg.ticks_per_message(read_messages(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

# JSON whitespace (space, tab, line feed, carriage return) trimmed off bodies.
_WS = "' ' || chr(9) || chr(10) || chr(13)"

_ACCEPTED = (
    "(status IS NULL OR status BETWEEN 200 AND 299) "
    f"AND CASE WHEN json_valid(trim(body, {_WS})) THEN json_type(trim(body, {_WS})) = 'ARRAY' ELSE false END"
)

VALIDATE_RESPONSES_SQL = f"SELECT fetch_id, fetched_at, status, body FROM responses WHERE {_ACCEPTED}"

REJECTED_RESPONSES_SQL = f"""
SELECT fetch_id, fetched_at, status,
       CASE WHEN status IS NOT NULL AND status NOT BETWEEN 200 AND 299 THEN 'http_status' ELSE 'not_array' END
         AS reason
FROM responses WHERE NOT coalesce({_ACCEPTED}, false)
"""

POLL_OUTCOMES_SQL = f"""
SELECT make_timestamp((epoch_us(fetched_at) // 3600000000) * 3600000000) AS period_start,
       count(*) AS n_polls,
       count(*) FILTER (WHERE {_ACCEPTED}) AS n_accepted,
       count(*) FILTER (WHERE NOT coalesce({_ACCEPTED}, false)
                        AND status IS NOT NULL AND status NOT BETWEEN 200 AND 299) AS n_http_status,
       count(*) FILTER (WHERE NOT coalesce({_ACCEPTED}, false)
                        AND NOT (status IS NOT NULL AND status NOT BETWEEN 200 AND 299)) AS n_not_array,
       CAST(coalesce(sum(CASE WHEN {_ACCEPTED} THEN json_array_length(trim(body, {_WS})) END), 0) AS BIGINT) AS n_records
FROM responses GROUP BY 1
"""

RECORDS_PER_POLL_SQL = f"""
SELECT fetch_id, fetched_at, CAST(json_array_length(trim(body, {_WS})) AS INTEGER) AS n_records
FROM responses WHERE {_ACCEPTED}
"""


def coin_fields_sql(e: str, price_name: str = "current_price") -> str:
    """The eight typed coin fields of JSON element ``e``, by the feed's parse rules."""

    def text(k: str) -> str:
        return f"json_extract_string({e}, '$.{k}')"

    def number(k: str) -> str:
        return (
            f"CASE WHEN json_type({e}, '$.{k}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract({e}, '$.{k}') AS DOUBLE) END"
        )

    market_cap = (
        f"CASE WHEN json_type({e}, '$.market_cap') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({e}, '$.market_cap') AS BIGINT) END"
    )
    return ", ".join(
        [
            f"{text('id')} AS id",
            f"{text('symbol')} AS symbol",
            f"{number('current_price')} AS {price_name}",
            f"{market_cap} AS market_cap",
            f"{number('total_volume')} AS total_volume",
            f"{number('high_24h')} AS high_24h",
            f"{number('low_24h')} AS low_24h",
            f"{text('last_updated')} AS last_updated",
        ]
    )


_ELEMENTS = f"""
SELECT fetch_id, fetched_at, pos, json_extract(trim(body, {_WS}), '$[' || pos || ']') AS e
FROM (SELECT *, unnest(range(CASE WHEN {_ACCEPTED} THEN CAST(json_array_length(trim(body, {_WS})) AS BIGINT) ELSE 0 END))
        AS pos FROM responses) r
"""

WHITELIST_FIELDS_SQL = f"""
SELECT fetch_id, fetched_at, CAST(pos AS INTEGER) AS pos, {coin_fields_sql("e")} FROM ({_ELEMENTS}) x
"""

RESPONSES_TO_TICKS_SQL = f"""
SELECT strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS "timestamp", {coin_fields_sql("e", "price")}
FROM ({_ELEMENTS}) x
"""

_DECODED = 'SELECT topic, "partition", "offset", decode(value) AS v FROM messages'
_WELL_FORMED = (
    "CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN coalesce(json_type(v, '$.data') = 'ARRAY', false) "
    "ELSE false END"
)

TICKS_PER_MESSAGE_SQL = f"""
SELECT topic, "partition", "offset",
       CAST(CASE WHEN {_WELL_FORMED} THEN json_array_length(v, '$.data') ELSE 0 END AS INTEGER) AS n_ticks
FROM ({_DECODED}) d
"""

MALFORMED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset" FROM ({_DECODED}) d
WHERE NOT CASE WHEN {_WELL_FORMED} THEN json_array_length(v, '$.data') > 0 ELSE false END
"""

PARSE_FLATTEN_SQL = f"""
SELECT json_extract_string(v, '$.timestamp') AS "timestamp", {coin_fields_sql("e", "price")}
FROM (
  SELECT v, json_extract(v, '$.data[' || pos || ']') AS e
  FROM (SELECT v, unnest(range(CASE WHEN {_WELL_FORMED} THEN CAST(json_array_length(v, '$.data') AS BIGINT) ELSE 0 END))
          AS pos FROM ({_DECODED}) d) p
) x
"""
