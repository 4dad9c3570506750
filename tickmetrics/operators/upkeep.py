"""Keeping a tick table whole and tidy: missing rows, copies, days, and the way back to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.timeparse import parse_poll_time
from tickmetrics.functions.wire import encode_envelope
from tickmetrics.schemas import COIN_FIELDS, TICK_COLUMNS
from tickmetrics.session import kept

#: Coins that a poll asks for, and so the most that an envelope holds.
PAGE_SIZE = 20
#: Rows of one timestamp that are numbered in one task.
RUN_ROWS = 100_000


def missing_ticks(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``expected`` that ``stored`` lacks, as often as it lacks them.

    Rows are the same when all nine tick columns are: text exactly, NULL equal
    to NULL and NaN to NaN. Copies are counted per task before they move, so a
    row that fills much of both tables costs no more than any other.
    """
    return expected.select(*TICK_COLUMNS).exceptAll(stored.select(*TICK_COLUMNS))


def dated_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a usable time, each once: ``dt``, the typed ``timestamp`` and the other columns as stored."""
    time = parse_poll_time("timestamp", ticks.schema["timestamp"].dataType).cast("timestamp_ntz")
    typed = ticks.select(time.alias("timestamp"), *TICK_COLUMNS[1:]).where(F.col("timestamp").isNotNull()).distinct()
    return typed.select(F.to_date("timestamp").alias("dt"), *TICK_COLUMNS)


def undated_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose time is missing or no date, unchanged and every copy."""
    return ticks.where(parse_poll_time("timestamp", ticks.schema["timestamp"].dataType).isNull()).select(*TICK_COLUMNS)


def envelope_records(ticks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Keyless topic records (``key, value``) whose envelopes hold exactly the rows of ``ticks``.

    Rows of one timestamp text (NULL is one) fill envelopes of ``page_size``
    coins; at most one per timestamp holds fewer. A timestamp may have any share
    of the rows: they are numbered in runs of bounded size, and each run starts
    where the runs before it end.
    """
    # Kept first, so that rows have the same numbers in both passes.
    rows = kept(ticks.select(*TICK_COLUMNS).withColumn("_n", F.monotonically_increasing_id()), "refill")
    rows = rows.withColumn("_run", F.expr(f"_n div {RUN_ROWS}"))
    runs = rows.groupBy("timestamp", "_run").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("timestamp").orderBy("_run")) - F.col("_rows")
    starts = runs.select(F.col("timestamp").alias("_time"), F.col("_run").alias("_of"), before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("timestamp", "_run").orderBy("_n")) - 1
    numbered = rows.withColumn("_place", place).join(
        starts, F.col("timestamp").eqNullSafe(F.col("_time")) & (F.col("_run") == F.col("_of"))
    )
    coin = F.struct(*[F.col("price" if f == "current_price" else f).alias(f) for f in COIN_FIELDS])
    page = F.floor((F.col("_before") + F.col("_place")) / page_size)
    envelopes = numbered.groupBy("timestamp", page.alias("_page")).agg(F.collect_list(coin).alias("data"))
    return envelopes.select(
        F.lit(None).cast("binary").alias("key"), encode_envelope(F.col("timestamp"), F.col("data")).alias("value")
    )


def regrouped_envelopes(coins: DataFrame) -> DataFrame:
    """``fetch_id, timestamp, data``: whitelisted coin rows put back into one envelope per response.

    ``coins`` has the columns of ``whitelist_fields``; ``pos`` gives the order. A
    response landed several times has its rows repeated, and gets an envelope
    for each landing. Responses without coins have no rows and so no envelope.
    """
    coin = F.struct(*[F.col(f) for f in COIN_FIELDS])
    # Copies of a response repeat every position equally often; the n-th copy of each makes the n-th envelope.
    copy = F.row_number().over(Window.partitionBy("fetch_id", "fetched_at", "pos").orderBy(coin))
    grouped = coins.withColumn("_copy", copy).groupBy("fetch_id", "fetched_at", "_copy").agg(
        F.array_sort(F.collect_list(F.struct("pos", coin.alias("coin")))).alias("_data")
    )
    stamp = F.substring(F.col("fetched_at").cast("timestamp_ntz").cast("string"), 1, 19)
    return grouped.select("fetch_id", stamp.alias("timestamp"), F.col("_data.coin").alias("data"))
