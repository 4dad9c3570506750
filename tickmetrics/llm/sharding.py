"""Shards of equal size that each hold every source in its share of the corpus.

Rows are shuffled within their source by a seeded hash and ranked; ordering all
rows by rank over source size interleaves the sources in proportion, and equal
cuts of that order are the shards. Ranks are exact without sorting a source in
one task: rows are dealt into about ``sqrt(n)`` hash buckets, buckets are
counted, and a row's rank is its place in its bucket after all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.llm.tables import saved
from tickmetrics.sources.tables import read_table

#: Values of the shuffle hash that buckets divide.
SPREAD = 1 << 40


def _ranked(rows: DataFrame, key: list[str], part: Column, order: list, rank: str, total: int | None = None):
    """Add ``rank``, from 0, and the group size ``n_<rank>`` within ``key``; without a key, that is ``total``.

    ``part`` in [0, 1) must grow with ``order``; it says which bucket a row is in.
    """
    group = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in key]
    names = [f"_{k}" for k in key]
    placed = rows.select("*", *group)
    if names:
        placed = placed.join(placed.groupBy(*names).agg(F.count("*").alias(f"n_{rank}")), names)
    else:
        placed = placed.withColumn(f"n_{rank}", F.lit(total).cast("long"))
    bucket = F.floor(part * F.ceil(F.sqrt(f"n_{rank}")))
    placed = saved(placed.withColumn("_bucket", bucket), "shard-rows")
    counts = placed.groupBy(*names, "_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*names).orderBy("_bucket")) - F.col("_rows")
    starts = counts.select(*names, "_bucket", before.alias("_before"))
    at = F.row_number().over(Window.partitionBy(*names, "_bucket").orderBy(*order)) - 1
    return (
        placed.withColumn("_at", at)
        .join(starts, [*names, "_bucket"])
        .withColumn(rank, F.col("_before") + F.col("_at"))
        .drop(*names, "_bucket", "_before", "_at")
    )


def proportional_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the place within the shard.

    ``rows`` needs ``doc_id`` and ``source``. Shards differ by at most one row,
    and each holds every source's share to within a row or so. A null source
    is a source of its own, together with the empty one. Equal rows get slots
    of their own. Fewer rows than shards leave the last shards empty.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    shuffled = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SPREAD))
    rows = rows.select(*columns, shuffled.alias("_hash"))
    ranked = _ranked(rows, ["source"], F.col("_hash") / SPREAD, ["_hash", "doc_id"], "_rank")
    share = (F.col("_rank") + 0.5) / F.col("n__rank")
    ranked = ranked.withColumn("_share", share).drop("_rank", "n__rank")
    placed = _ranked(ranked, [], F.col("_share"), ["_share", "source", "_hash", "doc_id"], "_place", rows.count())
    # Whole-number arithmetic, so that cuts are exact at any size.
    shard = F.expr(f"(_place * {n_shards}) div n__place")
    first = F.expr(f"(shard * n__place + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).select(
        *columns, F.col("shard").cast("int").alias("shard"), "slot"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table in 16 shards of equal row counts and equal source mixture."""
    docs = read_table(spark, tables_dir, "documents")
    slim = docs.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return proportional_shards(slim, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
