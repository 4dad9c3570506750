"""Benchmark passages inside documents, found by spaced seeds.

A seed is a mask over consecutive words; only the positions it marks are
hashed, so a passage still hits when words at the other positions were
replaced. Seeds of the documents are first held against a filter of fixed size
made from the benchmark's seeds; what passes is joined to them exactly, and the
words around each hit are compared before it counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.wordhash import mix, text_words
from tickmetrics.sources.tables import read_table

#: Word positions that count. Whichever quarter of an item's words is replaced,
#: one of these masks fits somewhere without touching a replaced word: the first
#: ones in items of 10 to 24 words, the others in items of 5 to 9.
SEEDS = ("110111", "111000101", "11010011", "110100011", "11111")
SHORT_SEEDS = ("1111", "11011", "10111", "11101", "1100011")
SHORT_WORDS = 9
#: Items of fewer words say too little to be looked for.
LEAST_WORDS = 5
#: Items up to this length are compared as a whole.
WHOLE_WORDS = 24
#: Words kept before and from the start of a hit: a whole item, or more words than such an item has.
BEFORE, AFTER = 20, 25
#: In longer items, the words before and from the start of a hit that are compared, and how many there must be.
NEAR_BEFORE, NEAR_AFTER, NEAR_WORDS = 5, 15, 15
#: The share of the compared words that must be equal.
EQUAL = 0.75
#: The filter has 2 ** FILTER_BITS places, whatever the size of the benchmark.
FILTER_BITS = 23

_MASKS = [np.flatnonzero([c == "1" for c in seed]) for seed in (*SEEDS, *SHORT_SEEDS)]
_HITS = "id long, seed long, at long, around array<long>"


def _seed_hashes(words: np.ndarray, number: int) -> np.ndarray:
    """The hash of mask ``number`` at every place where it fits."""
    mask = _MASKS[number]
    n = len(words) - int(mask[-1])
    total = np.full(max(n, 0), number + 1, np.uint64)
    for j in mask if n > 0 else ():
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
        total ^= total >> np.uint64(31)
    return mix(total)


def _places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter places of each seed."""
    shift = np.uint64(64 - FILTER_BITS)
    return (seeds >> shift).astype(np.int64), ((seeds << np.uint64(FILTER_BITS)) >> shift).astype(np.int64)


def _find_seeds(rows: DataFrame, wanted) -> DataFrame:
    """``id, seed, at, around`` for the seeds of ``(id, text)`` rows.

    ``wanted`` is a broadcast filter and whether there are short items, or None
    for the benchmark itself, whose every item gives the seeds for its length.
    """
    long_masks, short_masks = range(len(SEEDS)), range(len(SEEDS), len(_MASKS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            table, any_short = wanted.value
        for whole in batches:
            for low in range(0, len(whole), 1000):
                batch = whole.slice(low, 1000)
                ids, out = batch.column(0).to_pylist(), ([], [], [], [])
                for i, words in text_words(batch.column(1).cast(pa.large_binary()).to_pylist()):
                    if wanted is not None:
                        masks = (*long_masks, *short_masks) if any_short else long_masks
                    elif len(words) < LEAST_WORDS:
                        continue
                    else:
                        masks = short_masks if len(words) <= SHORT_WORDS else long_masks
                    padded = None
                    for number in masks:
                        seeds = _seed_hashes(words, number)
                        at = np.arange(len(seeds))
                        if wanted is not None:
                            one, two = _places(seeds)
                            at = np.flatnonzero(table[one])
                            at = at[table[two[at]]]
                        if not len(at):
                            continue
                        if padded is None:
                            padded = np.concatenate((np.zeros(BEFORE, np.uint64), words, np.zeros(AFTER, np.uint64)))
                            padded = padded.view(np.int64)
                        out[0].extend([ids[i]] * len(at))
                        out[1].append(seeds[at].view(np.int64))
                        out[2].append(at)
                        out[3].extend(padded[p : p + BEFORE + AFTER] for p in at)
                if out[0]:
                    yield pa.record_batch(
                        [
                            pa.array(out[0], pa.int64()), pa.array(np.concatenate(out[1])),
                            pa.array(np.concatenate(out[2])), pa.array(out[3], pa.list_(pa.int64())),
                        ],
                        names=["id", "seed", "at", "around"],
                    )

    return rows.mapInArrow(scan, _HITS)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, at, equal_share``: the benchmark items that documents hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A document holds an item of up to 24
    words when at least three quarters of them stand there, each in its place;
    no such item is missed. It also holds an item when three quarters of the 15
    to 20 words around a common seed are the same. Words are runs of
    non-whitespace with A-Z in lower case. ``at`` is the word at which the best
    common seed begins. Items under five words and null texts match nothing.
    """
    spark = docs.sparkSession
    items = _find_seeds(benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null"), None)
    items = items.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("item_around")).distinct()
    # Distinct filter places are at most as many as the filter has, for a benchmark of any size.
    mask = (1 << FILTER_BITS) - 1
    one = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    two = F.shiftrightunsigned("seed", 64 - 2 * FILTER_BITS).bitwiseAND(F.lit(mask))
    places = items.select(F.explode(F.array(one, two)).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)
    table = np.zeros(1 << FILTER_BITS, bool)
    table[places] = True
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    short = benchmark.where(words.between(LEAST_WORDS, SHORT_WORDS))
    wanted = spark.sparkContext.broadcast((table, not short.isEmpty()))

    hits = _find_seeds(docs.select("doc_id", "text"), wanted).withColumnRenamed("id", "doc_id")
    same = F.zip_with("item_around", "around", lambda a, b: F.when(a != 0, (a == b).cast("int")))
    near = F.slice("same", BEFORE - NEAR_BEFORE + 1, NEAR_BEFORE + NEAR_AFTER)

    def share(pairs: Column, enough: Callable[[Column], Column]) -> Column:
        known = F.filter(pairs, lambda x: x.isNotNull())
        return F.when(enough(F.size(known)), F.aggregate(known, F.lit(0), lambda n, x: n + x) / F.size(known))

    whole = share(F.col("same"), lambda n: n <= WHOLE_WORDS)
    best = hits.join(items, "seed").withColumn("same", same)
    best = best.withColumn("share", F.greatest(whole, share(near, lambda n: n >= NEAR_WORDS)))
    best = best.where(F.col("share") >= EQUAL)
    return best.groupBy("doc_id", "item_id").agg(
        F.min_by("at", F.struct(-F.col("share"), "at")).alias("at"), F.max("share").alias("equal_share")
    )


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table, with the passage."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
