"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts; a text that nobody confirmed may still be one.
So the classifier never learns from "clean" labels. It minimises the
non-negative positive-unlabelled risk: the unlabelled texts count as negatives,
the share of toxic ones among them (the class prior) is taken off again, and
where that would push the negative part below zero, it is raised instead of
fitted. Several numpy models learn in parallel, each from all confirmed texts
of the sample and its own part of the unlabelled ones, and are averaged.

A text's features are its words and their beginnings, hashed into a table of
fixed size, so words that share a stem with a toxic one count, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.wordhash import mix
from tickmetrics.sources.tables import read_table

#: Bits of a feature's number.
FEATURE_BITS = 20
#: Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6, 7, 8, 9, 10, 12)
#: Models that are averaged.
MODELS = 4
#: About how many confirmed toxic texts are learned from, and how many unlabelled ones by each model.
MOST_CONFIRMED, MOST_UNLABELLED = 5_000, 10_000
#: Features with a weight in each model, and the confirmed texts that one must be in.
MOST_FEATURES, LEAST_TEXTS = 4096, 5
#: Standard errors by which a feature's share among confirmed texts must stand out.
LEAST_EXCESS = 2
STEPS, RATE, SHRINK = 300, 0.05, 1e-4
#: Bytes of text read together.
BLOCK = 1 << 18

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words in ``data``, and the offset of the word that each comes from.

    Words are runs of letters, which all bytes above ASCII count as.
    """
    letter = _LETTER[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False])).view(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    folded = np.concatenate((_FOLD[data], np.zeros(max(BEGINNINGS), np.uint64)))
    total, found, at = np.ones(len(starts), np.uint64), [], []
    for n in range(1, max(BEGINNINGS) + 1):
        total = total * np.uint64(0x9E3779B97F4A7C15) + folded[starts + n - 1] + np.uint64(1)
        total ^= total >> np.uint64(29)
        whole = sizes == n
        found.append(total[whole] * np.uint64(3) + np.uint64(1))
        at.append(starts[whole])
        if n in BEGINNINGS:
            longer = sizes >= n
            found.append(total[longer])
            at.append(starts[longer])
    numbers = mix(np.concatenate(found)) >> np.uint64(64 - FEATURE_BITS)
    return numbers.astype(np.int64), np.concatenate(at)


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks of bounded size: the bytes, where each text ends in them, and its index."""
    parts, indexes, size = [], [], 0
    for i, text in enumerate(texts):
        text, at = text or b"", 0
        while at < len(text):
            end = min(len(text), at + BLOCK - size)
            # A long text is parted where a word ends, if one does.
            while end < len(text) and end > at and _LETTER[text[end]]:
                end -= 1
            if end == at:
                if not size:
                    end = min(len(text), at + BLOCK)
            if end > at:
                parts.append(text[at:end])
                indexes.append(i)
                size += end - at + 1
                at = end
            if size >= BLOCK or at < len(text):
                yield _joined(parts, indexes)
                parts, indexes, size = [], [], 0
    if parts:
        yield _joined(parts, indexes)


def _joined(parts: list[bytes], indexes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(b" ".join(parts), np.uint8), np.cumsum([len(p) + 1 for p in parts]), np.array(indexes)


def distinct_features(texts: list[bytes | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, feature)`` pairs, each once and in order; only features marked in ``wanted``, if given."""
    pairs = [np.zeros(0, np.int64)]
    for data, ends, indexes in _blocks(texts):
        numbers, at = _features(data)
        if wanted is not None:
            keep = wanted[numbers]
            numbers, at = numbers[keep], at[keep]
        owner = indexes[np.searchsorted(ends, at, side="right")]
        pairs.append(np.unique(owner << FEATURE_BITS | numbers))
    both = np.unique(np.concatenate(pairs))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias with the least non-negative positive-unlabelled risk.

    Each text is an array of its distinct features.
    """
    size = 1 << FEATURE_BITS
    n_p, n_u = len(confirmed), len(unlabelled)
    in_p = np.bincount(np.concatenate(confirmed), minlength=size)
    share_p, share_u = in_p / n_p, np.bincount(np.concatenate(unlabelled), minlength=size) / n_u
    # Features whose share among confirmed texts stands out most.
    spread = np.sqrt(np.maximum(share_u * (1 - share_u), 1 / n_u) / n_p)
    excess = np.where(in_p >= LEAST_TEXTS, np.abs(share_p - share_u) / spread, 0)
    chosen = np.argsort(-excess, kind="stable")[:MOST_FEATURES]
    chosen = chosen[excess[chosen] > LEAST_EXCESS]
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        col = column[np.concatenate(texts)]
        return row[col >= 0], col[col >= 0]

    (row_p, col_p), (row_u, col_u) = matrix(confirmed), matrix(unlabelled)
    weights = np.zeros(len(chosen) + 1)  # the last one is the bias
    weights[-1] = np.log(prior / (1 - prior))
    mean, square, late = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z_p = np.bincount(row_p, weights[col_p], n_p) + weights[-1]
        z_u = np.bincount(row_u, weights[col_u], n_u) + weights[-1]
        negative = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        as_positive, as_negative = -prior * _sigmoid(-z_p) / n_p, prior * _sigmoid(z_p) / n_p
        if negative >= 0:
            slope_p, slope_u = as_positive - as_negative, _sigmoid(z_u) / n_u
        else:  # the negative part can't really be below zero: climb back
            slope_p, slope_u = as_positive + as_negative, -_sigmoid(z_u) / n_u
        slope = SHRINK * weights
        slope[:-1] += np.bincount(col_p, slope_p[row_p], len(chosen)) + np.bincount(col_u, slope_u[row_u], len(chosen))
        slope[-1] = slope_p.sum() + slope_u.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        if step > STEPS // 2:  # the mean of the later steps lies nearer to the least risk than the last one
            late += weights / (STEPS - STEPS // 2)
    return chosen, late[:-1], float(late[-1])


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _about(rows: DataFrame, n: int, total: int, *key: str) -> DataFrame:
    """About ``n`` of ``total`` rows, chosen by a hash of ``key``; all, if they are fewer."""
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(steps)) < F.lit(min(steps, n * steps // max(total, 1))))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float] | None:
    """Weight of every feature number and the bias, learned from documents that aren't held out.

    None without confirmed toxic documents. The class prior is their share of
    the labelled ones.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("doc_id is not null")
    n_known, n_toxic = known.agg(F.count("*"), F.count(F.when(F.col("toxic") == 1, 1))).first()
    if not n_toxic:
        return None
    prior = min(n_toxic / n_known, 0.5)
    # The sample bounds how many ids there are to send to the scan.
    ids = F.broadcast(_about(known.where("toxic = 1"), MOST_CONFIRMED, n_toxic, "doc_id").select("doc_id"))
    free = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    confirmed = free.join(ids, "doc_id", "left_semi").select("text", F.lit(True).alias("confirmed"), F.lit(-1).alias("model"))
    unlabelled = _about(free, MODELS * MOST_UNLABELLED, free.count(), "doc_id", "text")
    part = F.pmod(F.xxhash64("text", "doc_id"), F.lit(MODELS)).cast("int")
    sample = confirmed.union(unlabelled.select("text", F.lit(False), part))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 200):
                batch = whole.slice(low, 200)
                owner, numbers = distinct_features(batch.column(0).cast(pa.large_binary()).to_pylist())
                cuts = np.searchsorted(owner, np.arange(1, len(batch)))
                features = [f.astype(np.int32).tobytes() for f in np.split(numbers, cuts)]
                yield pa.record_batch([pa.array(features, pa.binary()), *batch.columns[1:]], names=["features", "confirmed", "model"])

    rows = sample.mapInArrow(read, "features binary, confirmed boolean, model int")
    everywhere = F.sequence(F.lit(0), F.lit(MODELS - 1))
    models = F.explode(F.when(F.col("confirmed"), everywhere).otherwise(F.array("model")))
    rows = rows.select("features", "confirmed", models.alias("model"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(f, np.int32) for f in rows["features"]]
        confirmed = [t for t, c in zip(texts, rows["confirmed"]) if c]
        unlabelled = [t for t, c in zip(texts, rows["confirmed"]) if not c]
        if not confirmed or not unlabelled:
            return pd.DataFrame({"feature": [], "weight": []})
        features, weights, bias = fit(confirmed, unlabelled, prior)
        return pd.DataFrame({"feature": np.append(features, -1), "weight": np.append(weights, bias)})

    learned = rows.groupBy("model").applyInPandas(learn, "feature int, weight double").toPandas()
    n = (learned["feature"] == -1).sum()
    if not n:
        return None
    table = np.bincount(learned["feature"] + 1, learned["weight"], (1 << FEATURE_BITS) + 1) / n
    return table[1:].astype(np.float32), float(table[0])


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1: confirmed); other columns are ignored. ``score`` lies between
    0 and 1; ``predicted`` is 1 from ``threshold`` up. Null and empty texts have
    no features and get the score that comes without any. Labels of documents
    that are ``held_out`` are never used. Of several labels for an id the
    largest counts. Without confirmed toxic texts every score is 0.
    """
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    model = train(docs, labels)
    if model is None:
        return out.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        wanted = weights != 0
        for whole in batches:
            for low in range(0, len(whole), 1000):
                batch = whole.slice(low, 1000)
                owner, numbers = distinct_features(batch.column(2).cast(pa.large_binary()).to_pylist(), wanted)
                total = np.bincount(owner, weights[numbers], len(batch)) + bias
                yield pa.record_batch([*batch.columns[:2], pa.array(_sigmoid(total))], names=["doc_id", "held_out", "score"])

    scored = out.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the ``labels`` table."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
