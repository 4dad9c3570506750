"""Hard negatives for anchors among embeddings: close rows of other labels.

Every row is held against every anchor, in blocks, but not every inner product
is worked out. The anchors of a block hang on a spanning tree of short edges.
For a row ``x``, an anchor ``a`` and the anchor's parent ``p``, Cauchy-Schwarz
gives ``|x.a - x.p| <= |x| |a - p|``, so the score at the parent, give or take
the edge times the row's norm, bounds the score at the child. A row is scored
again only where those bounds reach a score that could still matter there;
elsewhere the bounds themselves go on down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.llm.tables import saved

#: About how many anchors are held against all rows together, and how many rows a task takes at once.
ANCHOR_BLOCK, ROW_BLOCK = 4096, 2048
NEVER = -(2.0**62)


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: rows with a label and a vector of finite components, in whole steps of ``1 / scale``."""
    good = F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(good).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), steps.alias("vector")
    )


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones are 0, further ones are cut."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    col = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[col < width], col[col < width]] = flat[col < width]
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parents and edge lengths of a minimum spanning tree; parents come first, the root has none (-1)."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    parent, nearest = np.full(n, -1), np.full(n, np.inf)
    left, order, at = np.ones(n, bool), [], 0
    for _ in range(n):
        order.append(at)
        left[at] = False
        distance = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(left, nearest, np.inf)))
    nearest[order[0]] = 0
    return np.array(order, int), parent, np.sqrt(np.maximum(nearest, 0))


class AnchorBlock:
    """Anchors on their spanning tree, ready to be held against rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order, self.parent, self.edge = spanning_tree(vectors)

    def scores(self, rows: np.ndarray, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor, row numbers, scores)`` for the rows that ``wanted(anchor)``, a lowest and a highest score, may hold.

        Scores are inner products of whole numbers, exact up to 2 ** 53.
        """
        norms = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9)
        low, high = {}, {}
        children = np.bincount(self.parent[self.parent >= 0], minlength=len(self.ids))
        for anchor in self.order.tolist():
            parent, (least, most) = int(self.parent[anchor]), wanted(anchor)
            if parent < 0:
                below, above = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
            else:
                reach = norms * (self.edge[anchor] * (1 + 1e-9)) + 1e-6
                below, above = low[parent] - reach, high[parent] + reach
                children[parent] -= 1
                if not children[parent]:
                    del low[parent], high[parent]
            may = np.flatnonzero((above >= least) & (below <= most)) if parent >= 0 else np.arange(len(rows))
            found = rows[may] @ self.vectors[anchor] if len(may) < len(rows) else rows @ self.vectors[anchor]
            below[may] = above[may] = found
            if children[anchor]:
                low[anchor], high[anchor] = below, above
            inside = (found >= least) & (found <= most)
            yield anchor, may[inside], found[inside]


def _row_blocks(batches: Iterator[pa.RecordBatch], width: int):
    """``(ids, labels, vectors)`` of the rows, at most ``ROW_BLOCK`` at a time, by rising id."""
    for whole in batches:
        for at in range(0, len(whole), ROW_BLOCK):
            batch = whole.slice(at, ROW_BLOCK)
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], batch.column(1).to_numpy()[order], _matrix(batch.column(2), width)[order]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id; all, if fewer."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= edge)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def _leaders(rows: DataFrame, block, width: int, k: int, same_label: bool, windows: dict[int, list[tuple]]) -> DataFrame:
    """``anchor, place, other, score``: each task's ``k`` best rows for every window of every anchor.

    ``windows`` maps an anchor to ``(lowest, highest)`` scores. Once a task has
    ``k`` rows for a window, only better ones can matter, so its lower end rises.
    """
    shared = rows.sparkSession.sparkContext.broadcast((block, windows))
    names = ["anchor", "place", "other", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, windows = shared.value
        held = {(a, w): (np.zeros(0), np.zeros(0, np.int64)) for a, spans in windows.items() for w in range(len(spans))}
        floor = {key: windows[key[0]][key[1]][0] for key in held}

        def wanted(anchor: int) -> tuple[float, float]:
            spans = windows.get(anchor, ())
            if not spans:
                return np.inf, -np.inf
            return min(floor[anchor, w] for w in range(len(spans))), max(high for _, high in spans)

        for ids, labels, vectors in _row_blocks(batches, width):
            for anchor, at, scores in block.scores(vectors, wanted):
                fits = (labels[at] == block.labels[anchor]) == same_label
                if same_label:
                    fits &= ids[at] != block.ids[anchor]
                at, scores = at[fits], scores[fits]
                if not len(at):
                    continue
                for w, (_, most) in enumerate(windows[anchor]):
                    inside = (scores >= floor[anchor, w]) & (scores <= most)
                    if inside.any():
                        old = held[anchor, w]
                        both = np.concatenate((old[0], scores[inside])), np.concatenate((old[1], ids[at[inside]]))
                        best = _best(*both, k)
                        held[anchor, w] = both[0][best], both[1][best]
                        if len(best) == k:
                            floor[anchor, w] = both[0][best[-1]]
        found = [(a, w, o, s) for (a, w), (scores, ids) in held.items() for s, o in zip(scores, ids)]
        for at in range(0, len(found), 10_000):
            columns = [pa.array(np.array(c, np.int64)) for c in zip(*found[at : at + 10_000])]
            yield pa.record_batch(columns, names=names)

    found = rows.mapInArrow(search, ", ".join(f"{n} long" for n in names))
    ranks = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; other columns are ignored. Scores
    are inner products of vectors in whole steps of ``1 / scale``. An anchor's
    positives are the highest scored other rows of its label. For each, the
    highest scored rows of other labels count whose score is between
    ``least_percent`` and ``most_percent`` of the positive's, so that they are
    hard but not likely to be positives themselves. Ties go to the smaller id.
    Rows without a label or a vector, or with a component that is null or not
    finite, take no part. Shorter vectors are filled up with zeros. Rows repeated
    under one id each count, but never as positives of that id. Anchors without
    positives, and positives without such rows, give no rows.
    """
    spark = rows.sparkSession
    ready = saved(usable(rows, scale), "vectors")
    anchors = ready.where(is_anchor)
    n_anchors, width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_blocks = -(-n_anchors // ANCHOR_BLOCK)
    spread = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(n_blocks, 1)))
    anchors = saved(anchors.withColumn("block", spread), "anchors")
    out = spark.createDataFrame([], ", ".join(f"{n} long" for n in (
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    for number in range(n_blocks):
        # One block of anchors at a time: its size is bounded, however many there are.
        table = anchors.where(F.col("block") == number).orderBy("vec_id", "label").toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = _matrix(table["vector"].combine_chunks(), width)
        block = AnchorBlock(ids, labels, vectors)
        everything = {a: [(NEVER, -NEVER)] for a in range(len(ids))}
        close = _leaders(ready, block, width, positives, True, everything).orderBy("anchor", "rank").collect()
        windows, pairs = {}, []
        for r in close:
            # Whole numbers: the ends of least_percent * p <= 100 * score <= most_percent * p.
            span = (-(-least_percent * r["score"] // 100), most_percent * r["score"] // 100)
            pairs.append((r["anchor"], len(windows.setdefault(r["anchor"], [])), int(ids[r["anchor"]]), r["other"], r["score"]))
            windows[r["anchor"]].append(span)
        if not pairs:
            continue
        named = spark.createDataFrame(pairs, "anchor long, place long, anchor_id long, positive_id long, positive_score long")
        found = _leaders(ready, block, width, negatives, False, windows).join(F.broadcast(named), ["anchor", "place"])
        found = found.select(
            "anchor_id", "positive_id", F.col("rank").cast("long").alias("rank"), F.col("other").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
        out = out.union(saved(found, "hard-negatives"))
    return out.withColumn("rank", F.col("rank").cast("int"))
