"""Packing token sequences of many documents into windows of fixed length.

Each task packs its documents in blocks. Whole windows are cut from long
documents; what is left is balanced by multiway differencing (Karmarkar-Karp):
every piece starts as a partial partition that fills one of ``k`` windows, and
the two partitions with the largest imbalance are merged, fullest window with
emptiest, until one is left. The windows come out near-equal. What still lies
over the limit is cut off and moves to windows with room.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.tokenizing import PieceMemory, share_tokenizer, word_encoder
from tickmetrics.sources.tables import read_table

#: Windows that are balanced together.
BLOCK_WINDOWS = 512
#: A window count is given up when balancing leaves a window this far over the limit.
OVERHANG = 0.5

SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def balance(sizes: list[int], k: int) -> np.ndarray:
    """The window, from 0 to ``k - 1``, of each piece, such that window sums are near-equal."""
    if not sizes:
        return np.zeros(0, int)
    loads, merges, heap = {}, [], []
    for i, size in enumerate(sizes):
        load = np.zeros(k, np.int64)
        load[-1] = size
        loads[i] = load
        heap.append((-size, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = loads.pop(a) + loads.pop(b)[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        node = len(sizes) + len(merges)
        merges.append((a, b, order))
        loads[node] = total - total[0]
        heapq.heappush(heap, (int(total[0] - total[-1]), node))
    # Back from the last merge: which final window each partition's windows became.
    windows = {len(sizes) + len(merges) - 1: np.arange(k)}
    for node in range(len(merges) - 1, -1, -1):
        a, b, order = merges[node]
        final = np.empty(k, int)
        final[order] = windows.pop(len(sizes) + node)
        windows[a], windows[b] = final, final[::-1]
    return np.array([windows[i][-1] for i in range(len(sizes))])


def place(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of ``(piece, start, length)``, each at most ``capacity`` long."""
    windows, rest, starts = [], [], []
    for i, size in enumerate(sizes):
        whole = size // capacity
        windows += [[(i, j * capacity, capacity)] for j in range(whole)]
        if size % capacity:
            rest.append(i)
            starts.append(whole * capacity)
    left = [sizes[i] % capacity for i in rest]
    k = -(-sum(left) // capacity)
    if not k:
        return windows
    while True:
        chosen = balance(left, k)
        loads = np.bincount(chosen, left, k)
        if loads.max() <= capacity * (1 + OVERHANG) or k >= len(left):
            break
        k += 1
    packed: list[list[tuple[int, int, int]]] = [[] for _ in range(k)]
    for piece, start, size, window in zip(rest, starts, left, chosen):
        packed[window].append((piece, start, size))
    over = []
    for window in packed:
        extra = sum(p[2] for p in window) - capacity
        while extra > 0:
            piece, start, size = max(window, key=lambda p: p[2])
            cut = min(extra, size)
            window.remove((piece, start, size))
            if size > cut:
                window.append((piece, start, size - cut))
            over.append((piece, start + size - cut, cut))
            extra -= cut
    room = [(capacity - sum(p[2] for p in window), i) for i, window in enumerate(packed)]
    room = [[r, i] for r, i in sorted(room) if r]
    for piece, start, size in sorted(over, key=lambda p: -p[2]):
        while size:
            spot = next((r for r in room if r[0] >= size), room[-1])
            part = min(size, spot[0])
            packed[spot[1]].append((piece, start, part))
            start, size, spot[0] = start + part, size - part, spot[0] - part
            room = sorted(r for r in room if r[0])
    return windows + packed


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its token ids and where they lie.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document
    is its tokens, without added special ones, then ``end_id``; null and empty
    texts are that id alone. Every token lies in exactly one piece.
    ``token_ids`` holds little-endian unsigned 32-bit ids, ``start`` the
    document's tokens before the piece, ``offset`` the piece's place in its
    sequence. The tokenizer must never join text across white space.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        encoder, block, size = word_encoder(name), [], 0
        # Words are remembered for this task only, so that idle workers don't hold on to them.
        memory = PieceMemory(encoder.encode)

        def flush():
            nonlocal sequence
            rows = []
            for window in place([len(ids) // 4 for _, ids in block], capacity):
                offset = 0
                for piece, start, length in window:
                    doc_id, ids = block[piece]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, part, len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.record_batch(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])

        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                texts = [encoder.words(t or b"") for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
                known = memory.look_up(texts)
                for doc_id, pieces in zip(batch.column(0).to_pylist(), texts):
                    block.append((doc_id, b"".join(map(known.__getitem__, pieces)) + end))
                    size += len(block[-1][1]) // 4
                    if size >= BLOCK_WINDOWS * capacity:
                        yield from flush()
                        block, size = [], 0
        if block:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of ``word_bpe_49k.json``, with a checksum per piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
