"""Exact token counts of texts of any length under a byte-level BPE tokenizer.

Tokens never cross the start of a space that a visible character follows, so
texts are counted by such pieces, which workers remember. A huge text is not
encoded whole: overlapping chunks are encoded with offsets and spliced where
both sides start a word at the same place. From a common start on, the split
into words depends only on what follows, so such a boundary is stable unless
it lies at the end of the left chunk, where the text was cut. If an overlap
holds no common boundary, it is widened until it does.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickmetrics.llm.tokenizing import PieceMemory, load_tokenizer, share_tokenizer
from tickmetrics.sources.tables import read_table

#: Characters of a chunk and of the first overlap.
CHUNK, OVERLAP = 16_384, 256
#: Counted for a space before white space: where those words part depends on both, so the text is encoded whole.
UNSURE = -(1 << 50)


def _word_starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> tuple[dict[int, int], int]:
    """Word starts in ``text[begin:end]`` with the number of tokens before each, and the number of all tokens."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    starts, previous, covered = {}, None, 0
    for i, (word, (low, high)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        # Offsets leave out a word's leading space; the word starts where the last one ended.
        if word is None or word != previous:
            starts[begin + covered] = i
        previous, covered = word, max(covered, high)
    return starts, len(encoding.ids)


def count_long_text(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from overlapping chunks spliced at common word starts."""
    special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    begin, end = 0, min(len(text), chunk)
    starts, total = _word_starts(tokenizer, text, begin, end)
    counted = 0  # tokens before the current chunk's first counted word, less those it has before that word
    while end < len(text):
        width = overlap
        while True:
            low = max(begin, end - width)
            high = min(len(text), low + max(chunk, 2 * width))
            after, after_total = _word_starts(tokenizer, text, low, high)
            # The cut may have split the left chunk's last word or a special token there.
            last = max(starts)
            common = [p for p in after if p in starts and p < last and p + special <= end]
            if common and (splice := max(common)) > low or low == begin:
                break
            width *= 2
        if not common or low == begin:
            # One word fills the overlap: start over from the left chunk's own start, with a longer chunk.
            end = min(len(text), begin + 2 * (end - begin))
            starts, total = _word_starts(tokenizer, text, begin, end)
            continue
        counted += starts[splice] - after[splice]
        begin, end, starts, total = low, high, after, after_total
    return counted + total


@lru_cache(maxsize=2)
def _memories(name: str) -> tuple[PieceMemory, PieceMemory]:
    tokenizer = load_tokenizer(name)

    def first(pieces: list[bytes]) -> dict[bytes, int]:
        return dict(zip(pieces, map(len, tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False))))

    def later(pieces: list[bytes]) -> dict[bytes, int]:
        return {p: UNSURE if len(p) == 1 or p.decode()[1].isspace() else n for p, n in first(pieces).items()}

    return PieceMemory(first), PieceMemory(later)


def _count_batch(name: str, texts: list[bytes], long_text: int) -> list[int]:
    tokenizer = load_tokenizer(name)
    first, later = _memories(name)
    # A piece is a space and what follows up to the next one; the first piece has no space.
    short = [t.split(b" ") if len(t) <= long_text else [] for t in texts]
    spaced = [[b" " + w for w in pieces[1:]] for pieces in short]
    heads = first.look_up([pieces[:1] for pieces in short])
    tails = later.look_up(spaced)
    counts = []
    for text, pieces, rest in zip(texts, short, spaced):
        n = heads[pieces[0]] + sum(map(tails.__getitem__, rest)) if pieces else UNSURE
        counts.append(n if n >= 0 else count_long_text(tokenizer, text.decode()))
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, long_text: int = 4 * CHUNK) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Counts equal
    those of encoding the whole text without added special tokens; special
    strings inside a text count as the tokenizer's special tokens. Null and
    empty texts have 0 tokens. Texts over ``long_text`` bytes go by chunks.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
                sizes, counts = list(map(len, texts)), _count_batch(name, texts, long_text)
                over = [n > limit for n in counts]
                yield pa.record_batch(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(over, pa.bool_())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
