"""Word and shingle hashes of many texts at once, with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Its 64-bit hash is a polynomial over per-byte random
codes, read off prefix sums, so a whole block of texts is hashed by a few
array operations. Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(BLOCK + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_block(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in at most ``BLOCK`` bytes."""
    up, down = _power_tables()
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _hash_long(text: bytes, codes: np.ndarray, fold_case: bool) -> np.ndarray:
    """Word hashes of a text of any length, a block at a time."""
    data, at, out = np.frombuffer(text, np.uint8), 0, []
    while at < len(data):
        end = min(len(data), at + BLOCK)
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word fills the block: hash it by itself, the same way wherever it stands
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
                word = text[at:end].lower() if fold_case else text[at:end]
                out.append(np.array([xxhash.xxh64_intdigest(word)], np.uint64))
                at = end
                continue
        out.append(_hash_block(data[at:end], codes)[0])
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def text_words(texts: Iterable[bytes | None], fold_case: bool = True) -> Iterator[tuple[int, np.ndarray]]:
    """``(index, word hashes)`` of each text in order; a null text has no words."""
    codes = _CODES[fold_case]
    group: list[bytes] = []
    first = size = 0

    def flush():
        if not group:
            return
        hashes, starts = _hash_block(np.frombuffer(b" ".join(group), np.uint8), codes)
        ends = np.cumsum([len(t) + 1 for t in group])
        bounds = np.searchsorted(starts, ends)
        low = 0
        for k, high in enumerate(bounds):
            yield first + k, hashes[low:high]
            low = high

    for i, text in enumerate(texts):
        text = text or b""
        if size + len(text) + 1 > BLOCK:
            yield from flush()
            group, first, size = [], i, 0
        if len(text) + 1 > BLOCK:
            yield i, _hash_long(text, codes, fold_case)
            first = i + 1
            continue
        group.append(text)
        size += len(text) + 1
    yield from flush()


def shingle_set(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of the ``k``-word shingles; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(k, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        total = total * np.uint64(_BASE) + words[j : len(words) - width + 1 + j]
        total ^= total >> np.uint64(29)
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
