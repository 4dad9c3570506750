"""Tokenizer files in tasks: loading them once per worker and remembering frequent words.

Texts repeat their words far more often than tokenizers can remember, so each
worker keeps the results of the word pieces it met last, up to a fixed size.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

#: Bytes that a worker spends on remembered word pieces, and what a piece takes beside its own two values.
MEMORY_BYTES, ENTRY_BYTES = 64 << 20, 100
#: Words that are encoded as one text.
TOGETHER = 16
#: The marks behind a letter or digit that end a word.
_MARK = rb"[!-/:-@\[-`{-~]"
_LAST_MARKS = re.compile(_MARK + rb"(?<=[A-Za-z0-9].)" + _MARK + rb"*+(?=[\x09-\x0d ]|\Z)")


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def load_tokenizer(name: str) -> Tokenizer:
    """The shared tokenizer ``name`` in this worker, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceMemory:
    """What ``measure(pieces)`` maps the pieces of a list to, remembered over calls.

    Pieces are kept in two halves. When the younger one is full, it becomes the
    older one, whose pieces are lost unless they were met again meanwhile.
    """

    def __init__(self, measure: Callable[[list[bytes]], dict]):
        self.measure = measure
        self.known, self.older, self.size = {}, {}, 0

    def _add(self, found: dict) -> None:
        self.known.update(found)
        self.size += ENTRY_BYTES * len(found) + sum(map(sys.getsizeof, chain(found, found.values())))

    def look_up(self, texts: list[list[bytes]]) -> dict:
        """A mapping that holds every piece of ``texts``."""
        if self.size > MEMORY_BYTES // 2:
            self.known, self.older, self.size = {}, self.known, 0
        new = set(chain.from_iterable(texts)).difference(self.known)
        self._add({p: self.older[p] for p in new if p in self.older})
        new = list(new.difference(self.known))
        for i in range(0, len(new), 10_000):
            some = new[i : i + 10_000]
            self._add(self.measure(some))
        return self.known


class JoinedWords:
    """Encodes words some at a time with an added token between them, which takes less time than one by one."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # No word holds a line feed.
        tokenizer.add_special_tokens([AddedToken("\n", normalized=False, special=True)])
        self.between = tokenizer.token_to_id("\n")
        self.alike = self._together(["a", "a"]) == self._alone(["a", "a"])

    def _alone(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _together(self, words: list[str]) -> list[bytes]:
        groups = ["\n".join(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        found = []
        for encoding in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            found += encoding.ids
            found.append(self.between)
        ids = np.array(found, "<u4")
        ends, ids = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
        return [ids[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        found = self._together(words) if self.alike else []
        # An added token of the tokenizer may take the white space around it, and with it a word's end.
        return found if len(found) == len(words) else self._alone(words)


class WordEncoder:
    """Token ids of the words of texts, for tokenizers that never join text across white space.

    Where the tokenizer always parts letters and digits from the marks behind
    them, a word is looked up without its last marks, so that ``word``,
    ``word,`` and ``word!`` are encoded once. Where it leaves runs of the letters
    A to Z whole, such words go straight to its model.
    """

    def __init__(self, name: str):
        # Not the one that others share, since it gets a token more.
        tokenizer = load_tokenizer.__wrapped__(name)
        added = tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content.encode() for t in added]
        normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

        def parts(text: str) -> list[str]:
            return [p for p, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        self.parts_marks = self.plain = False
        if splitter and not any(t.normalized for t in added):
            marks = {m: parts(m) for m in punctuation}
            words = {w: parts(w) for c in ascii_letters + digits for w in (c, f"a.{c}")}
            self.parts_marks = all(parts(w + m) == words[w] + marks[m] for w in words for m in marks)
            self.fold = str.lower if parts("A") == ["a"] else str
            pairs = (a + b for a in ascii_letters for b in ascii_letters)
            self.plain = all(parts(p) == [self.fold(p)] for p in pairs) and not any(map(bytes.isalpha, self.added))
        self.of_letters = JoinedWords(Tokenizer(tokenizer.model)) if self.plain else None
        self.of_any = JoinedWords(tokenizer)

    def words(self, text: bytes) -> list[bytes]:
        """The pieces of ``text`` whose ids, put together, are those of the text."""
        if self.parts_marks and not any(t in text for t in self.added):
            text = _LAST_MARKS.sub(rb" \g<0>", text)
        return text.split()

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        found = {}
        if self.plain:
            # For bytes, only A to Z and a to z are letters.
            letters = [w for w in words if w.isalpha()]
            found = dict(zip(letters, self.of_letters.encode([self.fold(w.decode()) for w in letters])))
            words = [w for w in words if w not in found]
        found.update(zip(words, self.of_any.encode([w.decode() for w in words])))
        return found


@lru_cache(maxsize=1)
def word_encoder(name: str) -> WordEncoder:
    """The encoder of the shared tokenizer ``name`` in this worker."""
    return WordEncoder(name)
