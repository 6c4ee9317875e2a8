"""Encoding texts with a byte-level BPE tokenizer, each distinct word once per process.

Byte-level tokenizers of this kind never merge across the border between a
word and the space before the next one, so a text's ids are the ids of its
words in a row. Words repeat far more often than texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_GAP = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\x1c-\x1f"
_JOINED_GAPS = re.compile(f"[{_GAP}](?:[{_GAP}]|\\Z)")
_OTHER_START = re.compile(f"\\Z|(?!\n)[{_GAP}]")
#: ASCII punctuation but the apostrophe, which may belong to the letters after it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
GENERATION_WORDS = 700_000
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on.
BYTE_LETTERS = dict(zip([*_PRINTED, *sorted({*range(256)} - {*_PRINTED})], map(chr, [*_PRINTED, *range(256, 324)])))


def ship_file(spark: SparkSession, path: str) -> str:
    """Make a vocabulary file available to every executor; returns the name to find it by."""
    from pathlib import PurePosixPath

    spark.sparkContext.addFile(path)
    return PurePosixPath(path).name


class _JoinedGaps(Exception):
    """A word cannot be encoded apart from its neighbours."""


class _Words(dict):
    """Ids of words by word; one that is missing is learnt when it is looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self._learn = learn

    def __missing__(self, word: str) -> bytes:
        code = self[word] = self._learn(word)
        return code


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Words are cached in two generations of bounded size: when the young one is
    full it replaces the old one, and words met again move back to the young.
    A text in which several white-space characters meet is encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        self._young, self._old = _Words(self._learn), {}
        self._newline = self._whole("\n")
        self._marks = lru_cache(maxsize=1 << 12)(self._whole)

    def __call__(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")
        end = self._newline if words and words[-1] == "\n" else b""
        if end:
            words.pop()
        if len(self._young) > GENERATION_WORDS:
            self._old, self._young = self._young, _Words(self._learn)
        start = self._young.get(" " + first)
        if start is None and text[:1] != " " and not _JOINED_GAPS.search(first):
            start = self._young[" " + first] = self._whole(first)
        if start is None:
            return self._whole(text)
        try:
            return start + b"".join(map(self._young.__getitem__, words)) + end
        except _JoinedGaps:
            return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _letters(self, word: str, before: str = "") -> bytes:
        """Ids of a run of letters after ``before``, which is spelled in byte letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self._tokenize(before + word)]).tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of ``word`` with the space or line break before it."""
        code = self._old.get(word)
        if code is not None:
            return code
        stem = word.rstrip(_MARKS)
        marks = word[len(stem):]
        if stem.isalpha():
            code = marks and (self._young.get(stem) or self._old.get(stem)) or self._letters(stem, BYTE_LETTERS[0x20])
        elif stem[:1] == "\n" and stem[1:].isalpha():
            code = self._newline + self._letters(stem[1:])
        elif _JOINED_GAPS.search(word) or _OTHER_START.match(word):
            raise _JoinedGaps
        else:
            return self._whole(word if word[0] == "\n" else " " + word)
        return code + self._marks(marks) if marks else code


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoder(name: str) -> WordEncoder:
    """The encoder of a shipped vocabulary file, kept for later tasks of the same process."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _encoder(SparkFiles.get(name))
