"""Vectorised word and n-gram hashing over Arrow string columns.

Words are runs of bytes other than space and the control characters 0x09 to
0x0D, so they can be found in UTF-8 without decoding. All functions work on
whole arrays: there is no Python object per word. Hashes are 64 bits wide and
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PLAIN = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], np.uint8(0x20), _LOWER)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


@dataclass
class Words:
    """The words of some documents: hash, owning document and byte span in ``data``."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers[base]
    while len(table) < size:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents of about ``chunk_bytes``: first document, their bytes, their offsets.

    A longer document makes a run of its own; nulls have no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters_only: bool = False) -> Words:
    """Hash every word of the documents whose bytes lie in ``data`` between ``offsets``.

    ``lower`` turns A-Z to lower case; ``letters_only`` does too and reads ASCII punctuation as spaces.
    """
    if lower or letters_only:
        data = (_PLAIN if letters_only else _LOWER)[data]
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    starts_here[touching] = True
    ends_here[touching] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, max(size, 1))[:size], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power_table(_INVERSE, size + 1)[starts]
    docs = np.searchsorted(offsets, starts, side="right") - 1
    return Words(mix(raw + (ends - starts).astype(np.uint64)), docs, starts, ends, data)


def gram_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within one document, and the index of its first word."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total += words.hashes[k:k + count] * np.uint64(pow(_INVERSE, 2 * k + 3, 1 << 64))
    first = np.flatnonzero(words.docs[:count] == words.docs[width - 1:])
    return mix(total[first]), first


def positions_in_document(words: Words) -> np.ndarray:
    """Each word's index within its own document."""
    index = np.arange(len(words.docs))
    new = np.ones(len(index), dtype=bool)
    new[1:] = words.docs[1:] != words.docs[:-1]
    return index - np.maximum.accumulate(np.where(new, index, 0))


def shingle_sets(words: Words, width: int, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles per document, ordered by document and hash.

    A document with fewer words has its whole sequence as its only shingle;
    one without words has none.
    """
    grams, first = gram_hashes(words, width)
    docs = words.docs[first]
    counts = np.bincount(words.docs, minlength=documents)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        begins = np.concatenate([[0], np.cumsum(counts)])[short]
        whole = counts[short].astype(np.uint64)
        for k in range(width - 1):
            there = counts[short] > k
            at = np.minimum(begins + k, len(words.hashes) - 1)
            whole = mix(whole * np.uint64(_BASE) + np.where(there, words.hashes[at], np.uint64(k)))
        grams, docs = np.concatenate([grams, whole]), np.concatenate([docs, short])
    order = np.lexsort((grams, docs))
    grams, docs = grams[order], docs[order]
    keep = np.ones(len(grams), dtype=bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (docs[1:] != docs[:-1])
    return grams[keep], docs[keep]
