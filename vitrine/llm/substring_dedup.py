"""Removing passages that an earlier document already holds.

A repeat of ``window`` words in an earlier document covers at least one of
that document's non-overlapping blocks of ``(window + 1) // 2`` words whole.
So the blocks of every document are indexed as anchors and every rolling
window of block length probes them. Where a probe hits an anchor of another
document, the match is extended: all windows of ``window`` words around the hit are
compared in full across documents, and the words of those that also start in a
document with a smaller id are removed. Neighbouring windows join into maximal
repeats. No pairs of documents are formed, so a passage held by a third of the
corpus costs as much per copy as one held twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.gram_exchange import (NO_ID, PACKED, document_bucket, document_bucket_column, gathered, pack, unpack,
                                       width_of)
from vitrine.llm.word_hashes import Words, gram_hashes, positions_in_document, split_words, text_chunks

WINDOW_WORDS = 13
_PROBE = np.uint64((1 << 64) - (1 << 40) + (1 << 24) - 2)


def _probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling block hashes cut to bucket bits and 23 more, the lowest bit telling anchors."""
    grams, first = gram_hashes(words, block)
    return (grams & _PROBE), first


def _near(hit: np.ndarray, first: np.ndarray, starts: np.ndarray, reach: int) -> np.ndarray:
    """Which window ``starts`` have a hit block beginning at most ``reach`` words later."""
    hits = np.sort(first[hit])
    at = np.searchsorted(hits, starts)
    return (at < len(hits)) & (np.append(hits, np.iinfo(np.int64).max)[at] - starts <= reach)


def _by_document(keys: np.ndarray) -> dict[int, tuple[int, int]]:
    if not len(keys):
        return {}
    edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    return {int(keys[a]): (a, b) for a, b in zip(edges[:-1], edges[1:])}


def _members(words: Words, own: np.ndarray, grams: np.ndarray, first: np.ndarray,
             replies: tuple[np.ndarray, np.ndarray, dict]) -> np.ndarray:
    """Which grams were named in the reply to their own document."""
    _, values, spans = replies
    found = np.zeros(len(grams), dtype=bool)
    docs = words.docs[first]
    for doc in np.unique(docs):
        span = spans.get(int(own[doc]))
        if span:
            low, high = np.searchsorted(docs, [doc, doc + 1])
            found[low:high] = np.isin(grams[low:high], values[span[0]:span[1]])
    return found


def _replies(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, dict]:
    keys, values = unpack(table, width)
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order], _by_document(keys[order])


def repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents with their words and those to remove: ``doc_id, text, n_words, n_removed, kept_text``.

    Takes ``doc_id`` and ``text``; further columns are ignored. Words are runs
    of characters other than space and 0x09-0x0D. A NULL text has no words. A
    row with NULL ``doc_id`` counts as later than all others, and rows that
    share an id never remove words from each other. Windows are judged on the
    input, not on what is left. ``kept_text`` joins the kept words with one
    space.
    """
    block = (window + 1) // 2
    docs = docs.select("doc_id", "text")
    buckets, parts = width_of(docs, 16), width_of(docs, 4)

    def keyed(column: pa.Array) -> np.ndarray:
        return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)

    def send_blocks(batches):
        def found():
            for batch in batches:
                keys = keyed(batch.column(0))
                for start, data, offsets in text_chunks(batch.column(1)):
                    words = split_words(data, offsets)
                    grams, first = _probes(words, block)
                    anchor = positions_in_document(words)[first] % block == 0
                    yield keys[start + words.docs[first]], grams | anchor.astype(np.uint64)

        yield from gathered(found(), buckets, 3)

    def match_blocks(table):
        keys, grams = unpack(table, 3)
        bucket = np.uint64(table.column("bucket")[0].as_py())
        order = np.argsort(grams, kind="stable")
        keys, grams = keys[order], grams[order]
        block_of = grams >> np.uint64(1)
        begins = np.concatenate([[0], np.flatnonzero(block_of[1:] != block_of[:-1]) + 1])
        anchored = np.minimum.reduceat(np.where(grams & np.uint64(1), keys, NO_ID), begins)
        hit = np.repeat(anchored < np.maximum.reduceat(keys, begins), np.diff(np.append(begins, len(keys))))
        keys, values = keys[hit], (block_of[hit] << np.uint64(1)) | bucket << np.uint64(24)
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        return pa.Table.from_batches([pack(document_bucket(keys, parts), keys, values, 6)])

    def extend(texts, hits):
        replies = _replies(hits, 6)

        def found():
            keys = keyed(texts.column("doc_id").combine_chunks())
            for start, data, offsets in text_chunks(texts.column("text")):
                words = split_words(data, offsets)
                own = keys[start:start + len(offsets) - 1]
                grams, first = _probes(words, block)
                bucket = (grams >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
                short = grams & np.uint64((1 << 24) - 1) | bucket << np.uint64(24)
                hit = _members(words, own, short, first, replies)
                windows, starts = gram_hashes(words, window)
                near = _near(hit, first, starts, window - block)
                yield own[words.docs[starts[near]]], windows[near]

        batches = list(gathered(found(), buckets, 8)) if hits.num_rows and texts.num_rows else []
        return pa.Table.from_batches(batches or [pack(*[np.zeros(0, dtype=np.int64)] * 3, 8)])

    def first_holders(table):
        keys, windows = unpack(table, 8)
        order = np.lexsort((keys, windows))
        keys, windows = keys[order], windows[order]
        begins = np.concatenate([[0], np.flatnonzero(windows[1:] != windows[:-1]) + 1])
        later = keys > np.repeat(keys[begins], np.diff(np.append(begins, len(keys))))
        later[1:] &= (keys[1:] != keys[:-1]) | (windows[1:] != windows[:-1])
        keys, windows = keys[later], windows[later]
        order = np.argsort(keys, kind="stable")
        return pa.Table.from_batches([pack(document_bucket(keys[order], parts), keys[order], windows[order], 8)])

    def cut(texts, repeats):
        replies = _replies(repeats, 8)
        counts, removed, kept = [], [], []
        keys = keyed(texts.column("doc_id").combine_chunks()) if texts.num_rows else np.zeros(0, dtype=np.int64)
        for start, data, offsets in text_chunks(texts.column("text")) if texts.num_rows else ():
            words = split_words(data, offsets)
            own = keys[start:start + len(offsets) - 1]
            windows, starts = gram_hashes(words, window)
            gone = starts[_members(words, own, windows, starts, replies)]
            cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(cover, gone, 1)
            np.add.at(cover, gone + window, -1)
            keep = np.cumsum(cover[:-1]) == 0
            n_words = np.bincount(words.docs, minlength=len(own))
            n_kept = np.bincount(words.docs[keep], minlength=len(own))
            counts.append(n_words)
            removed.append(n_words - n_kept)
            kept.append(_joined(words, keep, n_kept))
        return pa.table({
            "doc_id": texts.column("doc_id"), "text": texts.column("text"),
            "n_words": pa.array(np.concatenate(counts or [[]]), pa.int64()),
            "n_removed": pa.array(np.concatenate(removed or [[]]), pa.int64()),
            "kept_text": pa.chunked_array(kept, pa.string())})

    part = document_bucket_column(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))), parts)
    texts = docs.withColumn("part", part).groupBy("part")
    hits = docs.mapInArrow(send_blocks, PACKED).groupBy("bucket").applyInArrow(match_blocks, PACKED)
    windows = texts.cogroup(hits.groupBy("bucket")).applyInArrow(extend, PACKED)
    repeats = windows.groupBy("bucket").applyInArrow(first_holders, PACKED)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(repeats.groupBy("bucket")).applyInArrow(
        cut, f"doc_id {id_type}, text string, n_words long, n_removed long, kept_text string")


def _joined(words: Words, keep: np.ndarray, n_kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined with one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    lengths = ends - starts + 1
    total = int(lengths.sum())
    out = np.full(total, 0x20, dtype=np.uint8)
    begins = np.cumsum(lengths) - lengths
    source = np.arange(total) + np.repeat(starts - begins, lengths)
    inside = np.ones(total, dtype=bool)
    inside[begins + lengths - 1] = False
    out[inside] = words.data[source[inside]]
    last = np.cumsum(n_kept)
    stops = np.concatenate([[0], np.cumsum(lengths)])[last]
    offsets = np.concatenate([[0], stops])
    trailing = stops[n_kept > 0] - 1
    solid = np.ones(total, dtype=bool)
    solid[trailing] = False
    drops = np.concatenate([[0], np.cumsum(n_kept > 0)])
    return pa.StringArray.from_buffers(len(n_kept), pa.py_buffer((offsets - drops).astype(np.int32)),
                                       pa.py_buffer(out[solid]))
