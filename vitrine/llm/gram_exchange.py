"""Sending many small hashes between Spark tasks in packed rows.

Comparing n-grams across a corpus moves one hash for nearly every word. One
row per hash would cost several times the hash itself, so tasks pack the
hashes bound for one bucket into a row: the documents that hold them, how many
each holds, and the values at a fixed width. Spark groups the rows by bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, docs binary, runs binary, grams binary"
NO_ID = np.iinfo(np.int64).max
_SCHEMA = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("runs", pa.binary()), ("grams", pa.binary())])


def width_of(df: DataFrame, per_partition: int) -> int:
    """A bucket count that grows with the input, ``per_partition`` for each of its scan partitions."""
    return max(16, per_partition * df.rdd.getNumPartitions())


def gram_bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, taken from its high bits."""
    return ((grams >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)


def document_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each document key; ``document_bucket_column`` gives the same one in Spark."""
    return np.mod(keys, buckets).astype(np.int32)


def document_bucket_column(key, buckets: int):
    return F.pmod(key, F.lit(buckets).cast("long")).cast("int")


def pack(bucket: np.ndarray, keys: np.ndarray, grams: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per bucket with the low ``width`` bytes of its ``grams`` and the document keys they belong to."""
    order = np.argsort(bucket, kind="stable")
    bucket, keys = bucket[order], keys[order]
    grams = grams[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]]) if len(bucket) else [0]
    columns: tuple[list, list, list, list] = ([], [], [], [])
    for low, high in zip(edges[:-1], edges[1:]):
        own = keys[low:high]
        runs = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])
        docs = own[runs[:-1]]
        columns[0].append(int(bucket[low]))
        columns[1].append(np.diff(docs, prepend=np.int64(0)).astype("<i8").tobytes())
        columns[2].append(np.diff(runs).astype("<u4").tobytes())
        columns[3].append(grams[low:high].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def unpack(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The document keys and hashes packed in ``rows``."""
    keys, grams = [np.zeros(0, dtype=np.int64)], [np.zeros((0, width), dtype=np.uint8)]
    for docs, runs, packed in zip(*(rows.column(c).to_pylist() for c in ("docs", "runs", "grams"))):
        keys.append(np.repeat(np.cumsum(np.frombuffer(docs, dtype="<i8")), np.frombuffer(runs, dtype="<u4")))
        grams.append(np.frombuffer(packed, dtype=np.uint8).reshape(-1, width))
    short = np.concatenate(grams)
    full = np.zeros((len(short), 8), dtype=np.uint8)
    full[:, :width] = short
    return np.concatenate(keys), full.view("<u8").ravel().astype(np.uint64)


def gathered(parts: Iterable[tuple[np.ndarray, np.ndarray]], buckets: int, width: int,
             limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Pack a stream of (document keys, hashes), about ``limit`` hashes at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0

    def flush() -> pa.RecordBatch:
        keys, grams = (np.concatenate(x) for x in zip(*held))
        return pack(gram_bucket(grams, buckets), keys, grams, width)

    for keys, grams in parts:
        held.append((keys, grams))
        count += len(grams)
        if count >= limit:
            yield flush()
            held, count = [], 0
    if count:
        yield flush()
