"""Token-id files of length-delimited binary records with a separate offset index.

A data file is a row of records: the payload's length (8 bytes, little-endian),
the masked CRC-32 of those 8 bytes, the payload, and the masked CRC-32 of the
payload. A payload holds a flag for a missing document id, the id, the bytes
per token (2 or 4) and the tokens. The index file beside it has 16 bytes for
each record, its offset and the number of tokens before it, so any record can
be read by itself and in any order. ``manifest`` is a Parquet table with one row for
each file, in the order of the document ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.token_bytes import encoder, ship_file

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?qB")
_INDEX = np.dtype([("offset", "<u8"), ("start", "<u8")])
WRITE_BYTES = 1 << 20
_MANIFEST = "part long, file string, records long, tokens long"


def masked_check(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum of data holding checksums stays meaningful."""
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, the payload, its checksum."""
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _CHECK.pack(masked_check(length)), payload, _CHECK.pack(masked_check(payload))])


def unframe(data: memoryview, at: int) -> tuple[bytes, int]:
    """The payload of the record at ``at`` and the place of the next; ``ValueError`` if it is damaged."""
    length = bytes(data[at:at + 8])
    if len(length) < 8 or masked_check(length) != _CHECK.unpack_from(data, at + 8)[0]:
        raise ValueError(f"damaged record length at {at}")
    end = at + 12 + _LENGTH.unpack(length)[0]
    payload = bytes(data[at + 12:end])
    if len(data) < end + 4 or masked_check(payload) != _CHECK.unpack_from(data, end)[0]:
        raise ValueError(f"damaged record at {at}")
    return payload, end + 4


def to_payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    return _HEAD.pack(doc_id is None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()


def from_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    missing, doc_id, width = _HEAD.unpack_from(payload)
    return None if missing else doc_id, np.frombuffer(payload, f"<u{width}", offset=_HEAD.size).astype("<u4")


def write_token_records(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the texts of ``docs`` and write them below ``path``, in ascending order of ``doc_id``.

    Takes ``doc_id`` and ``text``; further columns are ignored. ``end_id`` ends
    every document, so a NULL or empty text is a record of one token. Rows with
    NULL ids come first. ``path`` must be new and reachable by all executors
    (a local or shared folder, or an object store or HDFS address). Each task
    attempt writes files of its own; only the finished ones enter the manifest.
    """
    name = ship_file(spark, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(name), np.array([end_id], dtype="<u4").tobytes()
        part = TaskContext.get().partitionId()
        store, folder = FileSystem.from_uri(path)
        file = f"part-{part:05d}-{uuid.uuid4().hex[:8]}"
        offset, tokens, index = 0, 0, []
        with store.open_output_stream(f"{folder}/{file}.records", buffer_size=WRITE_BYTES) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode(text.as_py() or "") + end, dtype="<u4")
                    record = frame(to_payload(doc_id, ids))
                    index.append((offset, tokens))
                    offset, tokens = offset + len(record), tokens + len(ids)
                    out.write(record)
        with store.open_output_stream(f"{folder}/{file}.index") as out:
            out.write(np.array([*index, (offset, tokens)], dtype=_INDEX).tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "file": file, "records": len(index), "tokens": tokens}])

    store, folder = FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.crc32(F.encode("text", "UTF-8")))
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")


def read_token_records(spark: SparkSession, path: str, block_records: int = 2048, seed: int | None = None) -> DataFrame:
    """The records below ``path``: ``doc_id, start, ids`` (little-endian unsigned 32-bit integers).

    ``start`` counts the tokens of all records before this one. Files are read
    in blocks of ``block_records``, each found through the index, so one file can
    keep many tasks busy. With ``seed``, blocks and the records within them come in a
    shuffled order. A damaged record raises an error.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    base = "sum(tokens) over (order by part) - tokens as base"
    blocks = (manifest.where("records > 0").selectExpr("file", "records", base)
              .select("file", "base", F.explode(F.sequence(F.lit(0).cast("long"), F.col("records") - 1,
                                                           F.lit(block_records).cast("long"))).alias("first")))
    count = max(1, manifest.agg(F.sum(F.ceil(F.col("records") / block_records))).first()[0] or 1)
    blocks = blocks.repartition(min(count, 10_000), F.xxhash64("file", "first", F.lit(seed or 0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{folder}/{row['file']}.index") as source:
                source.seek(row["first"] * _INDEX.itemsize)
                index = np.frombuffer(source.read((block_records + 1) * _INDEX.itemsize), dtype=_INDEX)
            low = int(index["offset"][0])
            with store.open_input_file(f"{folder}/{row['file']}.records") as source:
                source.seek(low)
                data = memoryview(source.read(int(index["offset"][-1]) - low))
            order = np.arange(len(index) - 1)
            if seed is not None:
                np.random.default_rng([seed, row["first"]]).shuffle(order)
            out: tuple[list, list, list] = ([], [], [])
            for k in order:
                doc_id, ids = from_payload(unframe(data, int(index["offset"][k]) - low)[0])
                for column, value in zip(out, (doc_id, row["base"] + int(index["start"][k]), ids.tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return blocks.mapInArrow(read, "doc_id long, start long, ids binary")
