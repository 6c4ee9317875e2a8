"""Packing token sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import stored
from vitrine.llm.token_bytes import encoder, ship_file

SEQUENCE_TOKENS = 2048
PACK_PIECES = 50_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, keeping the squared counts of open gaps smallest.

    Each piece goes where the sum of squares of the numbers of open sequences
    per remaining gap becomes smallest, a new sequence being one of the
    choices; the fullest sequence wins ties. No gap size piles up, so later
    pieces find a fitting one. The longer half of the pieces comes first, by
    falling length, then the shorter half as given.
    """
    order = np.argsort(-lengths, kind="stable")
    order = np.concatenate([order[:len(order) // 2], np.sort(order[len(order) // 2:])])
    open_gaps = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    place, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for piece in order:
        size = int(lengths[piece])
        cost = np.where(open_gaps[size:] > 0, 2 * (open_gaps[:capacity + 1 - size] - open_gaps[size:]) + 2, len(lengths) * 4)
        cost[0] -= open_gaps[size] > 0
        cost[-1] = 2 * open_gaps[capacity - size] + 1 if size < capacity else 0
        gap = size + int(np.argmin(cost))
        if gap == capacity:
            sequence, used = used, used + 1
        else:
            sequence = waiting[gap].pop()
            open_gaps[gap] -= 1
        place[piece], offset[piece] = sequence, capacity - gap
        if gap > size:
            waiting[gap - size].append(sequence)
            open_gaps[gap - size] += 1
    return place, offset


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Takes ``doc_id`` and ``text``; further columns are ignored. A document is
    the ids of its text (NULL counts as empty) and ``end_id``. One longer than
    ``capacity`` is cut into full pieces after a first one that takes the rest.
    Pieces are dealt by hash to groups of about ``PACK_PIECES``, each packed
    by one task with ``pack_lengths``; only lengths travel, not tokens.
    ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    """
    name = ship_file(spark, tokenizer_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(name), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                stops = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                for piece, (low, high) in enumerate(zip([0, *stops], stops)):
                    rows.append((row, piece, low, high - low, zlib.crc32(ids[4 * low:4 * high])))
            row, piece, start, length, check = (np.array(c, dtype=np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, check))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "doc_id", "piece", "ids_crc32"], kind="stable")
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["part"].to_numpy(dtype=np.int64) << 32 | sequence, offset=offset)[columns]

    pieces = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    table = stored(spark, docs.select("doc_id", "text").mapInArrow(cut, pieces), "pieces")
    groups = max(1, -(-table.count() // PACK_PIECES))
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (table.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(groups)))
            .groupBy("part").applyInPandas(pack, f"{pieces}, sequence_id long, offset long"))
