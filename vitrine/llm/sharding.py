"""Sharding by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key among ``shards``.

    Adding a shard moves a key only to the new one, and about one key in
    ``shards + 1``. There is no ring or table: each key jumps forward from shard
    to shard, driven by its own random sequence, until it would leave the range.
    """
    state = keys.astype(np.uint64)
    shard, jump = np.zeros(len(state), dtype=np.int64), np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * ((1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    Takes ``doc_id`` and ``text``; further columns are ignored. The shard
    depends on ``doc_id`` and the shard count alone (``law`` is ``key``); a
    NULL id counts as -1. ``grown_shard`` is the shard among one more. ``size``
    is the text's UTF-8 length plus one, NULL counting as empty. ``slot``
    numbers a shard's documents from 0 in the order of a hash of the id. It is
    counted block by block, so no task sorts a whole shard.
    """
    @F.pandas_udf("shard int, grown int")
    def place(ids: pd.Series) -> pd.DataFrame:
        keys = ids.fillna(-1).to_numpy(dtype=np.int64)
        return pd.DataFrame({"shard": jump_hash(keys, shards), "grown": jump_hash(keys, shards + 1)})

    text = F.coalesce(F.col("text"), F.lit(""))
    placed = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
              .withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")))
              .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)).cast("int")))
    placed = placed.withColumn("to", place("key"))
    counts = placed.groupBy("to.shard", "block").count()
    before = counts.selectExpr("shard", "block", "sum(count) over (partition by shard order by block) - count as base")
    slots = placed.selectExpr("*", "to.shard as shard").selectExpr(
        "*", "row_number() over (partition by shard, block order by doc_id, text_crc32, size) - 1 as place")
    return (slots.join(F.broadcast(before), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("base") + F.col("place")).cast("long").alias("slot"), F.col("to.grown").alias("grown_shard")))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` with all columns to ``path``, one folder ``shard=k`` for each shard."""
    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(ids.fillna(-1).to_numpy(dtype=np.int64), shards))

    (docs.withColumn("shard", place(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long"))))
     .write.partitionBy("shard").parquet(path))
