"""Near-duplicate vectors: sign hashing in several tables, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, stored

COSINE = 0.98
MISS_RATE = 1e-5
BLOCK_VECTORS = 4096
SEED = 20


def hash_plan(vectors: int, cosine: float = COSINE, miss_rate: float = MISS_RATE) -> tuple[int, int]:
    """Bits per table and number of tables for so many vectors.

    Bits grow with the logarithm of the count, so that unrelated vectors rarely
    share a bucket. Two vectors at the lowest linked ``cosine`` share a bit with probability
    1 - angle / pi; there are as many tables as it takes to miss them in all of
    them less often than ``miss_rate``.
    """
    bits = max(8, math.ceil(math.log2(max(vectors, 2))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log(1 - together))


def linked_vectors(vectors: np.ndarray, codes: np.ndarray, table: int, sides: np.ndarray | None,
                   cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Which unit vectors of one bucket link, and each one's smallest reachable member.

    A pair counts only in the first table in which its codes agree, so that
    every table may report it without counting it twice.
    """
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if sides is not None:
        linked &= sides[:, None] != sides
    first = linked
    for earlier in range(table if linked.any() else 0):
        first = first & (codes[:, None, earlier] != codes[None, :, earlier])
    label = np.arange(len(vectors))
    while True:
        low = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        low = low[low]
        if (low == label).all():
            return first, label
        label = low


def similar_vectors(spark: SparkSession, table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    Takes ``vec_id``, ``embedding`` and ``label``; further columns are ignored.
    Two vectors link when their labels are equal and not NULL and their cosine
    in double precision is at least ``cosine``; vectors of different lengths never do. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable over links,
    and ``kept`` marks the vector of that id. Vectors that are NULL, zero or
    hold NULL or non-finite components link with nothing. Rows that repeat an id are vectors of
    their own.

    Equal vectors are compared once, with their number. A bucket shared by
    very many vectors is cut into blocks that meet pairwise in separate tasks,
    and tasks return counts and one tie for each vector, never pairs.
    """
    table = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
              & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    table = table.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    distinct = (table.where("node is not null").groupBy("node")
                .agg(F.first("vector").alias("vector"), F.first("label").alias("label"), F.count("*").alias("copies")))
    count = table.count()
    bits, tables = hash_plan(count, cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pydict()
            codes, units = [], []
            for vector in rows["vector"]:
                size = len(vector)
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, size]).standard_normal((tables * bits, size))
                unit = np.array(vector) / np.abs(vector).max()
                unit /= np.sqrt((unit * unit).sum())
                signs = (planes[size] @ unit > 0).reshape(tables, bits)
                codes.append(signs @ (1 << np.arange(bits)))
                units.append(unit.tobytes())
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node"), "label": batch.column("label"), "copies": batch.column("copies"),
                "size": pa.array([len(v) for v in rows["vector"]], pa.int32()),
                "unit": pa.array(units, pa.binary()), "codes": pa.array(codes, pa.list_(pa.int64()))})

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("cell", "low", "high", "node")])
        unit = np.stack([rows.column(c).to_numpy() for c in ("cell", "low", "high")])
        node, copies, block, hashed = (rows.column(c).to_numpy() for c in ("node", "copies", "block", "hashed"))
        cuts = np.concatenate([[0], np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(axis=0)) + 1, [len(node)]])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(node[:0], node[:0], copies[:0])]
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = rows.slice(low, high - low)
            units = [np.frombuffer(u) for u in part.column("unit").to_pylist()]
            if high - low < 2:
                continue
            sides = block[low:high] if unit[1, low] != unit[2, low] else None
            first, label = linked_vectors(np.stack(units), np.stack(part.column("codes").to_numpy()), hashed[low], sides, cosine)
            some = np.flatnonzero(first.any(axis=1) | (label != np.arange(len(label))))
            found.append((node[low:high][some], node[low:high][label[some]], (first[some] @ copies[low:high])))
        return pa.table(dict(zip(("a", "b", "links"), map(np.concatenate, zip(*found)))))

    label_type = table.schema["label"].dataType.simpleString()
    signed = stored(spark, distinct.mapInArrow(
        sign, f"node long, label {label_type}, copies long, size int, unit binary, codes array<long>"), "signed-vectors")
    cells = (signed.select("node", "label", "size", F.posexplode("codes").alias("hashed", "code"))
             .select("node", "hashed", F.xxhash64("label", "size", "hashed", "code").alias("cell")))
    crowded = (cells.groupBy("cell").count().where("count > 1")
               .select("cell", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    bins = max(16, count * tables // 100_000)
    units = (cells.join(crowded, "cell")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "cell", "hashed", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .join(signed.select("node", "copies", "unit", "codes"), "node")
             .withColumn("bin", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(bins))))
    found = stored(spark, units.groupBy("bin").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(spark, found.select("a", "b"))

    named = (table.select("vec_id", "node").join(signed.select("node", "copies"), "node", "left")
             .join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first_ids = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (named.join(first_ids, "component", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
