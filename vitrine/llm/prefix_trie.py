"""The prefix trie of conversations: which of them begin with the same turns, and what sharing that saves.

Turns become fixed-size ids that stand side by side in a row for each
conversation, and one ROLLUP over these columns groups all prefixes together.
Conversations with more turns than columns go on in a further block of columns,
grouped by the node that they reached, as long as they share it with another
conversation: one that is alone stays alone, so the rest of its path is known. A second
ROLLUP over the shared nodes sums whole subtrees. There are as many blocks as
the longest shared beginning needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.components import stored

BLOCK_TURNS = 6
RANGE_BITS = 16
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long")
MEMBER_SCHEMA = "conv_id long, depth long, member long"


def _turn_id() -> F.Column:
    """Twelve bytes of a digest of role and text, then the text's length in four."""
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return F.unhex(F.concat(F.substring(F.sha2(said, 256), 1, 24), F.lpad(F.hex(F.length("text")), 8, "0")))


def _turn_blocks(turns: DataFrame, width: int) -> DataFrame:
    """``conv_id, turns, block, t1 ... t<width>``: each conversation's number of turns and their ids, row by row."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "id")
    ids = (turns.where("conv_id is not null")
           .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
           .select("conv_id", "turn", _turn_id().alias("id"))
           .select("conv_id", "id", (F.row_number().over(order) - 1).alias("place"), F.count("*").over(whole).alias("turns")))
    return ids.groupBy("conv_id", "turns", F.floor(F.col("place") / width).cast("int").alias("block")).agg(
        *(F.max(F.when(F.col("place") % width == k, F.col("id"))).alias(f"t{k + 1}") for k in range(width)))


def _rolled_up(spark: SparkSession, rows: DataFrame, width: int, sums: str) -> DataFrame:
    """``start``, ``path`` (the ids of its turns since ``start``) and the ``sums`` of every prefix in ``rows``."""
    columns = [f"t{k + 1}" for k in range(width)]
    grouped = spark.sql(f"SELECT start, array_compact(array({', '.join(columns)})) AS path, "
                        f"{width} - bit_count(grouping_id()) AS level, {sums} "
                        f"FROM {{rows}} GROUP BY start, ROLLUP ({', '.join(columns)})", rows=rows)
    # Rows with fewer turns than the level has columns repeat a shorter prefix.
    return grouped.where(F.size("path") == F.col("level")).drop("level")


def _last_length() -> F.Column:
    """The length of the last text of ``path``, taken from its id."""
    return F.coalesce(F.conv(F.hex(F.substring(F.try_element_at("path", F.lit(-1)), 13, 4)), 16, 10).cast("long"), F.lit(0))


def _with_parents(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """The nodes below a shared one, with its ``conv_id`` in ``parent_conv_id``."""
    first = nodes.where(F.size("path") == 1).withColumn("parent_conv_id", F.col("start"))
    above = shared.where(F.size("path") > 0).select("start", F.col("path").alias("above"),
                                                    F.col("conv_id").alias("parent_conv_id"))
    later = nodes.where(F.size("path") > 1).withColumn("above", F.expr("slice(path, 1, size(path) - 1)"))
    return first.unionByName(later.join(above, ["start", "above"]).drop("above"))


def _subtrees(spark: SparkSession, blocks: list[DataFrame], width: int) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens`` of the shared nodes, from the last block of columns to the first."""
    found, below = [], None
    for nodes in reversed(blocks):
        if below is not None:
            nodes = (nodes.join(below, (F.size("path") == width) & (F.col("conv_id") == F.col("from")), "left")
                     .withColumn("leaves", F.col("leaves") + F.coalesce("n_leaves", F.lit(0)))
                     .withColumn("saved", F.col("saved") + F.coalesce("saved_tokens", F.lit(0)))
                     .drop("from", "n_leaves", "saved_tokens"))
        spread = nodes.select("start", "leaves", "saved", *(F.get("path", F.lit(k)).alias(f"t{k + 1}") for k in range(width)))
        sums = stored(spark, _rolled_up(spark, spread, width, "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens"), "subtrees")
        found.append(nodes.join(sums, ["start", "path"]).select("conv_id", "depth", "n_leaves", "saved_tokens"))
        below = sums.where(F.size("path") == 0).select(F.col("start").alias("from"), "n_leaves", "saved_tokens")
    return reduce(DataFrame.unionByName, found)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                width: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns follow each other by ``turn``, NULL
    first, and those of equal number in a fixed order. A NULL role or text is the same as an empty one, repeated
    rows are further turns, and rows without ``conv_id`` are left out. ``conversations`` may name in its ``conv_id``
    conversations that have no turns.

    A node is a sequence of first turns, known by its length ``depth`` and the smallest conversation that begins with
    it, ``conv_id``. Its further columns are the parent's ``conv_id`` (NULL for the root), the conversations that
    begin with it, its children, the childless nodes of its subtree, and the characters that need to be read only
    once when the turns of its subtree are shared. The second table has a row ``conv_id, depth, member`` for each
    conversation. Without conversations both are empty.
    """
    blocks = stored(spark, _turn_blocks(turns, width), "turn-blocks")
    active = blocks.where("block = 0").select("conv_id", "turns")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        active = named.join(active, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.lit(0)))
    root = active.agg(F.min("conv_id")).first()[0]
    if root is None:
        return spark.createDataFrame([], NODE_SCHEMA), spark.createDataFrame([], MEMBER_SCHEMA)
    active = active.withColumn("start", F.lit(root).cast("long"))
    shared_blocks, children, ends, block = [], [], [], 0
    while True:
        rows = active.join(blocks.where(F.col("block") == block).drop("turns", "block"), "conv_id", "left")
        nodes = stored(spark, _rolled_up(spark, rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs, max(turns) AS turns")
                       .withColumn("depth", F.size("path") + F.lit(block * width).cast("long")), "prefixes")
        shared = nodes.where("n_convs > 1" + ("" if block else " or depth = 0"))
        shared_blocks.append(shared.where((F.size("path") > 0) | (F.col("depth") == 0)))
        children.append(_with_parents(nodes, shared))
        path = F.array_compact(F.array(*(f"t{k + 1}" for k in range(width))))
        reached = stored(spark, rows.select("conv_id", "turns", "start", path.alias("path")).join(
            shared.select("start", "path", F.col("conv_id").alias("node")), ["start", "path"], "left")
            .select("conv_id", "turns", "node"), "reached")
        goes_on = F.col("node").isNotNull() & (F.col("turns") > (block + 1) * width)
        ends.append(reached.where(~goes_on).select(F.coalesce("node", "conv_id").alias("conv_id"),
                                                   F.col("turns").alias("depth"), F.col("conv_id").alias("member")))
        active = reached.where(goes_on).select("conv_id", "turns", F.col("node").alias("start"))
        if active.isEmpty():
            break
        block += 1
    children = stored(spark, reduce(DataFrame.unionByName, children).drop("start", "path"), "children")
    kids = children.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    kids = stored(spark, kids.join(reduce(DataFrame.unionByName, shared_blocks).select("conv_id", "depth"),
                                   ["conv_id", "depth"]), "kids")
    own = [b.join(kids, ["conv_id", "depth"], "left")
           .withColumn("leaves", F.coalesce("lone", (F.col("turns") == F.col("depth")).cast("long")))
           .withColumn("saved", (F.col("n_convs") - 1) * _last_length())
           .select("start", "path", "conv_id", "depth", "leaves", "saved") for b in shared_blocks]
    parents = children.where("n_convs > 1").select("conv_id", "depth", "parent_conv_id")
    key = ["conv_id", "depth"]
    together = (reduce(DataFrame.unionByName, shared_blocks).select(*key, "n_convs").join(parents, key, "left")
                .join(kids.drop("lone"), key, "left").join(_subtrees(spark, own, width), key)
                .withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    alone = (children.where("n_convs = 1")
             .withColumn("below", F.explode(F.sequence("depth", "turns")))
             .select("conv_id", F.col("below").alias("depth"),
                     F.when(F.col("below") == F.col("depth"), F.col("parent_conv_id")).otherwise(F.col("conv_id"))
                     .alias("parent_conv_id"), "n_convs", (F.col("below") < F.col("turns")).cast("long").alias("n_children"),
                     F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")))
    columns = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return together.select(columns).unionByName(alone.select(columns)), reduce(DataFrame.unionByName, ends)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with equal ``conv_id, depth``, fed piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if (conv, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "depth": pa.int64(), "digest": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], names=list(types))


def member_digests(members: DataFrame) -> DataFrame:
    """``conv_id, depth, digest``: SHA-256 of the comma-joined ascending members that end at each node.

    The ids are joined within ranges of bounded size first. A node's pieces are then hashed one after
    another and never held together.
    """
    pieces = (members.groupBy("conv_id", "depth", F.shiftright("member", RANGE_BITS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))
    pieces = (pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
              .select("conv_id", "depth", "ids"))
    return pieces.mapInArrow(_hash_lists, "conv_id long, depth long, digest string")
