"""Grouping documents whose word shingles overlap, found through count vectors.

1. Every distinct shingle is hashed. Of each set the half with the smallest
   hashes is sent out to learn which of them occur in several documents. Linked sets
   have a good part of these in common, so a document that shares fewer
   cannot have a partner and leaves here.
2. Among the rest, sets are gathered into clusters around shingles they share, without
   forming pairs. Each shared shingle is named after the first document that holds it.
   Linked sets share many, and so several of one name, whereas chance agreements each
   have another name. Only shingles whose name a set holds several times gather it, the most
   frequent ones left out, so that neither chance nor common passages chain
   unrelated clusters into one as the corpus grows.
3. In a cluster, shingles are hashed into groups and each set becomes a point
   of counts per group. A packed R-tree holds the points. No overlap exceeds the summed
   minima of two points' coordinates, nor those of a point and a box's upper
   corner, so whole branches drop out. Surviving pairs are verified on the sets.

Large clusters are cut into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, stored, with_row_keys, without_row_keys
from vitrine.llm.gram_exchange import (NO_ID, PACKED, document_bucket, document_bucket_column, gathered, gram_bucket,
                                       pack, unpack, width_of)
from vitrine.llm.word_hashes import shingle_sets, split_words, text_chunks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
GROUPS = 32
FAN_OUT = 16
BLOCK_SHINGLES = 1 << 20
MASK = (1 << 32) - 1
SAME_NAME = 4


def least_overlap(size, percent: int):
    """The fewest shingles that a set of ``size`` has in common with any set it links to."""
    return -(-percent * size // 100)


def sent_and_shared(size, percent: int):
    """How many of a set's smallest hashes to compare, and how many of them a linked set also sends.

    Two sets with ``c`` common hashes have the first ``k`` of these among their
    smallest ``size - c + k``. ``k`` grows with the size, and a linked set is no
    smaller than the overlap, so the ``k`` of that size is common to both.
    """
    def depth(n):
        return np.maximum(least_overlap(n, percent) // 3, 1)

    least = least_overlap(size, percent)
    return size - least + depth(size), depth(least)


def telling(names: np.ndarray, enough: int) -> np.ndarray:
    """Which of a set's shared shingles to gather it around, given their names, rarest shingle first.

    Any linked set holds at least ``enough`` of these shingles. As long as fewer remain when every
    name counts less than ``times``, some name occurs ``times`` among the common ones, and only
    shingles of such names are needed. The highest such number of two sets serves both.
    At ``SAME_NAME`` the most frequent shingles are left out as well, as far as ``enough`` allows.
    """
    _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
    for times in range(SAME_NAME, 0, -1):
        spare = enough - 1 - int(np.minimum(counts, times - 1).sum())
        if spare >= 0:
            break
    kept = np.arange(len(names)) < len(names) - (spare if times == SAME_NAME else 0)
    return kept & (np.bincount(which[kept], minlength=len(counts)) >= times)[which]


class CountTree:
    """A packed R-tree over count vectors; ``order`` lists its points leaf by leaf."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        spread = counts[:, np.argsort(-counts.var(axis=0))[:2]]
        slab = np.argsort(np.argsort(sizes, kind="stable")) // (FAN_OUT * FAN_OUT)
        self.order = np.lexsort((spread[:, 1], spread[:, 0], slab))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FAN_OUT:
            corner, least = self.levels[-1]
            cuts = np.arange(0, len(least), FAN_OUT)
            self.levels.append((np.maximum.reduceat(corner, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points, as places in ``order``, that could reach ``percent`` similarity with ``point``."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corner, least = self.levels[depth]
            overlap = np.minimum(corner[at], point).sum(axis=1)
            at = at[(100 + percent) * overlap >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return at


def linking_pairs(shingles: np.ndarray, ends: np.ndarray, percent: int,
                  sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets that reach ``percent`` similarity and together connect all sets that do.

    Set ``i`` holds ``shingles[ends[i - 1]:ends[i]]``. A pair whose sets are
    already connected is left out. With ``sides``, only pairs across sides count.
    """
    begins = np.concatenate([[0], ends[:-1]])
    sizes = ends - begins
    owner = np.repeat(np.arange(len(ends)), sizes)
    counts = np.bincount(owner * GROUPS + (shingles % np.uint64(GROUPS)).astype(np.int64),
                         minlength=len(ends) * GROUPS).reshape(-1, GROUPS)
    tree = CountTree(counts, sizes)
    values, dense = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)
    label, pairs = np.arange(len(ends)), []
    for place, one in enumerate(tree.order):
        others = tree.order[[p for p in tree.search(counts[one], sizes[one], percent) if p > place]]
        others = others[label[others] != label[one]]
        if sides is not None:
            others = others[sides[others] != sides[one]]
        if not len(others):
            continue
        own = dense[begins[one]:ends[one]]
        marked[own] = True
        lengths = sizes[others]
        cuts = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(begins[others] - cuts, lengths)
        shared = np.add.reduceat(marked[dense[at]], cuts, dtype=np.int64)
        marked[own] = False
        for other in others[100 * shared >= percent * (sizes[one] + lengths - shared)]:
            if label[other] != label[one]:
                label[label == label[other]] = label[one]
                pairs.append((int(one), int(other)))
    return pairs


def shingle_groups(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS,
                   percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of documents chained by similar shingle sets: ``doc_id, n_shingles, component_id``.

    Takes ``doc_id`` and ``text``; further columns are ignored. A-Z are
    lower-cased; words are runs of characters other than space and 0x09-0x0D.
    A set holds the distinct runs of ``width`` words, or the whole sequence of
    a shorter text. Two documents link when their intersection holds at least
    ``percent`` of their union. ``component_id`` is the smallest ``doc_id``
    reachable over links, the own one included. Texts that are NULL or have no words have
    no shingles and link with nothing. A row with NULL ``doc_id`` is linked by
    its text like any other and never names a group that holds another id.
    """
    docs = docs.select("doc_id", "text")
    buckets, parts = width_of(docs, 16), width_of(docs, 4)

    def keyed(column: pa.Array) -> np.ndarray:
        return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)

    def sets_in(texts):
        for start, data, offsets in text_chunks(texts):
            grams, owners = shingle_sets(split_words(data, offsets, lower=True), width, len(offsets) - 1)
            yield start, len(offsets) - 1, grams, owners

    def send_shingles(batches):
        def smallest():
            for batch in batches:
                keys = keyed(batch.column(0))
                for start, documents, grams, owners in sets_in(batch.column(1)):
                    size = np.bincount(owners, minlength=documents)
                    place = np.arange(len(grams)) - (np.cumsum(size) - size)[owners]
                    sent = place < sent_and_shared(size, percent)[0][owners]
                    yield keys[start + owners[sent]], grams[sent]

        yield from gathered(smallest(), buckets, 4)

    def count_shared(table):
        keys, grams = unpack(table, 4)
        order = np.argsort(grams, kind="stable")
        keys, grams = keys[order], grams[order]
        begins = np.flatnonzero(np.insert(grams[1:] != grams[:-1], 0, True)) if len(grams) else order
        times = np.diff(np.append(begins, len(grams)))
        holder = np.minimum.reduceat(keys, begins) if len(grams) else keys
        name = (holder.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        marks = (8 * np.log2(times)).astype(np.uint64) << np.uint64(24) | name
        shared = np.repeat(times > 1, times)
        keys, grams = keys[shared], (grams | np.repeat(marks, times) << np.uint64(32))[shared]
        order = np.argsort(keys, kind="stable")
        packed = pack(document_bucket(keys[order], parts), keys[order], grams[order], 8)
        return pa.Table.from_batches([packed]).append_column(
            "source", pa.array(np.full(packed.num_rows, table.column("bucket")[0].as_py()), pa.int32()))

    def received(shared):
        """Document keys, places of shingles (bucket and hash in it), and how common and of what name each is, in order."""
        keys, grams = unpack(shared, 8)
        source = np.repeat(shared.column("source").to_numpy(), [len(g) // 8 for g in shared.column("grams").to_pylist()])
        places = source.astype(np.uint64) << np.uint64(32) | grams & np.uint64(MASK)
        order = np.lexsort((places, keys))
        return keys[order], places[order], (grams >> np.uint64(32))[order]

    def telling_shared(one, places, marks, enough):
        """Those of a set's sent shingles of which a linked set has at least one among its own."""
        own = gram_bucket(one, buckets).astype(np.uint64) << np.uint64(32) | one & np.uint64(MASK)
        at = np.minimum(np.searchsorted(places, own), len(places) - 1)
        common = places[at] == own
        one, marks = one[common], marks[at[common]]
        order = np.argsort(marks, kind="stable")
        return one[order][telling(marks[order] & np.uint64(0xFFFFFF), enough)] if len(one) >= enough else one[:0]

    def short(grams):
        return (grams >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()

    def candidate_sets(texts, shared):
        sharing, places, marks = received(shared)
        found, first, counts = np.unique(sharing, return_index=True, return_counts=True)
        sizes, names, sets, telling_sets = [np.zeros(0, np.int64)], [], [], []
        keys = keyed(texts.column("doc_id").combine_chunks()) if texts.num_rows else found[:0]
        for start, documents, grams, owners in sets_in(texts.column("text")) if texts.num_rows else ():
            size = np.bincount(owners, minlength=documents)
            own = keys[start:start + documents]
            at = np.minimum(np.searchsorted(found, own), max(len(found) - 1, 0))
            common = np.where(found[at] == own, counts[at], 0) if len(found) else np.zeros(documents, np.int64)
            cuts = np.concatenate([[0], np.cumsum(size)])
            sent, enough = sent_and_shared(size, percent)
            for k in range(documents):
                if size[k] and common[k] >= enough[k]:
                    one = grams[cuts[k]:cuts[k + 1]]
                    names.append(int(np.bitwise_xor.reduce(one * (one | np.uint64(1))).view(np.int64)))
                    sets.append(short(one))
                    held = slice(first[at[k]], first[at[k]] + counts[at[k]])
                    telling_sets.append(short(telling_shared(one[:sent[k]], places[held], marks[held], enough[k])))
                else:
                    names.append(None)
                    sets.append(None)
                    telling_sets.append(None)
            sizes.append(size)
        return pa.table({"doc_id": texts.column("doc_id"), "n_shingles": pa.array(np.concatenate(sizes), pa.int64()),
                         "set_id": pa.array(names, pa.int64()), "shingles": pa.array(sets, pa.binary()),
                         "telling": pa.array(telling_sets, pa.binary())})

    def read(packed: bytes) -> np.ndarray:
        full = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
        full[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
        return full.view("<u8").ravel()

    def send_telling(batches):
        def found():
            for batch in batches:
                for name, packed in set(zip(*(c.to_pylist() for c in batch.columns))):
                    low = read(packed)
                    yield (np.full(len(low), name, dtype=np.int64),
                           low >> np.uint64(24) << np.uint64(40) | low & np.uint64((1 << 40) - 1))

        yield from gathered(found(), buckets, 5)

    def stars(table):
        names, grams = unpack(table, 5)
        order = np.lexsort((names, grams))
        names, grams = names[order], grams[order]
        begins = np.concatenate([[0], np.flatnonzero(grams[1:] != grams[:-1]) + 1])
        first = np.repeat(names[begins], np.diff(np.append(begins, len(names))))
        ties = np.unique(np.stack([names, first])[:, names != first], axis=1)
        return pa.table({"a": ties[0], "b": ties[1]})

    def verify(table):
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
        unit = np.stack([table.column(c).to_numpy() for c in ("component", "low", "high")])
        names, block = table.column("set_id").to_numpy(), table.column("block").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(axis=0)) + 1, [len(names)]])
        links = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            sets = [read(x) for x in table.column("shingles").slice(low, high - low).to_pylist()]
            sides = block[low:high] if unit[1, low] != unit[2, low] else None
            pairs = linking_pairs(np.concatenate(sets), np.cumsum([len(x) for x in sets]), percent, sides)
            links += [(names[low + i], names[low + j]) for i, j in pairs]
        ties = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ties[:, 0], "b": ties[:, 1]})

    part = document_bucket_column(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))), parts)
    shared = docs.mapInArrow(send_shingles, PACKED).groupBy("bucket").applyInArrow(count_shared, f"{PACKED}, source int")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = stored(spark, docs.withColumn("part", part).groupBy("part").cogroup(shared.groupBy("bucket")).applyInArrow(
        candidate_sets, f"doc_id {id_type}, n_shingles long, set_id long, shingles binary, telling binary"), "shingle-sets")

    sets = table.where("set_id is not null").select("set_id", "shingles")
    gathering = table.where("set_id is not null").select("set_id", "telling")
    clusters = connected_components(spark, gathering.mapInArrow(send_telling, PACKED).groupBy("bucket").applyInArrow(
        stars, "a long, b long"))
    members = (sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
               .join(clusters.withColumnRenamed("node", "set_id"), "set_id"))
    blocks = (table.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"))
              .join(clusters.withColumnRenamed("node", "set_id"), "set_id")
              .groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    units = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", "set_id", "shingles", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .withColumn("unit", F.pmod(F.xxhash64("component", "low", "high"), F.lit(parts))))
    groups = connected_components(spark, units.groupBy("unit").applyInArrow(verify, "a long, b long"))

    linked = (table.where("set_id is not null").select("doc_id", "n_shingles", "set_id")
              .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    names = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (linked.join(names, "component").select("doc_id", "n_shingles", "component_id")
            .union(table.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id"))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS,
                      percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The row of each shingle group in ``docs`` that has the smallest id.

    Of rows that repeat an id one counts as the first; the others and rows without an id come last.
    """
    rows = with_row_keys(spark, docs)
    gone = shingle_groups(spark, rows, width, percent).where("doc_id <> component_id").select("doc_id")
    return without_row_keys(rows.join(gone, "doc_id", "left_anti"), docs.columns)
