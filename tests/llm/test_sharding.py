import zlib
from collections import defaultdict

import numpy as np

from tests.llm.helpers import corpus, documents
from vitrine.llm.sharding import assign_shards, jump_hash, write_shards


def jump(key, shards):
    at, after = -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_is_balanced_and_moves_keys_only_to_the_new_shard():
    keys = np.arange(-500, 40000)
    for shards in (1, 2, 8, 9, 33):
        now, grown = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert list(now[:200]) == [jump(int(k) % 2**64, shards) for k in keys[:200]]
        assert set(grown[grown != now]) <= {shards}
        assert np.bincount(now, minlength=shards).min() > 0.85 * len(keys) / shards


def test_assignment(spark, tmp_path):
    rows = corpus(6)
    df = documents(spark, rows)
    texts, slots = dict(rows), defaultdict(list)
    for r in assign_shards(df, 8).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert (r.shard, r.grown_shard) == (jump(r.doc_id, 8), jump(r.doc_id, 9))
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(map(len, slots.values())) == len(rows)
    write_shards(df, 8, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.text, r.shard) for r in back.collect()} == {(i, t, jump(i, 8)) for i, t in rows}


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, None, 1), (3, "a", 2), (3, "a", 2), (None, "b", 3)],
                               "doc_id long, text string, shard int")
    rows = assign_shards(df, 2).collect()
    assert len(rows) == 4 and all(r.shard in (0, 1) for r in rows)
    assert assign_shards(df.where("false"), 2).count() == 0
