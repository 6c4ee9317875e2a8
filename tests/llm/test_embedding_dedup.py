import random

import numpy as np

from vitrine.llm import embedding_dedup
from vitrine.llm.embedding_dedup import hash_plan, similar_vectors


def vectors(seed=1, size=400):
    rng, out = np.random.default_rng(seed), []
    while len(out) < size:
        center = rng.standard_normal(16)
        for _ in range(int(rng.choice([1, 1, 1, 2, 5, 60]))):
            out.append((len(out), (center + rng.standard_normal(16) * rng.choice([0, 0.1, 0.17])).astype("f4").tolist(),
                        int(rng.integers(0, 3)) if rng.random() < 0.1 else 1))
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    out += [(len(out) + k, v, 1) for k, v in enumerate(odd * 2)]
    return out + [(len(out), out[0][1], None), (len(out) + 1, out[0][1], None)]


def expected(rows, cosine=0.98):
    good = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows
            if v and y is not None and None not in v and np.isfinite(v).all() and any(v)]
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for n, (a, u, x) in enumerate(good):
        for b, v, y in good[:n]:
            if x == y and len(u) == len(v) and u @ v >= cosine:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in links}


def check(spark):
    rows = vectors()
    want = expected(rows)
    assert sum(x[0] for x in want.values()) > 1000
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark, df).collect()} == want


def test_matches_all_pairs(spark):
    check(spark)


def test_buckets_cut_into_blocks_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 7)
    check(spark)


def test_tables_keep_the_miss_rate():
    for count in (10, 10**5, 10**9):
        bits, tables = hash_plan(count)
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** tables <= 1e-5


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [2.0, 0.0], 1)],
                               "vec_id long, embedding array<double>, label int")
    assert similar_vectors(spark, df.where("false")).count() == 0
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in similar_vectors(spark, df).collect()) == [
        ("1", 2, 1), ("1", 2, 1), ("None", 2, 1)]


def test_vectors_of_other_lengths_cost_no_links(spark):
    rng = np.random.default_rng(3)
    alike = np.ones(8) + rng.normal(0, 0.02, (20, 8))
    others = rng.normal(0, 1, (600, 5))
    rows = [(k, v.tolist(), 1) for k, v in enumerate([*alike, *others])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark, table).collect()}
    assert all(found[k] == (19, 0) for k in range(20))
