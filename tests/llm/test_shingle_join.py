import random

import numpy as np

from tests.llm.helpers import WORD, corpus, documents
from vitrine.llm import shingle_join
from vitrine.llm.shingle_join import linking_pairs, one_of_each_group, shingle_groups, telling

A_TO_Z = {c: c + 32 for c in range(65, 91)}


def sets_of(rows):
    out = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(A_TO_Z))
        out[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def expected(rows, percent=75):
    sets = sets_of(rows)
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_all_pairs(spark):
    rows = corpus(3, 200)
    want = expected(rows)
    assert sum(i != g for i, (_, g) in want.items()) > 30
    assert found(shingle_groups(spark, documents(spark, rows))) == want


def test_clusters_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 700)
    rows = corpus(4, 150)
    assert found(shingle_groups(spark, documents(spark, rows))) == expected(rows)


def test_tree_drops_no_pair():
    rng = random.Random(1)
    base = [rng.getrandbits(48) for _ in range(120)]
    sets = []
    for _ in range(400):
        own = set(base[:rng.randint(20, 120)])
        for _ in range(rng.randint(0, 30)):
            own.discard(rng.choice(base))
            own.add(rng.getrandbits(48))
        sets.append(own)
    flat = np.array([x for s in sets for x in sorted(s)], dtype=np.uint64)
    pairs = linking_pairs(flat, np.cumsum([len(s) for s in sets]), 75)
    label = list(range(len(sets)))
    for a, b in pairs:
        assert 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        label = [label[a] if x == label[b] else x for x in label]
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                assert label[a] == label[b]


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b c d e f", 1), (3, "A b C d e f", 2), (2, "a b c d e f", 3), (2, "z", 4)],
                               "doc_id long, text string, component long")
    rows = [(r.doc_id, r.component_id) for r in shingle_groups(spark, df).collect()]
    assert sorted(rows, key=str) == [(2, 2), (2, 2), (3, 2), (None, 2)]
    assert shingle_groups(spark, df.where("false")).count() == 0
    assert one_of_each_group(spark, df).columns == df.columns


def test_hashes_that_agree_in_part_do_not_join_clusters(spark, monkeypatch):
    clusters, components, hashed = [], shingle_join.connected_components, shingle_join.shingle_sets

    def alike(*args):
        grams, owners = hashed(*args)
        grams = (grams >> np.uint64(48) << np.uint64(40)) | np.uint64(5)
        order = np.lexsort((grams, owners))
        return grams[order], owners[order]

    def recorded(spark, edges):
        found = components(spark, edges)
        clusters.append({r.component for r in found.collect()})
        return found

    monkeypatch.setattr(shingle_join, "shingle_sets", alike)
    monkeypatch.setattr(shingle_join, "connected_components", recorded)
    words = [[f"{letter}{k}" for k in range(40)] for letter in "ab"]
    rows = list(enumerate(" ".join(w) for one in words for w in (one, one[:-1] + ["changed"])))
    assert found(shingle_groups(spark, documents(spark, rows))) == {0: (36, 0), 1: (36, 0), 2: (36, 2), 3: (36, 2)}
    assert len(clusters[0]) == 2


def test_passing_agreements_do_not_join_clusters(spark, monkeypatch):
    clusters, components = [], shingle_join.connected_components

    def recorded(spark, edges):
        found = components(spark, edges)
        clusters.append({r.component for r in found.collect()})
        return found

    monkeypatch.setattr(shingle_join, "connected_components", recorded)
    rows = []
    for k in range(12):
        own = [f"w{k}x{i}" for i in range(120)]
        passing = [f"p{j % 12}x{i}" for j in (k, k + 1) for i in range(7)]
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own + passing))]
    assert {i: g for i, (_, g) in found(shingle_groups(spark, documents(spark, rows))).items()} == {i: i // 2 * 2 for i in range(24)}
    assert len(clusters[0]) == 12


def test_linked_sets_keep_a_common_telling_shingle():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        names = rng.integers(0, rng.integers(1, 40), 60)
        common = rng.random(60) < rng.random()
        sides = [np.flatnonzero(common | (rng.random(60) < rng.random() / 2)) for _ in "ab"]
        if common.any():
            kept = [side[telling(names[side], rng.integers(1, common.sum() + 1))] for side in sides]
            assert np.isin(*kept).any()
