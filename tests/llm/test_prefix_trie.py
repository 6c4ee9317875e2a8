"""The prefix trie against a plain-Python one, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

from vitrine.llm.prefix_trie import prefix_trie
from vitrine.llm.queries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node long, start string"


def brute_force(rows, named=()):
    turns = defaultdict(list, {c: [] for c in named})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own, key=lambda t: t[:2])] for c, own in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        kids = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(kids), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows, named=None):
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    ids = None if named is None else spark.createDataFrame([(c,) for c in named], "conv_id long")
    result = [tuple(r) for r in conversation_trie(spark, turns, ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_equals_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        # Some have no turn 0 and some more than two blocks of turns, which few ways to go on make common.
        for turn in range(rng.choice([1, 2, 5, 6, 7, 12, 13, 20])):
            rows.append((conv * 3, turn or None, rng.choice(["user", None, ""]) if turn < 2 else "user",
                         rng.choice(["a", "bé😀"]) if turn in (0, 3, 6, 14) else "same"))
    rows += [(9, 900, "user", "again"), (9, 900, "user", "again"), (None, 1, "user", "lost")]
    assert found(spark, rows, [0, 1, 500]) == brute_force(rows, [0, 1, 500])


def test_copies_single_and_no_conversations(spark):
    copies = [(conv, turn, "user", "word " * 5000 if turn == 6 else "w") for conv in range(30) for turn in range(7)]
    assert found(spark, copies) == brute_force(copies)
    assert found(spark, copies[:7]) == brute_force(copies[:7])
    assert found(spark, []) == set()
    assert found(spark, [], [4, 2]) == brute_force([], [4, 2])


def test_each_conversation_ends_at_one_node(spark):
    turns = spark.createDataFrame([(c, t, "user", str(t)) for c in (5, 6) for t in range(c)], "conv_id long, turn long, role string, text string")
    _, members = prefix_trie(spark, turns)
    assert sorted(tuple(r) for r in members.collect()) == [(5, 5, 5), (6, 6, 6)]
