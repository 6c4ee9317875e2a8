import random

import numpy as np

from tests.llm.helpers import documents
from vitrine.llm.toxicity import ALTERED_COPIES, DECAY, _altered, fit_toxicity, kernel_sums, score_toxicity, spell, train_toxicity

INSULTS = ["idiot", "moron", "loser", "stupid"]


def sentences(seed, size):
    """Made-up sentences, a third of them with insults, and their labels."""
    rng, out = random.Random(seed), []
    parts = ["ta", "ne", "li", "or", "wen", "sha", "un", "mi", "pel", "da"]
    for k in range(size):
        words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        toxic = k % 3 == 0
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        out.append((" ".join(words), toxic))
    return out


def test_words_are_spelled_without_other_characters():
    symbols, begins, owner = spell(["I.D i-o7t", "", " \n", "a b c def", "é"])
    words = [w for w in (symbols + 96).tobytes().split(b"`")[1:]]
    assert words[:4] == [b"id", b"iot", b"abc", b"def"] and list(owner) == [0, 0, 3, 3, 4]
    assert len(begins) == 5


def test_kernel_equals_its_definition():
    symbols, begins, _ = spell(["abcabd xy z"])
    table = np.random.default_rng(1).standard_normal(32 ** 3).astype(np.float32)
    word, total, norm = [0, 1, 2, 3, 1, 2, 4], 0.0, 0.0
    for i in range(7):
        for j in range(i + 1, 7):
            for k in range(j + 1, min(7, i + 5)):
                weight = DECAY ** (k - i - 2)
                total += weight * table[(word[i] * 32 + word[j]) * 32 + word[k]]
                norm += weight ** 2
    assert abs(kernel_sums(symbols, begins, table)[0] - total / norm ** 0.5) < 1e-4


def test_held_out_sentences(spark):
    train, test = sentences(1, 900), sentences(2, 300)
    model = fit_toxicity([t for t, _ in train], [y for _, y in train])
    right = (model.scores([t for t, _ in test]) >= 0.5) == [y for _, y in test]
    assert right.mean() > 0.98
    assert (model.scores(["ta i.d.i.o.t ne", "wen m o r o n", "or STUPID!", "ta losser"]) >= 0.5).all()
    assert (model.scores(["", "ta ne li orwen", "42", " "]) < 0.5).all()

    rows = [(k, t) for k, (t, _) in enumerate(test)] + [(900, None), (901, "ta " * 50000), (902, "ta " * 50000 + "moron")]
    scored = {r.doc_id: r.toxicity for r in score_toxicity(documents(spark, rows), model).collect()}
    assert [scored[k] >= 0.5 for k in (900, 901, 902)] == [False, False, True]
    assert np.allclose([scored[k] for k in range(300)], model.scores([t for t, _ in test]))


def test_insults_that_share_all_stems_with_harmless_words():
    """The words and texts are made up for the test."""
    def texts(seed, size):
        rng, out = random.Random(seed), []
        for k in range(size):
            words = ["".join(rng.choice(["ta", "ne", "li", "or", "wen", "sha"]) for _ in range(3)) for _ in range(20)]
            own = ["achlicher", "achlichpf"] if k % 4 == 0 else ["achlich", "achlichung", "schlicher", "schlichpf"]
            words.insert(rng.randint(0, 20), rng.choice(own))
            out.append((" ".join(words), k % 4 == 0))
        return out

    train, test = texts(3, 600), texts(4, 200)
    model = fit_toxicity([t for t, _ in train], [y for _, y in train])
    assert ((model.scores([t for t, _ in test]) >= 0.5) == [y for _, y in test]).mean() > 0.98
    assert (model.scores(["ta achlicher", "ta achlich", "achlicherung"]) >= 0.5).tolist() == [True, False, False]


def test_insults_with_inserted_and_skipped_letters():
    """The altered words are made up for the test; those that the model learns from are left out."""
    train, test = sentences(1, 900), sentences(2, 300)
    model = fit_toxicity([t for t, _ in train], [y for _, y in train])
    taught = {w.decode() for w in _altered([w.encode() for w in INSULTS], ALTERED_COPIES, 1)}
    every = {w[:k] + x + w[k:] for w in INSULTS for k in range(1, len(w)) for x in "abcdefghijklmnopqrstuvwxyz"}
    held_out = sorted(every - taught)
    assert len(held_out) > 200
    assert (model.scores([f"ta {w} ne" for w in held_out]) >= 0.5).mean() > 0.9
    assert (model.scores(["ta idot", "stupd ne"]) >= 0.5).all()
    assert (model.scores([t for t, y in test if not y]) < 0.5).mean() > 0.98


def test_training_tables(spark):
    rows = [(k, t) for k, (t, _) in enumerate(sentences(1, 300))]
    labels = spark.createDataFrame([(k, 1 - min(1, k % 3), 0) for k in range(300)] + [(None, 1, 0), (5, None, 0), (999, 1, 1)],
                                   "doc_id long, toxic int, text int")
    model = train_toxicity(documents(spark, rows), labels)
    assert (model.scores(["ta idiot", "ta ne"]) >= 0.5).tolist() == [True, False]
    nothing = train_toxicity(documents(spark, rows), labels.where("toxic = 0"))
    assert nothing.scores(["idiot", ""]).tolist() == [0, 0]
    assert score_toxicity(documents(spark, rows).where("false"), model).count() == 0
