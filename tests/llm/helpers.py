"""Small made-up corpora and plain-Python versions of the operators' results."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed: int = 7, size: int = 120) -> list[tuple[int, str]]:
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocab = ["".join(rng.choice("abcdeéñßio") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    vocab += ["Über", "naïve", "X", "3.14", " ", "😀"]

    def words(n):
        return [rng.choice(vocab) for _ in range(n)]

    passage, near, texts = words(60), words(90), []
    for _ in range(size):
        kind = rng.random()
        own = words(rng.randint(1, 120))
        if kind < 0.25:
            at = rng.randint(0, len(own))
            cut = rng.randint(0, 40)
            own[at:at] = passage[cut:cut + rng.randint(5, 30)]
        elif kind < 0.5:
            own = list(near)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(len(own))] = rng.choice(vocab)
        elif kind < 0.6 and texts:
            own = WORD.findall(rng.choice(texts) or "")
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for w in own))
    texts += [None, "", " \n\t", "a", "a b c d", "A B c d", "a b c d", "again " * 3000, "again " * 40,
              " ".join(words(6000)), "x" * 70000, "no break\x0bhere\x1fthere", "a\x00b"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


def documents(spark, rows):
    """The rows as a documents table, in several partitions."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
