"""Repetitions against a search that tries every start and period."""

import random

from tests.llm.helpers import WORD, corpus, documents
from vitrine.llm.periodic_runs import collapse_runs, find_runs


def brute_force(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = [rng.randrange(3) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 7))]
        words += unit * rng.randint(1, 9) + unit[:rng.randint(0, len(unit))]
    return words


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(4)
    for _ in range(1500):
        words = repetitive(rng)
        assert find_runs(words) == brute_force(words), words


def test_whole_texts(spark):
    rng = random.Random(5)
    rows = corpus() + [(1000 + k, " ".join(f"w{w}" for w in repetitive(rng))) for k in range(300)]
    rows += [(3000, "a\tb\n" * 9), (3000, "a\tb\n" * 9), (None, "é " * 20000)]
    found = {(r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed_text) for r in collapse_runs(documents(spark, rows)).collect()}
    expected = set()
    for doc, text in rows:
        words = WORD.findall(text or "")
        # The plain search is too slow for the longest of the texts without repetition.
        runs = brute_force(words) if len(set(words)) < 400 or len(words) < 3000 else []
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.add((doc, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert found == expected
    assert collapse_runs(documents(spark, rows).limit(0)).count() == 0
