"""Quality counts against plain Python, and the model on texts that it has not seen."""

import random
import re
from collections import Counter

from tests.llm.helpers import WORD, corpus, documents
from vitrine.llm.quality import rate_documents, train_quality


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    rows = corpus() + [(900, "a|b #*$%&|<>\na|b #*$%&|<>\n\n \n\x0b\na|b #*$%&|<> "), (901, "one two three one two three"),
                       (901, "one two three one two three"), (None, "é€😀 x")]
    found = rate_documents(documents(spark, rows), None)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = Counter((i, *counted(t)) for i, t in rows)
    assert Counter(tuple(r) for r in found.select("doc_id", *names).collect()) == expected
    for r in found.collect():
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept != r.base_failed
    assert rate_documents(documents(spark, rows).limit(0), None).count() == 0


def invented(rng, poor):
    """A made-up text; poor ones have a decorated word now and then, or shout."""
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 300))]
    if poor and rng.random() < 0.5:
        return " ".join(words).upper()
    return " ".join(w + "~~" if poor and rng.random() < 0.4 else w for w in words)


def test_tells_unseen_texts_apart(spark):
    rng = random.Random(2)
    rows = [(k, invented(rng, k % 6 == 0)) for k in range(900)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 6 > 0)) for k in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    rated = [(r.doc_id, r.quality) for r in rate_documents(docs, model).collect() if r.doc_id >= 600]
    wrong = [i for i, quality in rated if (quality >= 0.5) == (i % 6 == 0)]
    assert len(rated) == 300 and len(wrong) <= 3
    assert train_quality(docs, labels.where("quality = 1")) is None
    assert train_quality(docs, labels.limit(0)) is None
