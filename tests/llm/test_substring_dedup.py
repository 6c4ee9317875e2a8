from tests.llm.helpers import WORD, corpus, documents
from vitrine.llm.substring_dedup import repeated_words


def expected(rows, window=13):
    first, words = {}, {i: WORD.findall(t or "") for i, t in rows}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s:s + window])] < i:
                gone.update(range(s, s + window))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def test_matches_plain_python(spark):
    rows = corpus()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_words(documents(spark, rows)).collect()}
    want = expected(rows)
    assert sum(x[1] for x in want.values()) > 1000
    assert found == want


def test_every_repeat_offset_is_found(spark):
    """A repeat of exactly thirteen words is removed wherever it starts in either document."""
    rows = []
    for at in range(14):
        shared = [f"s{at}_{k}" for k in range(13)]
        rows.append((2 * at, " ".join([f"l{at}_{k}" for k in range(at)] + shared + ["end"])))
        rows.append((2 * at + 1, " ".join(["r", f"r{at}"] + shared + [f"t{at}"])))
    found = {r.doc_id: r.n_removed for r in repeated_words(documents(spark, rows)).collect()}
    assert found == {i: 13 * (i % 2) for i, _ in rows}


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(20))
    df = spark.createDataFrame([(None, text, 1), (5, text, 2), (None, text, 3), (5, text, 4)],
                               "doc_id long, text string, part int")
    rows = [(r.doc_id, r.n_removed) for r in repeated_words(df).collect()]
    assert sorted(rows, key=str) == [(5, 0), (5, 0), (None, 20), (None, 20)]
    assert repeated_words(df.where("false")).count() == 0
