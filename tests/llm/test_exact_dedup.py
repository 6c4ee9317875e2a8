import hashlib
import re
from collections import defaultdict

from tests.llm.helpers import corpus, documents
from vitrine.llm import exact_dedup
from vitrine.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for _, i in own}


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    rows = corpus(5)
    df = documents(spark, rows).repartition(7)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(spark, df).collect()}
    assert found == expected(rows)
    kept = drop_exact_duplicates(spark, df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in found.items() if x[2]}


def test_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(1, "x y", 0), (1, "x y", 0), (None, "xy ", 0), (None, "q", 1), (4, None, 1)],
                               "doc_id long, text string, size int")
    rows = exact_duplicates(spark, df).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in rows) == [
        ("1", "1", 3), ("1", "1", 3), ("4", "4", 1), ("None", "1", 3), ("None", "None", 1)]
    assert sum(r.kept for r in rows) == 3
    assert exact_duplicates(spark, df.where("false")).count() == 0
