import os
import tempfile

from corpus_pipeline import STAGES, cut_repeated_passages, drop_copies, drop_near_copies, run
from tests.llm.helpers import documents
from vitrine.llm.components import stored


def test_stages_keep_columns_and_only_drop_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        docs = stored(spark, kept, "stage")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert len(ids) * 0.6 < len(left) <= len(ids), name
        ids = left
    assert {r.doc_id for r in run(spark, root).collect()} == ids


def test_repeated_and_missing_ids_are_judged_row_by_row(spark):
    words = [f"w{k}" for k in range(200)]
    copy, near = " ".join(words[:40]), " ".join(words[:39] + ["x"])
    rows = [(1, copy), (1, copy), (None, copy), (2, "other"), (None, "other"), (None, "own")]
    left = drop_copies(spark, documents(spark, rows), "").collect()
    assert sorted(r.text for r in left) == sorted([copy, "other", "own"])
    assert {(r.doc_id, r.text) for r in left} == {(1, copy), (2, "other"), (None, "own")}
    left = drop_near_copies(spark, documents(spark, [(1, copy), (1, near), (None, near), (None, "own")]), "").collect()
    assert len(left) == 2 and {r.doc_id for r in left} == {1, None}

    passage = " ".join(words[50:80])
    rows = [(1, f"a {passage}"), (5, f"b {passage}"), (5, f"c {passage}"), (5, f"d {passage}"), (None, f"e {passage}")]
    left = cut_repeated_passages(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == [("1", f"a {passage}"), ("5", "b"), ("5", "c"), ("5", "d"), ("None", "e")]


def test_columns_of_any_name_pass_through(spark):
    names = ["given_id", "cut", "toxicity", "row_place", "first_place", "row_key", "column 1", "digest", "kept"]
    words = [f"w{k}" for k in range(3000)]
    rows = [(1, " ".join(words)), (1, None), (2, " ".join(words[::-1] * 20)), (2, ""), (None, "a b " + " ".join(words[40:80]))]
    docs = documents(spark, rows).selectExpr("*", *(f"concat('{n} ', doc_id) as `{n}`" for n in names))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = tempfile.mkdtemp(prefix="vitrine-labels-")
    labels.write.parquet(f"{folder}/labels.parquet")
    for table in (docs, docs.where("doc_id = 1 and text is not null"), docs.limit(0)):
        for name, stage in STAGES[:-1]:
            kept = stage(spark, table, folder)
            assert kept.columns == table.columns, name
            for row in kept.collect():
                assert [row[n] for n in names] == [row.doc_id and f"{n} {row.doc_id}" for n in names], name
