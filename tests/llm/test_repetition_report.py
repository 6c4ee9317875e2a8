"""The longest repetition of a text and the digests, on texts made up for the test."""

import hashlib

from tests.llm.helpers import documents
from vitrine.llm.queries import repetition_report


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_the_run_with_most_repeats_comes_first(spark):
    two = "a b " * 5 + "x " + "c d e " * 4 + "c y " + "f g " * 5
    rows = [(1, two), (2, None), (3, "p q r s t u")]
    found = {r.doc_id: tuple(r)[1:] for r in repetition_report(documents(spark, rows)).collect()}
    assert found == {
        1: (3, 0, 10, 2, 5000, sha("0,10,2\n11,13,3\n25,10,2\n"), sha("a b x c d e y f g")),
        2: (0, None, None, None, None, sha(""), sha("")), 3: (0, None, None, None, None, sha(""), sha("p q r s t u"))}
