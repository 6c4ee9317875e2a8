"""Repaired territories, the author list and museum scores: against SQL and on small tables made up for the test."""

import pytest

from tests.oracle import assert_same, duck
from vitrine.plans import catalogue_quality, catalogue_repair


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_results_match_sql(spark, data, request):
    root = request.getfixturevalue(data)
    con = duck(root)
    assert_same(catalogue_repair.repair_territories(spark, root), con, catalogue_repair.REPAIR_TERRITORIES_SQL)
    assert_same(catalogue_repair.author_authority(spark, root), con, catalogue_repair.AUTHOR_AUTHORITY_SQL)
    assert_same(catalogue_quality.museum_quality_scores(spark, root), con, catalogue_quality.MUSEUM_QUALITY_SCORES_SQL)


def test_ambiguous_names_match_nothing_and_repair_is_stable(spark):
    places = spark.createDataFrame([("Nord", "Haut"), ("nord ", "Bas"), ("Sud", "Bas"), ("Est", "BAS")], "department string, region string")
    names = [("Sud", "Haut"), (" sUD ", None), ("Nord", " haut"), ("Nord", "bas"), (None, "Haut"), (None, None), ("Süd", "?"), ("Sud", "Bas")]
    records = spark.createDataFrame([(k, *n) for k, n in enumerate(names)], "id int, department string, region string")
    repaired = catalogue_repair.with_repaired_territories(records, places)
    rows = [tuple(r)[3:] for r in sorted(repaired.collect(), key=lambda r: r.id)]
    assert rows == [("Sud", "Bas", "department", True), ("Sud", "Bas", "department", True), (None, "Haut", "region", True),
                    (None, None, "none", True), (None, "Haut", "region", False), (None, None, "none", False), (None, None, "none", True),
                    ("Sud", "Bas", "department", False)]
    again = repaired.selectExpr("id", "repaired_department as department", "repaired_region as region")
    assert not catalogue_repair.with_repaired_territories(again, places).where("changed").count()


def test_spellings_lead_to_the_most_frequent_one(spark):
    authors = ["Ada  Byron", "ADA BYRON", "Ada Byron ", "ada byron", "Adà Byron", "b", "B", " ", "", None, "\tb"]
    table = catalogue_repair.author_spellings(spark.createDataFrame([(a,) for a in authors], "author string"))
    assert {r.spelling: r.author for r in table.collect()} == {
        "Ada  Byron": "Ada Byron", "ADA BYRON": "Ada Byron", "Ada Byron ": "Ada Byron", "ada byron": "Ada Byron", "Adà Byron": "Adà Byron",
        "b": "B", "B": "B", "\tb": "\tb"}
