"""Approximate statistics checked against exact values within their stated bounds."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.functions import char_length, first_year, title_case
from vitrine.plans import approx
from vitrine.sources.tables import catalogue

ROOTS = ["sf0.01", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_authors_by_region(spark, root):
    exact = {r["region"]: (r["n"], r["d"]) for r in catalogue(spark, root).where(F.col("region").isNotNull())
             .groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("author").alias("d")).collect()}
    got = approx.approx_distinct_authors_by_region(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r["region"]]
        assert r["records"] == n
        assert abs(r["authors_estimate"] - d) <= 0.05 * d


def test_distinct_item_keys(spark, root):
    df = catalogue(spark, root).where(F.col("item_key").isNotNull())
    exact = df.select(F.count_distinct(F.trim("item_key"))).first()[0]
    got = approx.approx_distinct_item_keys(spark, root).first()
    assert got["rows_with_key"] == df.count()
    assert abs(got["keys_estimate"] - exact) <= 0.02 * exact


def _rank_ok(values, estimate, fraction, slack=0.01):
    n = len(values)
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    return below <= (fraction + slack) * n and at_or_below >= (fraction - slack) * n


def test_description_deciles(spark, root):
    lengths = [r[0] for r in catalogue(spark, root).select(char_length("description")).collect() if r[0] is not None]
    got = approx.approx_description_length_deciles(spark, root).orderBy("fraction").collect()
    assert [r["fraction"] for r in got] == approx.DECILES
    estimates = [r["length_estimate"] for r in got]
    assert estimates == sorted(estimates)
    for r in got:
        assert r["length_estimate"] in set(lengths)
        assert _rank_ok(lengths, r["length_estimate"], r["fraction"])


def test_median_year_by_region(spark, root):
    rows = catalogue(spark, root).select(title_case("region").alias("r"), first_year("created_text").alias("y")).collect()
    years = {}
    for r in rows:
        if r["r"] is not None and r["y"] is not None:
            years.setdefault(r["r"], []).append(r["y"])
    got = approx.approx_median_year_by_region(spark, root).collect()
    assert {r["region_normalised"] for r in got} == set(years)
    for r in got:
        values = years[r["region_normalised"]]
        assert r["years"] == len(values) and r["median_estimate"] in set(values)
        assert _rank_ok(values, r["median_estimate"], 0.5)


def test_top_authors(spark, root):
    authors = [r[0] for r in catalogue(spark, root).select("author").collect() if r[0] is not None]
    n = len(authors)
    exact = Counter(authors)
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = approx.approx_top_authors(spark, root).collect()
    assert len(got) == min(10, len(exact))
    names = {r["author"] for r in got}
    for r in got:
        assert abs(r["records_estimate"] - exact[r["author"]]) <= 0.001 * n
        assert exact[r["author"]] >= tenth - 0.002 * n
    for a, c in exact.items():
        if c > tenth + 0.002 * n:
            assert a in names


def test_distinct_estimate_ignores_row_order(spark):
    df = spark.range(30_000).selectExpr("cast(id AS string) AS v")
    estimates = {frame.coalesce(1).agg(approx._distinct_estimate(F.col("v"), 16)).first()[0]
                 for frame in (df, df.orderBy(F.desc("id")), df.orderBy(F.xxhash64("id")))}
    assert len(estimates) == 1 and abs(estimates.pop() - 30_000) < 600
