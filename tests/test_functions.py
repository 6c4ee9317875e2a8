"""Scalar functions on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions import (date_or_bare_year, ellipsize, first_year, leading_year, lenient_int, percent,
                               percent_text, plausible_year, prefix, rounded_mean, strict_date, title_case)
from vitrine.operators.quality import bad_date_flag

# created_text, first_year, leading trimmed, leading untrimmed, whole integer, date anomaly, plausible
YEAR_CASES = [
    ("1889", 1889, 1889, 1889, 1889, False, True),
    (" 1889", 1889, 1889, None, None, None, True),
    ("vers 1889", 1889, None, None, None, None, False),
    ("1889-03-31", 1889, 1889, 1889, None, None, True),
    ("19e siècle", None, None, None, None, None, False),
    ("0850", 850, 850, 850, 850, False, False),
    ("2025", 2025, 2025, 2025, 2025, False, True),
    ("2026", 2026, 2026, 2026, 2026, True, False),
    ("-3500", 3500, None, None, -3500, True, False),
    ("12345", 1234, 1234, 1234, 12345, True, True),
    ("1889\n", 1889, 1889, 1889, None, None, True),
    ("+1900", 1900, None, None, 1900, False, False),
    ("99999999999999999999999", 9999, 9999, 9999, None, True, False),
    (None, None, None, None, None, None, False),
]


def test_year_readings(spark):
    df = spark.createDataFrame([(c[0],) for c in YEAR_CASES], "s string")
    got = df.select("s", first_year("s").alias("f7"), leading_year("s", trim=True).alias("f8t"),
                    leading_year("s", trim=False).alias("f8u"), lenient_int("s").alias("f9"),
                    bad_date_flag("s", -3000, 2025).alias("bad"),
                    plausible_year("s", 2025).isNotNull().alias("ok")).collect()
    by_text = {r["s"]: tuple(r)[1:] for r in got}
    for case in YEAR_CASES:
        assert by_text[case[0]] == case[1:], case[0]


def test_lengths_and_cuts(spark):
    texts = [None, "", "é" * 199, "é" * 200, "é" * 201, "😀" * 201]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", ellipsize("s", 200).alias("e"), prefix("s", 300).alias("p")).collect()
    out = {r["s"]: (r["e"], r["p"]) for r in rows}
    assert out[None] == (None, None) and out[""] == ("", "")
    assert out["é" * 200][0] == "é" * 200
    assert out["é" * 201][0] == "é" * 200 + "..." and len(out["é" * 201][0]) == 203
    assert out["😀" * 201][0] == "😀" * 200 + "..."


def _python_title(s):
    if s is None:
        return None
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch.lower())
        start = not ch.isalnum()
    return "".join(out)


def test_title_case(spark):
    texts = ["CÔTE-D'OR", "île-des-saules", "val d'ormeau ", "  ŒILLET-SUR-MER", "1er arr.", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", title_case("s").alias("t"), title_case("s", "space").alias("w")).collect()
    got = {r["s"]: (r["t"], r["w"]) for r in rows}
    assert got["CÔTE-D'OR"] == ("Côte-D'Or", "Côte-d'or")
    for t in texts:
        assert got[t][0] == _python_title(t), t


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (2, 3), (1, 3), (0, 0), (5, 1000)], "n long, d long")
    rows = df.select("n", "d", percent("n", "d").alias("p"), percent_text("n", "d").alias("t"),
                     rounded_mean("n", "d").alias("m")).collect()
    got = {(r["n"], r["d"]): (r["p"], r["t"], r["m"]) for r in rows}
    assert got[(201, 20000)] == (1.01, "1.01", 0.01)
    assert got[(1, 8)][0] == 12.5 and got[(1, 8)][1] == "12.50" and got[(1, 8)][2] == 0.13
    assert got[(2, 3)][0] == 66.67 and got[(1, 3)][0] == 33.33
    assert got[(0, 0)] == (None, None, None)
    assert got[(5, 1000)][0] == 0.5


@pytest.mark.parametrize("text,want", [
    ("2025-5-1", dt.date(2025, 5, 1)), ("2025-05-01", dt.date(2025, 5, 1)), ("2025-02-30", None),
    ("01/03/2024", None), (" 2025-01-01", None), ("2025-01-01 10:00", None), ("", None), (None, None),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2025-13-01", None)])
def test_strict_date(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(strict_date("s")).first()[0]
    assert got == want


@pytest.mark.parametrize("text,want", [
    ("2999", dt.date(2999, 1, 1)), (" 2026-1-2 ", dt.date(2026, 1, 2)), ("vers 1900", None), ("1889-03-31", dt.date(1889, 3, 31))])
def test_date_or_bare_year(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(date_or_bare_year("s")).first()[0]
    assert got == want


def test_code_prefix(spark):
    df = spark.createDataFrame([("09001",), ("2A004",), ("97105",), (None,)], "c string")
    assert [r[0] for r in df.select(prefix("c", 2)).collect()] == ["09", "2A", "97", None]


def test_flag_rates_and_distinct_counts(spark):
    from vitrine.operators import reports
    df = spark.createDataFrame([("d", "oui", "a"), ("d", "oui", "b"), ("d", "non", None), ("d", None, "a")],
                               "department string, has_image string, object_type string")
    by_dept = reports.flag_rate_by(df, "department", "has_image").first()
    assert (by_dept["with_image"], by_dept["without_image"], by_dept["total"], by_dept["image_percent"]) == (2, 1, 4, 50.0)
    overall = reports.flag_rate_overall(df, "has_image").first()
    assert (overall["with_percent"], overall["without_percent"]) == (66.67, 33.33)
    div = reports.diversity_by(df, "department", "object_type", "object_types").first()
    assert div["object_types"] == 3
    assert df.select(F.count_distinct("object_type")).first()[0] == 2


def test_not_in_outside_and_differs(spark):
    from vitrine.functions import differs, not_in, outside
    df = spark.createDataFrame([("a", 5, None), ("z", -4000, ""), (None, None, "x")], "r string, y long, s string")
    rows = df.select(not_in("r", ["a", "b"]).alias("n"), outside("y", -3000, 2025).alias("o"),
                     differs("s", F.lit(""), "").alias("d")).collect()
    assert [tuple(r) for r in rows] == [(False, False, False), (True, True, False), (None, None, True)]


def test_first_rows_and_not_future(spark):
    from vitrine.operators.quality import check_not_future
    from vitrine.operators.reports import first_rows
    df = spark.createDataFrame([(3, "2999"), (1, "1900-01-01"), (2, "vers 2100"), (4, "2025-6-2")], "i int, c string")
    assert [r["i"] for r in first_rows(df, 2, ["i"]).collect()] == [1, 2]
    late = check_not_future(df, "c", dt.date(2025, 6, 1)).collect()
    assert sorted(r["i"] for r in late) == [3, 4]
