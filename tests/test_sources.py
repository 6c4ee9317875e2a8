"""Sources and sinks: round trips keep NULL, empty strings, spaces, leading zeros, accents and line breaks."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.plans.exports import read_value_domain, write_value_domain
from vitrine.sources.delimited import read_csv_report, read_delimited, write_csv
from vitrine.sources.versioned import VersionedTable

# Records made up for the test, with the awkward values real exports contain.
RECORDS = [
    {"item_key": "00000000007", "item_name": "Vase", "author": "ÉMIÈS Perrine", "created_text": " 1889",
     "region": "Île-des-Saules ", "description": "ligne 1\nligne 2\t😀", "domain_tags": ["a", "b"]},
    {"item_key": None, "item_name": "", "author": None, "created_text": "vers 1889", "region": None,
     "description": "", "domain_tags": None},
    {"item_key": " 00000000008 ", "item_name": "Dit \"le grand\"; 2", "author": "x", "extra": 1},
]


def _write_export(folder, name, records, tail=None):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(tail if tail is not None else json.dumps(records, ensure_ascii=False, indent=2))


def test_csv_round_trip_keeps_null_apart_from_empty(spark):
    base = tempfile.mkdtemp(prefix="vitrine-csv-")
    df = spark.createDataFrame([("00042", None, 'a;b "c"\nd', " x "), ("7", "", "", None)],
                               "Reference string, Ville string, D string, E string")
    df.write.option("header", True).option("sep", ";").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{base}/in")
    back = read_delimited(spark, f"{base}/in", ";", ["Reference"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_csv(df, f"{base}/out")
    again = read_csv_report(spark, f"{base}/out", df.schema)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_value_domain_document(spark):
    base = tempfile.mkdtemp(prefix="vitrine-dom-")
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("Île",), ("A ",)], "region string")
    write_value_domain(df, "region", f"{base}/doc")
    got = [(r["position"], r["region"]) for r in read_value_domain(spark, f"{base}/doc").collect()]
    assert got == [(0, "A "), (1, "a"), (2, "b"), (3, "Île")]


def test_versioned_table_keeps_old_version_on_failure(spark):
    base = tempfile.mkdtemp(prefix="vitrine-ver-")
    table = VersionedTable(spark, base, "prod_t")
    table.publish(spark.range(3))
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        table.publish(bad.select(F.assert_true(F.col("id") > 100).alias("x")))
    assert sorted(r[0] for r in VersionedTable(spark, base, "prod_t").read().collect()) == [0, 1, 2]
