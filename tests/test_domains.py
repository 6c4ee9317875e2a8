"""Sorted value domains numbered across several range partitions."""

from pyspark.sql import functions as F

from vitrine.operators.domains import index_sorted, value_domain


def test_index_sorted_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        values = spark.range(5000).select(F.format_string("v%05d", (F.col("id") * 7919) % 5000).alias("v"))
        indexed = index_sorted(values.repartition(8), ["v"], "position")
        rows = indexed.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = sorted((r["position"], r["v"]) for r in rows)
    assert got == [(i, f"v{i:05d}") for i in range(5000)]


def test_value_domain_drops_null_and_repeats(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("B",)], "region string")
    assert [(r["position"], r["region"]) for r in value_domain(df, "region").orderBy("position").collect()] == [
        (0, "B"), (1, "a"), (2, "b")]
