"""Approximate catalogue statistics for scales where exact ones cost too much.

Distinct counts use HyperLogLog sketches (Apache DataSketches, kept as one
compact binary buffer per group), quantiles use Spark's
approximate percentile summaries and the top authors its mergeable
frequent-items sketch; each holds bounded state per group, however many
rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import char_length, first_year, title_case, trim_spaces
from vitrine.sources.tables import catalogue

# log2 of the HLL register count: relative standard error about 1.04 / sqrt(2^k),
# 0.4% per region group and 0.2% for the single global count.
GROUP_LG_K = 16
GLOBAL_LG_K = 18
# Rank accuracy of the percentile summaries: the rank error is at most 1 / ACCURACY.
PERCENTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def _sketch_input(col):
    """The sketch skips empty strings, which are values here: prefix every value with a marker."""
    return F.concat(F.lit("v:"), col)


def _distinct_estimate(values, lg_k: int):
    """An estimate that does not depend on row order: a union's estimator reads the registers alone."""
    sketch = F.hll_sketch_agg(_sketch_input(values), lg_k)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")


def approx_distinct_authors_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per known region: exact records and an estimate of distinct non-NULL authors."""
    df = catalogue(spark, root).where(F.col("region").isNotNull())
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_estimate(F.col("author"), GROUP_LG_K).alias("authors_estimate"))


def approx_description_length_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of description length (actual lengths from the data) within a small rank error."""
    lengths = catalogue(spark, root).select(char_length("description").alias("n")).where(F.col("n").isNotNull())
    q = lengths.agg(F.percentile_approx("n", DECILES, PERCENTILE_ACCURACY).alias("q"))
    fractions = F.array(*[F.lit(f) for f in DECILES])
    return q.select(F.inline(F.arrays_zip(fractions.alias("fraction"), F.col("q").alias("length_estimate")))) \
        .select(F.col("fraction").cast("double"), F.col("length_estimate").cast("int"))


def approx_top_authors(spark: SparkSession, root: str, k: int = 10, counters: int = 10_000) -> DataFrame:
    """The k most frequent non-NULL authors, tracked with a fixed number of ``counters``."""
    authors = catalogue(spark, root).select("author").where("author is not null")
    top = authors.agg(F.expr(f"approx_top_k(author, {2 * k}, {counters})").alias("top"))
    return (top.select(F.inline("top").alias("author", "records_estimate"))
            .orderBy(F.desc("records_estimate"), "author").limit(k))


def approx_median_year_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per title-cased region: the number of years and an approximate median year."""
    df = catalogue(spark, root).select(title_case("region").alias("region_normalised"),
                                       first_year("created_text").alias("year"))
    df = df.where(F.col("region_normalised").isNotNull() & F.col("year").isNotNull())
    return df.groupBy("region_normalised").agg(
        F.count(F.lit(1)).alias("years"),
        F.percentile_approx("year", 0.5, PERCENTILE_ACCURACY).cast("long").alias("median_estimate"))


def approx_distinct_item_keys(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows with a key and an estimate of distinct trimmed keys."""
    df = catalogue(spark, root).where(F.col("item_key").isNotNull())
    return df.agg(F.count(F.lit(1)).alias("rows_with_key"),
                  _distinct_estimate(trim_spaces("item_key"), GLOBAL_LG_K).alias("keys_estimate"))
