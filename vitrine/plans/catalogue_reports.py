"""Grouped and ranked reports over the raw catalogue export.

Each job reads ``catalogue_records`` (and ``territories`` for the region
domain) from a folder of Parquet tables and returns a DataFrame. The SQL
constants state the same results for DuckDB over tables registered under
their own names; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import char_length, percent_text, rounded_mean
from vitrine.operators import reports
from vitrine.operators.quality import duplicate_keys, joint_missing
from vitrine.sources.tables import catalogue


def published(df: DataFrame, name: str) -> DataFrame:
    """Publish a result under a SQL name (replacing any earlier definition) and read it through that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def records_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Records per exact region value, the missing region included."""
    return reports.count_by(catalogue(spark, root), "region")


RECORDS_PER_REGION_SQL = """
SELECT region, count(*) AS records FROM catalogue_records GROUP BY region
"""


def museum_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct object types per museum (a missing type counts as one) and records."""
    return reports.diversity_by(catalogue(spark, root), "museum_name", "object_type", "object_types")


MUSEUM_DIVERSITY_SQL = """
SELECT museum_name,
       count(DISTINCT object_type) + max(CASE WHEN object_type IS NULL THEN 1 ELSE 0 END) AS object_types,
       count(*) AS records
FROM catalogue_records GROUP BY museum_name
"""


def image_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Records with and without an image per department, and the percent with one."""
    return reports.flag_rate_by(catalogue(spark, root), "department", "has_image")


IMAGE_RATE_BY_DEPARTMENT_SQL = """
SELECT department, with_image, without_image, total,
       ((20000 * with_image + total) // (2 * total)) / 100.0 AS image_percent
FROM (SELECT department,
             count(*) FILTER (WHERE has_image = 'oui') AS with_image,
             count(*) FILTER (WHERE has_image <> 'oui') AS without_image,
             count(*) AS total
      FROM catalogue_records GROUP BY department)
"""


def image_rate_overall(spark: SparkSession, root: str) -> DataFrame:
    """Overall image counts and their shares of the flagged records."""
    return reports.flag_rate_overall(catalogue(spark, root), "has_image")


IMAGE_RATE_OVERALL_SQL = """
SELECT with_image, without_image,
       CASE WHEN with_image + without_image > 0 THEN
         ((20000 * with_image + with_image + without_image) // (2 * (with_image + without_image))) / 100.0 END
         AS with_percent,
       CASE WHEN with_image + without_image > 0 THEN
         ((20000 * without_image + with_image + without_image) // (2 * (with_image + without_image))) / 100.0 END
         AS without_percent
FROM (SELECT count(*) FILTER (WHERE has_image = 'oui') AS with_image, count(*) FILTER (WHERE has_image <> 'oui') AS without_image
      FROM catalogue_records)
"""


def description_length_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min and max description length per region value, and records."""
    return reports.length_stats_by(catalogue(spark, root), "region", "description")


DESCRIPTION_LENGTH_BY_REGION_SQL = """
SELECT region, avg(length(description)) AS mean_length,
       CAST(min(length(description)) AS INTEGER) AS min_length,
       CAST(max(length(description)) AS INTEGER) AS max_length,
       count(*) AS records
FROM catalogue_records GROUP BY region
"""


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """Ten authors with the most records, the missing author competing."""
    return reports.top_values(catalogue(spark, root), "author", 10)


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Ten cities with the most records, the missing city competing."""
    return reports.top_values(catalogue(spark, root), "city", 10)


def top_object_types(spark: SparkSession, root: str) -> DataFrame:
    """Ten object types with the most records, the missing type competing."""
    return reports.top_values(catalogue(spark, root), "object_type", 10)


def _top_sql(col: str, k: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, {col} ASC NULLS FIRST) AS INTEGER) AS rank, {col}, records
FROM (SELECT {col}, count(*) AS records FROM catalogue_records GROUP BY {col})
QUALIFY rank <= {k}
"""


TOP_AUTHORS_SQL = _top_sql("author")
TOP_CITIES_SQL = _top_sql("city")
TOP_OBJECT_TYPES_SQL = _top_sql("object_type")


def region_share(spark: SparkSession, root: str) -> DataFrame:
    """Records per known region and their percent of the records with a region."""
    return reports.share_of_total(catalogue(spark, root), "region")


REGION_SHARE_SQL = """
WITH c AS (SELECT region, count(*) AS records FROM catalogue_records WHERE region IS NOT NULL GROUP BY region),
     t AS (SELECT sum(records) AS total FROM c)
SELECT region, records, ((20000 * records + total) // (2 * total)) / 100.0 AS percent FROM c, t
"""


def author_presence_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per known department: records, without and with an author, percent with one."""
    result = reports.presence_by(catalogue(spark, root), "department", "author")
    return published(result, "author_presence_by_department")


AUTHOR_PRESENCE_BY_DEPARTMENT_SQL = """
SELECT department, total, without_author, with_author,
       ((20000 * with_author + total) // (2 * total)) / 100.0 AS percent_with
FROM (SELECT department, count(*) AS total, count(*) FILTER (WHERE author IS NULL) AS without_author,
             count(author) AS with_author
      FROM catalogue_records WHERE department IS NOT NULL GROUP BY department)
"""


def description_coverage_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per known region: rounded mean description length, described records, total."""
    return reports.text_coverage_by(catalogue(spark, root), "region", "description")


DESCRIPTION_COVERAGE_BY_REGION_SQL = """
SELECT region,
       CASE WHEN described > 0 THEN ((200 * len + described) // (2 * described)) / 100.0 END AS mean_length,
       described, total
FROM (SELECT region, sum(length(description)) AS len, count(description) AS described, count(*) AS total
      FROM catalogue_records WHERE region IS NOT NULL GROUP BY region)
"""


def region_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per known region: records, distinct departments and authors, described records, mean length."""
    return published(reports.group_profile(catalogue(spark, root), "region",
                                 {"departments": "department", "authors": "author"}, "description"), "region_profile")


REGION_PROFILE_SQL = """
SELECT region, records, departments, authors, described,
       CASE WHEN described > 0 THEN ((200 * len + described) // (2 * described)) / 100.0 END AS mean_length
FROM (SELECT region, count(*) AS records, count(DISTINCT department) AS departments,
             count(DISTINCT author) AS authors, count(description) AS described,
             sum(length(description)) AS len
      FROM catalogue_records WHERE region IS NOT NULL GROUP BY region)
"""


def top_authors_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Five most frequent authors of each known region, with counts and ranks."""
    result = reports.top_n_per_group(catalogue(spark, root), "region", "author", 5)
    return published(result, "top_authors_per_region")


TOP_AUTHORS_PER_REGION_SQL = """
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY records DESC, author) AS INTEGER) AS rank,
       author, records
FROM (SELECT region, author, count(*) AS records FROM catalogue_records
      WHERE region IS NOT NULL AND author IS NOT NULL GROUP BY region, author)
QUALIFY rank <= 5
"""


def description_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Records per description-length bucket (0 = none, then <50, <100, <200, <500, more)."""
    result = reports.length_histogram(catalogue(spark, root), "description")
    return published(result, "description_length_buckets")


DESCRIPTION_LENGTH_BUCKETS_SQL = """
WITH b AS (
  SELECT CAST(CASE WHEN description IS NULL THEN 0
                   WHEN length(description) < 50 THEN 1
                   WHEN length(description) < 100 THEN 2
                   WHEN length(description) < 200 THEN 3
                   WHEN length(description) < 500 THEN 4 ELSE 5 END AS INTEGER) AS bucket
  FROM catalogue_records),
t AS (SELECT count(*) AS total FROM b)
SELECT bucket, count(*) AS records, ((20000 * count(*) + max(total)) // (2 * max(total))) / 100.0 AS percent
FROM b, t GROUP BY bucket
"""


def departments_within_regions(spark: SparkSession, root: str) -> DataFrame:
    """Records per (region, department) pair, both known."""
    return reports.count_within(catalogue(spark, root), "region", "department")


DEPARTMENTS_WITHIN_REGIONS_SQL = """
SELECT region, department, count(*) AS records FROM catalogue_records
WHERE region IS NOT NULL AND department IS NOT NULL GROUP BY region, department
"""


def completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Seven completeness indicators as (indicator, text value) rows, from one scan."""
    df = catalogue(spark, root)
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("item_key").alias("with_key"),
        F.count("item_name").alias("with_name"),
        F.count("author").alias("with_author"),
        F.count("description").alias("with_description"),
        F.count("region").alias("with_region"),
        F.count_if(F.col("item_key").isNotNull() & F.col("author").isNotNull()
                   & F.col("description").isNotNull()).alias("_complete"),
    )
    names = ["total", "with_key", "with_name", "with_author", "with_description", "with_region"]
    pairs = [F.struct(F.lit(n).alias("indicator"), F.col(n).cast("string").alias("value")) for n in names]
    pairs.append(F.struct(F.lit("completeness_percent").alias("indicator"),
                          percent_text(F.col("_complete"), F.col("total")).alias("value")))
    return counts.select(F.inline(F.array(*pairs)))


COMPLETENESS_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS total, count(item_key) AS with_key, count(item_name) AS with_name,
         count(author) AS with_author, count(description) AS with_description, count(region) AS with_region,
         count(*) FILTER (WHERE item_key IS NOT NULL AND author IS NOT NULL AND description IS NOT NULL) AS complete
  FROM catalogue_records)
SELECT 'total' AS indicator, CAST(total AS VARCHAR) AS value FROM c
UNION ALL SELECT 'with_key', CAST(with_key AS VARCHAR) FROM c
UNION ALL SELECT 'with_name', CAST(with_name AS VARCHAR) FROM c
UNION ALL SELECT 'with_author', CAST(with_author AS VARCHAR) FROM c
UNION ALL SELECT 'with_description', CAST(with_description AS VARCHAR) FROM c
UNION ALL SELECT 'with_region', CAST(with_region AS VARCHAR) FROM c
UNION ALL SELECT 'completeness_percent',
  CASE WHEN total > 0 THEN printf('%.2f', CAST(((20000 * complete + total) // (2 * total)) AS DECIMAL(20, 0)) / 100) END
FROM c
"""


def length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and rounded mean length of key, author and description, from one scan."""
    df = catalogue(spark, root)
    fields = ["item_key", "author", "description"]
    aggs = []
    for i, f in enumerate(fields):
        length = char_length(f)
        aggs += [F.min(length).alias(f"_min{i}"), F.max(length).alias(f"_max{i}"),
                 F.sum(length).alias(f"_sum{i}"), F.count(f).alias(f"_n{i}")]
    rows = [F.struct(F.lit(f).alias("field"), F.col(f"_min{i}").alias("min_length"),
                     F.col(f"_max{i}").alias("max_length"),
                     rounded_mean(F.col(f"_sum{i}"), F.col(f"_n{i}")).alias("mean_length"))
            for i, f in enumerate(fields)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


LENGTH_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{f}' AS field, CAST(min(length({f})) AS INTEGER) AS min_length,
       CAST(max(length({f})) AS INTEGER) AS max_length,
       CASE WHEN count({f}) > 0 THEN ((200 * sum(length({f})) + count({f})) // (2 * count({f}))) / 100.0 END
         AS mean_length
FROM catalogue_records""" for f in ["item_key", "author", "description"])


def joint_missing_author_description(spark: SparkSession, root: str) -> DataFrame:
    """Records missing an author, a description or both, and the percent missing both."""
    return joint_missing(catalogue(spark, root), "author", "description")


JOINT_MISSING_AUTHOR_DESCRIPTION_SQL = """
SELECT total, without_author, without_description, without_both,
       CASE WHEN total > 0 THEN ((20000 * without_both + total) // (2 * total)) / 100.0 END AS percent_without_both
FROM (SELECT count(*) AS total, count(*) FILTER (WHERE author IS NULL) AS without_author,
             count(*) FILTER (WHERE description IS NULL) AS without_description,
             count(*) FILTER (WHERE author IS NULL AND description IS NULL) AS without_both
      FROM catalogue_records)
"""


def duplicate_item_keys(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed item keys held by more than one record, with their counts."""
    return duplicate_keys(catalogue(spark, root), ["item_key"])


DUPLICATE_ITEM_KEYS_SQL = """
SELECT item_key, count(*) AS occurrences FROM catalogue_records
WHERE item_key IS NOT NULL GROUP BY item_key HAVING count(*) > 1
"""
