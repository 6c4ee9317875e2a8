"""Reports over the staging history: loads per day and batch, summary, column widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import percent, utc_date
from vitrine.operators import quality
from vitrine.sources.tables import staging

STAGED_TEXT_COLUMNS = ["item_key", "item_name", "author", "created_text", "region", "department", "description",
                       "source_system", "load_process"]


def loads_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows per UTC load date with the first and last load time; newest first."""
    ts = F.col("load_timestamp_utc")
    return (staging(spark, root).groupBy(utc_date(ts).alias("load_date"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("first_load"), F.max(ts).alias("last_load"))
            .orderBy(F.desc("load_date")))


LOADS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', load_timestamp_utc) AS DATE) AS load_date, count(*) AS row_count,
       min(load_timestamp_utc) AS first_load, max(load_timestamp_utc) AS last_load
FROM staging_loads GROUP BY 1 ORDER BY 1 DESC
"""


def loads_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows per source system, load time and load process."""
    return (staging(spark, root).groupBy("source_system", "load_timestamp_utc", "load_process")
            .agg(F.count(F.lit(1)).alias("row_count")))


LOADS_BY_BATCH_SQL = """
SELECT source_system, load_timestamp_utc, load_process, count(*) AS row_count
FROM staging_loads GROUP BY ALL
"""


def staging_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: totals, distinct regions, departments, authors, described share, first and last load."""
    ts = F.col("load_timestamp_utc")
    return (staging(spark, root)
            .agg(F.count(F.lit(1)).alias("total"), F.count_distinct("region").alias("regions"),
                 F.count_distinct("department").alias("departments"), F.count_distinct("author").alias("authors"),
                 F.count("description").alias("described"), F.min(ts).alias("first_load"),
                 F.max(ts).alias("last_load"))
            .select("total", "regions", "departments", "authors", "described",
                    percent(F.col("described"), F.col("total")).alias("described_percent"),
                    "first_load", "last_load"))


STAGING_SUMMARY_SQL = """
SELECT count(*) AS total, count(DISTINCT region) AS regions, count(DISTINCT department) AS departments,
       count(DISTINCT author) AS authors, count(description) AS described,
       CASE WHEN count(*) > 0 THEN ((20000 * count(description) + count(*)) // (2 * count(*))) / 100.0 END
         AS described_percent,
       min(load_timestamp_utc) AS first_load, max(load_timestamp_utc) AS last_load
FROM staging_loads
"""


def max_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Longest code-point length of each staged text column, to size target columns."""
    return quality.max_lengths(staging(spark, root), STAGED_TEXT_COLUMNS)


MAX_TEXT_LENGTHS_SQL = "SELECT " + ", ".join(
    f"CAST(max(length({c})) AS INTEGER) AS max_{c}" for c in STAGED_TEXT_COLUMNS) + " FROM staging_loads"
