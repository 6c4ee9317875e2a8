"""Exports: the seven grouped reports as CSV files, and the region domain as a JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans import catalogue_reports as reports
from vitrine.session import scratch_path
from vitrine.sources.delimited import export_reports_csv
from vitrine.sources.tables import catalogue

GROUP_REPORTS = {
    "records_per_region": reports.records_per_region,
    "museum_diversity": reports.museum_diversity,
    "image_rate_by_department": reports.image_rate_by_department,
    "description_length_by_region": reports.description_length_by_region,
    "top_authors": reports.top_authors,
    "top_cities": reports.top_cities,
    "top_object_types": reports.top_object_types,
}


def export_group_reports_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven grouped reports as CSV with headers; data rows per file, read back."""
    frames = {name: job(spark, root) for name, job in GROUP_REPORTS.items()}
    return export_reports_csv(frames, scratch_path(spark, "reports_csv"))


DOMAIN_DOCUMENT_SCHEMA = T.StructType([T.StructField("regions", T.ArrayType(T.StringType()))])


def write_value_domain(df: DataFrame, col: str, path: str, field: str = "regions") -> None:
    """Write the sorted distinct non-NULL values of a column as one JSON document ``{field: [...]}``.

    A document is one record by definition; the distinct values are reduced
    by a shuffle first, so only the domain itself, not the rows, reaches the
    task that writes it.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    doc = values.agg(F.sort_array(F.collect_list(col)).alias(field))
    doc.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_value_domain(spark: SparkSession, path: str, field: str = "regions", name: str = "region") -> DataFrame:
    """A domain document read back as (position, value) rows, the rule input of validations."""
    doc = spark.read.schema(T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])).json(path)
    return doc.select(F.posexplode(field).alias("position", name))


def export_region_domain_json(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's region domain written as a JSON document and read back."""
    path = scratch_path(spark, "region_domain")
    write_value_domain(catalogue(spark, root), "region", path)
    return read_value_domain(spark, path)


EXPORT_REGION_DOMAIN_JSON_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS position, region
FROM (SELECT DISTINCT region FROM catalogue_records WHERE region IS NOT NULL)
"""

EXPORT_GROUP_REPORTS_CSV_SQL = """
SELECT 'records_per_region' AS report, count(DISTINCT coalesce(region, chr(0))) AS data_rows FROM catalogue_records
UNION ALL SELECT 'museum_diversity', count(DISTINCT coalesce(museum_name, chr(0))) FROM catalogue_records
UNION ALL SELECT 'image_rate_by_department', count(DISTINCT coalesce(department, chr(0))) FROM catalogue_records
UNION ALL SELECT 'description_length_by_region', count(DISTINCT coalesce(region, chr(0))) FROM catalogue_records
UNION ALL SELECT 'top_authors', least(10, count(DISTINCT coalesce(author, chr(0)))) FROM catalogue_records
UNION ALL SELECT 'top_cities', least(10, count(DISTINCT coalesce(city, chr(0)))) FROM catalogue_records
UNION ALL SELECT 'top_object_types', least(10, count(DISTINCT coalesce(object_type, chr(0)))) FROM catalogue_records
"""
