"""Promotion of the latest staging load to the production table, and its checks and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import warehouse
from vitrine.operators.cleaning import PLACEHOLDER
from vitrine.session import scratch_path
from vitrine.sources.tables import staging, territories
from vitrine.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Creation years later than this clock year are implausible.
CURRENT_YEAR = 2025


class ContractViolation(RuntimeError):
    """Raised when rows about to be published break a production constraint."""


def department_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Department-to-region dimension of the latest staging load ('inconnu' for NULL)."""
    return warehouse.build_dimension(warehouse.latest_load(staging(spark, root)))


def build_department_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension, logging departments filed under several regions as key violations."""
    dim = department_dimension(spark, root)
    report_dimension_violations(dim)
    return dim


def report_dimension_violations(dim: DataFrame) -> None:
    """Log every department filed under more than one region."""
    for row in warehouse.dimension_violations(dim).toLocalIterator():
        log.warning("department %r is filed under %d regions", row["department"], row["regions"])


BUILD_DEPARTMENT_DIMENSION_SQL = """
WITH l AS (SELECT * FROM staging_loads WHERE load_timestamp_utc = (SELECT max(load_timestamp_utc) FROM staging_loads)),
p AS (SELECT DISTINCT coalesce(department, 'inconnu') AS department, coalesce(region, 'inconnu') AS region FROM l)
SELECT department, CASE WHEN count(*) = 1 THEN max(region) END AS region, count(*) AS regions
FROM p GROUP BY department
"""


def department_region_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Departments of the latest load filed under more than one region (dimension key violations)."""
    return warehouse.dimension_violations(department_dimension(spark, root)).select("department", "regions")


DEPARTMENT_REGION_CONFLICTS_SQL = f"""
SELECT department, regions FROM ({BUILD_DEPARTMENT_DIMENSION_SQL}) WHERE regions > 1
"""


def production_candidates(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.production_candidates(warehouse.latest_load(staging(spark, root)), CURRENT_YEAR)


def production_rows(spark: SparkSession, root: str) -> DataFrame:
    """Production rows of the latest load, repeated trimmed keys set aside (not published)."""
    return warehouse.without_repeated_keys(production_candidates(spark, root))


# Common table expressions stating the production rows of the latest load: l is the
# load, c the candidates after the filters, p the rows whose trimmed key is unique.
_PRODUCTION_CTES = """
l AS (SELECT * FROM staging_loads WHERE load_timestamp_utc = (SELECT max(load_timestamp_utc) FROM staging_loads)),
c AS (
  SELECT trim(item_key, ' ') AS item_key, trim(item_name, ' ') AS item_name, trim(author, ' ') AS author,
         TRY_CAST(substr(trim(created_text, ' '), 1, 4) AS INTEGER) AS created_year,
         trim(department, ' ') AS department,
         CASE WHEN length(description) > 1000 THEN substr(description, 1, 1000) || '...' ELSE description END
           AS description,
         load_timestamp_utc AS date_import_utc, source_system
  FROM l
  WHERE item_key IS NOT NULL
    AND regexp_matches(substr(trim(created_text, ' '), 1, 4), '^[12][0-9]{3}\\z')
    AND TRY_CAST(substr(trim(created_text, ' '), 1, 4) AS INTEGER) BETWEEN 1000 AND 2025),
p AS (SELECT * FROM c WHERE item_key IN (SELECT item_key FROM c GROUP BY item_key HAVING count(*) = 1))
"""

PROMOTE_TO_PRODUCTION_SQL = "WITH " + _PRODUCTION_CTES + "SELECT * FROM p"


def promote(spark: SparkSession, root: str, target: VersionedTable) -> DataFrame:
    """Check the candidate rows, then publish production as a new version of ``target``.

    Width violations block publishing and leave the previous version in
    place; rows of repeated trimmed keys are quarantined. Staging and
    production row counts are logged.
    """
    load = warehouse.latest_load(staging(spark, root))
    report_dimension_violations(warehouse.build_dimension(load))
    candidates = warehouse.production_candidates(load, CURRENT_YEAR)
    checks = {r["check_name"]: r["violations"]
              for r in warehouse.load_contract_violations(candidates).collect()}
    blocking = {k: v for k, v in checks.items() if k != "duplicate_key" and v}
    if blocking:
        raise ContractViolation(f"production constraints violated: {blocking}")
    if checks.get("duplicate_key"):
        log.warning("%d trimmed keys repeated in the load are quarantined", checks["duplicate_key"])
    target.publish(warehouse.without_repeated_keys(candidates))
    production = target.read()
    log.info("staging rows %d, production rows %d", load.count(), production.count())
    return production


def promote_to_production(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild production from the latest staging load, published under a fresh version."""
    target = VersionedTable(spark, scratch_path(spark, "warehouse"), "production", fresh=True)
    return promote(spark, root, target).select(*warehouse.PRODUCTION_COLUMNS)


def check_load_contract(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations among the rows about to be promoted."""
    return warehouse.load_contract_violations(production_candidates(spark, root))


CHECK_LOAD_CONTRACT_SQL = "WITH " + _PRODUCTION_CTES + """
SELECT 'duplicate_key' AS check_name,
       (SELECT count(*) FROM (SELECT item_key FROM c GROUP BY item_key HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'key_too_long', count(*) FILTER (WHERE length(item_key) > 20) FROM c
UNION ALL SELECT 'department_too_long', count(*) FILTER (WHERE length(department) > 30) FROM c
UNION ALL SELECT 'source_too_long', count(*) FILTER (WHERE length(source_system) > 20) FROM c
"""


def orphan_departments(spark: SparkSession, root: str) -> DataFrame:
    """Production departments that match no dimension department exactly."""
    return warehouse.orphans(production_rows(spark, root), department_dimension(spark, root))


ORPHAN_DEPARTMENTS_SQL = "WITH " + _PRODUCTION_CTES + """
SELECT department, count(*) AS records FROM p
WHERE department IS NOT NULL
  AND department NOT IN (SELECT DISTINCT coalesce(department, 'inconnu') FROM l)
GROUP BY department
"""


def compare_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the latest staging load and of production, as two labelled rows."""
    load = warehouse.latest_load(staging(spark, root))
    return (load.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("staging").alias("table_name"), "row_count")
            .unionByName(production_rows(spark, root).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("production").alias("table_name"), "row_count")))


COMPARE_ROW_COUNTS_SQL = "WITH " + _PRODUCTION_CTES + """
SELECT 'staging' AS table_name, (SELECT count(*) FROM l) AS row_count
UNION ALL SELECT 'production', count(*) FROM p
"""


def production_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals, distinct departments and authors, rows with a year and the year range."""
    p = production_rows(spark, root)
    return p.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("department").alias("departments"),
                 F.count_distinct("author").alias("authors"), F.count("created_year").alias("with_year"),
                 F.min("created_year").alias("year_min"), F.max("created_year").alias("year_max"))


PRODUCTION_SUMMARY_SQL = "WITH " + _PRODUCTION_CTES + """
SELECT count(*) AS total, count(DISTINCT department) AS departments, count(DISTINCT author) AS authors,
       count(created_year) AS with_year, min(created_year) AS year_min, max(created_year) AS year_max FROM p
"""


def territory_dimension(spark: SparkSession, root: str, with_unknown: bool = False) -> DataFrame:
    """Department-to-region lookup of the territories table, one row per department name."""
    t = territories(spark, root).select("department", "region")
    if with_unknown:
        t = t.unionByName(spark.range(1).select(F.lit(PLACEHOLDER).alias("department"),
                                                F.lit(PLACEHOLDER).alias("region")))
    return t.groupBy("department").agg(F.min("region").alias("region"))


def production_records_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Production records per region of their department; NULL or unmatched gives 'inconnu'."""
    p = production_rows(spark, root)
    dim = territory_dimension(spark, root).select(F.col("department").alias("_dept"), "region")
    joined = p.join(dim, p["department"] == dim["_dept"], "left")
    return (joined.groupBy(F.coalesce(F.col("region"), F.lit(PLACEHOLDER)).alias("region"))
            .agg(F.count(F.lit(1)).alias("records")))


def records_per_century(spark: SparkSession, root: str) -> DataFrame:
    """Production records per century of creation: (year - 1) div 100 + 1."""
    p = production_rows(spark, root).where(F.col("created_year").isNotNull())
    century = (F.call_function("div", F.col("created_year") - 1, F.lit(100)) + 1).cast("int")
    return p.groupBy(century.alias("century")).agg(F.count(F.lit(1)).alias("records"))


def region_attach_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Production rows with the region of their department; NULL departments match 'inconnu'."""
    p = production_rows(spark, root)
    dim = territory_dimension(spark, root, with_unknown=True)
    return warehouse.match_dimension(p, dim, attach=("region",)).select("item_key", "department", "region")


PRODUCTION_RECORDS_BY_REGION_SQL = "WITH " + _PRODUCTION_CTES + """,
d AS (SELECT department, min(region) AS region FROM territories GROUP BY department)
SELECT coalesce(d.region, 'inconnu') AS region, count(*) AS records
FROM p LEFT JOIN d ON p.department = d.department GROUP BY 1
"""

RECORDS_PER_CENTURY_SQL = "WITH " + _PRODUCTION_CTES + """
SELECT CAST((created_year - 1) // 100 + 1 AS INTEGER) AS century, count(*) AS records
FROM p WHERE created_year IS NOT NULL GROUP BY 1
"""

REGION_ATTACH_DIMENSION_SQL = "WITH " + _PRODUCTION_CTES + """,
d AS (SELECT department, min(region) AS region
      FROM (SELECT department, region FROM territories UNION ALL SELECT 'inconnu', 'inconnu') GROUP BY department)
SELECT p.item_key, p.department, d.region FROM p JOIN d ON coalesce(p.department, 'inconnu') = d.department
"""
