"""Bringing the names in the catalogue under one spelling: territories and authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import trim_spaces
from vitrine.session import scratch_path
from vitrine.sources.tables import catalogue, territories


def _known(names: DataFrame, column: str, *others: str) -> DataFrame:
    """The rows whose name no other row shares, by the form that ``_matched`` compares."""
    first = [F.first(c).alias(f"known_{c}") for c in (column, *others)]
    return (names.groupBy(_matched(column).alias(f"{column}_form")).agg(F.count("*").alias("rows"), *first)
            .where("rows = 1").drop("rows"))


def _matched(column: str) -> Column:
    return F.lower(trim_spaces(column))


def with_repaired_territories(records: DataFrame, places: DataFrame) -> DataFrame:
    """``records`` with ``repaired_department``, ``repaired_region``, ``basis`` and ``changed``.

    Names match without outer spaces and letter case. A department that matches exactly one row of ``places``
    decides both names, whatever region the record holds. Otherwise its region counts if it is one region, and the
    department is unknown. A NULL or ambiguous name matches nothing. Repairing the repaired names gives the same ones.
    """
    departments = _known(places, "department", "region").withColumnRenamed("known_region", "region_of_department")
    regions = _known(places.select("region").distinct(), "region")
    found = (records.join(departments, _matched("department") == F.col("department_form"), "left")
             .join(regions, _matched("region") == F.col("region_form"), "left"))
    basis = (F.when(F.col("known_department").isNotNull(), "department").when(F.col("known_region").isNotNull(), "region")
             .otherwise("none"))
    repaired = found.select(*(records[c] for c in records.columns), F.col("known_department").alias("repaired_department"),
                            F.coalesce("region_of_department", "known_region").alias("repaired_region"), basis.alias("basis"))
    same = F.col("department").eqNullSafe(F.col("repaired_department")) & F.col("region").eqNullSafe(F.col("repaired_region"))
    return repaired.withColumn("changed", ~same)


def repair_territories(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue with corrected departments and regions beside the stored ones; returns the corrections."""
    path = scratch_path(spark, "repaired-catalogue")
    with_repaired_territories(catalogue(spark, root), territories(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("source_file", "record_pos", F.col("repaired_department").alias("department"),
                                           F.col("repaired_region").alias("region"), "basis", "changed")


REPAIR_TERRITORIES_SQL = """
WITH d AS (SELECT lower(trim(department, ' ')) AS form, any_value(department) AS department, any_value(region) AS region
           FROM territories GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT lower(trim(region, ' ')) AS form, any_value(region) AS region
      FROM (SELECT DISTINCT region FROM territories) GROUP BY 1 HAVING count(*) = 1),
f AS (SELECT c.*, d.department AS new_department, coalesce(d.region, r.region) AS new_region,
             CASE WHEN d.form IS NOT NULL THEN 'department' WHEN r.form IS NOT NULL THEN 'region' ELSE 'none' END AS basis
      FROM catalogue_records c LEFT JOIN d ON lower(trim(c.department, ' ')) = d.form
      LEFT JOIN r ON lower(trim(c.region, ' ')) = r.form)
SELECT source_file, record_pos, new_department AS department, new_region AS region, basis,
       department IS DISTINCT FROM new_department OR region IS DISTINCT FROM new_region AS changed FROM f
"""


def _clean_author() -> Column:
    return F.regexp_replace(trim_spaces("author"), " +", " ")


def author_spellings(records: DataFrame) -> DataFrame:
    """``spelling, author, records``: each stored spelling with the preferred spelling of the same author.

    Spellings that differ in letter case and spacing only belong to one author. The one on most records is preferred,
    once its spacing is cleaned; on a tie, the first in code-point order. Blank authors are left out.
    """
    clean = records.groupBy("author").agg(F.count("*").alias("records")).select(
        "author", "records", _clean_author().alias("clean")).where("clean <> ''").withColumn("form", F.lower("clean"))
    preferred = (clean.groupBy("form", "clean").agg(F.sum("records").alias("records"))
                 .groupBy("form").agg(F.min(F.struct((-F.col("records")).alias("order"), "clean")).alias("best")))
    return clean.join(preferred, "form").select(F.col("author").alias("spelling"), F.col("best.clean").alias("author"), "records")


def author_authority(spark: SparkSession, root: str) -> DataFrame:
    """Write the table from each stored spelling to its author; returns one entry per author."""
    records, path = catalogue(spark, root), scratch_path(spark, "author-spellings")
    author_spellings(records).write.mode("errorifexists").parquet(path)
    entries = spark.read.parquet(path).groupBy("author").agg(F.count("*").alias("spellings"), F.sum("records").alias("records"))
    # Each author's museums are counted by form, so that the catalogue itself is not joined with the table.
    museums = (records.select(F.lower(_clean_author()).alias("form"), "museum_code").where("form <> ''").distinct()
               .groupBy("form").agg(F.count("museum_code").alias("museums")))
    return entries.join(museums, F.lower("author") == F.col("form")).select("author", "spellings", "records", "museums")


AUTHOR_AUTHORITY_SQL = """
WITH c AS (SELECT author AS spelling, museum_code, regexp_replace(trim(author, ' '), ' +', ' ', 'g') AS clean
           FROM catalogue_records WHERE trim(author, ' ') <> ''),
n AS (SELECT clean, count(*) AS records FROM c GROUP BY 1),
b AS (SELECT clean AS author, lower(clean) AS form FROM n
      QUALIFY row_number() OVER (PARTITION BY lower(clean) ORDER BY records DESC, clean) = 1)
SELECT author, count(DISTINCT spelling) AS spellings, count(*) AS records, count(DISTINCT museum_code) AS museums
FROM c JOIN b ON lower(c.clean) = b.form GROUP BY 1
"""
