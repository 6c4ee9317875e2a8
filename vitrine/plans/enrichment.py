"""Enrichment of the catalogue, update freshness, and the summary report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType, TimestampType)

from vitrine.functions import RunClock, percent, strict_date, title_case
from vitrine.operators import cleaning, reports
from vitrine.session import scratch_path
from vitrine.sources.tables import catalogue

# Fixed run clock of the catalogue jobs: 2025-06-01 00:00:00 UTC.
DEFAULT_CLOCK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
# Incremental extracts take records updated strictly after this date.
UPDATE_CUTOFF = dt.date(2025, 5, 1)
FILE_ORDER = ["source_file", "record_pos"]
ENRICHED_COLUMNS = ["created_year", "region_normalised", "description_summary", "rights_protected", "import_date"]


def write_enriched(df: DataFrame, clock: RunClock, path: str) -> DataFrame:
    """Enrich every record and save all input and derived columns as Parquet; return the saved table."""
    cleaning.enrich(df, clock).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def enrich_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Year, title-cased region, 200-character summary, rights flag and import date per record."""
    saved = write_enriched(catalogue(spark, root), RunClock(DEFAULT_CLOCK), scratch_path(spark, "enriched"))
    return saved.select(*FILE_ORDER, *ENRICHED_COLUMNS)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.enrich(catalogue(spark, root), RunClock(DEFAULT_CLOCK))


def enrichment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Years found and missing, descriptions cut, rights-flagged records and their percent."""
    df = _enriched(spark, root)
    return (df.agg(F.count("created_year").alias("years_found"),
                   F.count_if(F.col("created_year").isNull()).alias("years_missing"),
                   F.count_if(F.char_length("description") > 200).alias("descriptions_cut"),
                   F.count_if("rights_protected").alias("rights_protected"),
                   F.count(F.lit(1)).alias("_total"))
            .withColumn("rights_percent", percent(F.col("rights_protected"), F.col("_total"))).drop("_total"))


_FIRST_YEAR_SQL = "try_cast(nullif(regexp_extract(created_text, '[0-9]{4}'), '') AS BIGINT)"

ENRICHMENT_STATS_SQL = f"""
SELECT count({_FIRST_YEAR_SQL}) AS years_found, count(*) FILTER (WHERE {_FIRST_YEAR_SQL} IS NULL) AS years_missing,
       count(*) FILTER (WHERE length(description) > 200) AS descriptions_cut,
       count(*) FILTER (WHERE rights_note IS NOT NULL) AS rights_protected,
       CASE WHEN count(*) > 0 THEN
         ((20000 * count(*) FILTER (WHERE rights_note IS NOT NULL) + count(*)) // (2 * count(*))) / 100.0 END AS rights_percent
FROM catalogue_records
"""


def creation_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and exact median of the extracted creation years.

    The exact median keeps one counter per distinct year, which stays small
    however many records there are.
    """
    return reports.numeric_summary(_enriched(spark, root), "created_year", "year")


CREATION_YEAR_SUMMARY_SQL = f"""
SELECT min(y) AS year_min, max(y) AS year_max, avg(y) AS year_mean, CAST(median(y) AS DOUBLE) AS year_median
FROM (SELECT {_FIRST_YEAR_SQL} AS y FROM catalogue_records)
"""


def distinct_normalised_regions(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct title-cased region names."""
    return catalogue(spark, root).agg(F.count_distinct(title_case("region")).alias("regions"))


def top_normalised_regions(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent title-cased regions, the missing region competing."""
    df = catalogue(spark, root).select(title_case("region").alias("region_normalised"))
    return reports.top_values(df, "region_normalised", 10)


def incremental_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records updated strictly after the cutoff, with key, name, city and update date."""
    df = catalogue(spark, root).select(*FILE_ORDER, "item_key", "item_name", "city", "updated_text")
    return cleaning.changed_since(df, "updated_text", UPDATE_CUTOFF).drop("updated_text")


_STRICT_DATE_SQL = """CASE WHEN regexp_matches(updated_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z')
  THEN try_cast(printf('%s-%02d-%02d', split_part(updated_text, '-', 1), CAST(split_part(updated_text, '-', 2) AS INTEGER),
                       CAST(split_part(updated_text, '-', 3) AS INTEGER)) AS DATE) END"""

INCREMENTAL_CHANGES_SQL = f"""
SELECT source_file, record_pos, item_key, item_name, city, updated
FROM (SELECT *, {_STRICT_DATE_SQL} AS updated FROM catalogue_records)
WHERE updated > DATE '2025-05-01'
"""


def update_freshness_stats(spark: SparkSession, root: str) -> DataFrame:
    """Invalid or missing update dates, earliest and latest, and records after the cutoff."""
    d = strict_date("updated_text")
    after = F.count_if(d > F.lit(UPDATE_CUTOFF))
    return (catalogue(spark, root)
            .agg(F.count_if(d.isNull()).alias("invalid_or_null"), F.min(d).alias("earliest"),
                 F.max(d).alias("latest"), after.alias("after_cutoff"), F.count(F.lit(1)).alias("_total"))
            .withColumn("after_percent", percent(F.col("after_cutoff"), F.col("_total"))).drop("_total"))


UPDATE_FRESHNESS_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE updated IS NULL) AS invalid_or_null, min(updated) AS earliest, max(updated) AS latest,
       count(*) FILTER (WHERE updated > DATE '2025-05-01') AS after_cutoff,
       CASE WHEN count(*) > 0 THEN
         ((20000 * count(*) FILTER (WHERE updated > DATE '2025-05-01') + count(*)) // (2 * count(*))) / 100.0 END AS after_percent
FROM (SELECT {_STRICT_DATE_SQL} AS updated FROM catalogue_records)
"""


def updates_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Records of the incremental extract per calendar year of their update."""
    return (incremental_changes(spark, root).groupBy(F.year("updated").alias("year"))
            .agg(F.count(F.lit(1)).alias("records")).orderBy("year"))


UPDATES_PER_YEAR_SQL = f"""
SELECT CAST(year(updated) AS INTEGER) AS year, count(*) AS records
FROM ({INCREMENTAL_CHANGES_SQL}) GROUP BY 1 ORDER BY 1
"""

TOP3_REGION = StructType([StructField("region", StringType()), StructField("records", LongType())])
TOP3_MUSEUM = StructType([StructField("museum_name", StringType()), StructField("object_types", LongType()),
                          StructField("records", LongType())])
ANALYSIS_REPORT_SCHEMA = StructType([
    StructField("generated_at", TimestampType()),
    StructField("source", StringType()),
    StructField("total_records", LongType()),
    StructField("regions", StructType([StructField("groups", LongType()),
                                       StructField("top_3", ArrayType(TOP3_REGION))])),
    StructField("museums", StructType([StructField("groups", LongType()),
                                       StructField("top_3", ArrayType(TOP3_MUSEUM))])),
    StructField("images", StructType([StructField("with_image", LongType()),
                                      StructField("without_image", LongType())])),
])


def _ordered_top(df: DataFrame, order, fields: list[str], k: int = 3):
    """The first k rows in an order, as one ordered array of structs (a scalar subquery)."""
    top = df.orderBy(*order).limit(k).withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    arr = top.agg(F.sort_array(F.collect_list(F.struct("_rank", *fields))).alias("a"))
    return arr.select(F.transform("a", lambda x: F.struct(*[x[f].alias(f) for f in fields]))).scalar()


def analysis_report(df: DataFrame, clock: RunClock, source: str) -> DataFrame:
    """One nested record: time, source, totals, top three regions and museums, image counts.

    Group counts and top-3 lists are scalar subqueries over the grouped
    reports, so the record is assembled without joining or gathering groups.
    """
    regions = reports.count_by(df, "region")
    museums = reports.diversity_by(df, "museum_name", "object_type", "object_types")
    region_top = _ordered_top(regions, [F.desc("records"), F.asc_nulls_first("region")], ["region", "records"])
    museum_top = _ordered_top(museums, [F.desc("object_types"), F.desc("records"), F.asc_nulls_first("museum_name")],
                              ["museum_name", "object_types", "records"])
    yes = F.col("has_image") == "oui"
    return df.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(yes).alias("with_image"),
                  F.count_if(~yes).alias("without_image")).select(
        clock.timestamp.alias("generated_at"),
        F.lit(source).alias("source"),
        "total_records",
        F.struct(regions.agg(F.count(F.lit(1))).scalar().alias("groups"), region_top.alias("top_3")).alias("regions"),
        F.struct(museums.agg(F.count(F.lit(1))).scalar().alias("groups"), museum_top.alias("top_3")).alias("museums"),
        F.struct("with_image", "without_image").alias("images"),
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row frame as one UTF-8 JSON document, NULL fields kept."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def analysis_report_document(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue summary record, written as a JSON document and read back."""
    record = analysis_report(catalogue(spark, root), RunClock(DEFAULT_CLOCK), "catalogue_records")
    path = scratch_path(spark, "analysis_report")
    write_json_document(record, path)
    return spark.read.schema(ANALYSIS_REPORT_SCHEMA).json(path)


def _title_case_sql(col: str) -> str:
    """DuckDB expression of the title-casing rule: upper after a non-letter, non-digit (or at the start)."""
    chars = "string_split(" + col + ", '')"
    return ("array_to_string(list_transform(" + chars + ", lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches("
            + chars + r"[i - 1], '[\p{L}\p{N}]') THEN upper(ch) ELSE lower(ch) END), '')")


ENRICH_CATALOGUE_SQL = f"""
SELECT source_file, record_pos, {_FIRST_YEAR_SQL} AS created_year, {_title_case_sql('region')} AS region_normalised,
       CASE WHEN length(description) > 200 THEN substr(description, 1, 200) || '...' ELSE description END
         AS description_summary,
       rights_note IS NOT NULL AS rights_protected, DATE '2025-06-01' AS import_date
FROM catalogue_records
"""

DISTINCT_NORMALISED_REGIONS_SQL = f"""
SELECT count(DISTINCT {_title_case_sql('region')}) AS regions FROM catalogue_records
"""

TOP_NORMALISED_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, region_normalised ASC NULLS FIRST) AS INTEGER) AS rank,
       region_normalised, records
FROM (SELECT {_title_case_sql('region')} AS region_normalised, count(*) AS records FROM catalogue_records GROUP BY 1)
QUALIFY rank <= 10
"""
