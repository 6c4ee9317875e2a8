"""Profiling, anomaly rules, deduplication and cleaning of the raw catalogue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import percent
from vitrine.operators import cleaning, quality
from vitrine.operators.domains import value_domain
from vitrine.session import scratch_path
from vitrine.sources.json_files import convert_to_parquet
from vitrine.sources.tables import catalogue, territories

log = logging.getLogger(__name__)

# The catalogue anomaly rules judge creation years against this clock year.
CURRENT_YEAR = 2025
FILE_ORDER = ["source_file", "record_pos"]


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and percent for every catalogue column."""
    return quality.null_profile(catalogue(spark, root))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    domain = quality.region_domain_from(territories(spark, root))
    return quality.flag_anomalies(catalogue(spark, root), domain, CURRENT_YEAR)


def flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The four three-valued anomaly flags of every record."""
    return _flagged(spark, root).select(*FILE_ORDER, *quality.ANOMALY_RULES)


FLAG_ANOMALIES_SQL = """
SELECT c.source_file, c.record_pos,
       c.item_key IS NULL AS missing_key,
       CASE WHEN regexp_matches(c.created_text, '^[+-]?[0-9]+\\z')
            THEN coalesce(NOT (try_cast(c.created_text AS BIGINT) BETWEEN -3000 AND 2025), true) END AS bad_date,
       CASE WHEN c.region IS NOT NULL THEN d.region IS NULL END AS unknown_region,
       length(c.description) < 10 AS short_description
FROM catalogue_records c
LEFT JOIN (SELECT DISTINCT region FROM territories) d ON c.region = d.region
"""


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records failing each anomaly rule and their percent of all records."""
    return quality.anomaly_summary(_flagged(spark, root))


ANOMALY_SUMMARY_SQL = """
WITH f AS (""" + FLAG_ANOMALIES_SQL + """),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE missing_key) AS missing_key, count(*) FILTER (WHERE bad_date) AS bad_date,
             count(*) FILTER (WHERE unknown_region) AS unknown_region, count(*) FILTER (WHERE short_description) AS short_description FROM f),
u AS (SELECT 'missing_key' AS rule, missing_key AS flagged, total FROM t
      UNION ALL SELECT 'bad_date', bad_date, total FROM t
      UNION ALL SELECT 'unknown_region', unknown_region, total FROM t
      UNION ALL SELECT 'short_description', short_description, total FROM t)
SELECT rule, flagged, CASE WHEN total > 0 THEN ((20000 * flagged + total) // (2 * total)) / 100.0 END AS percent
FROM u
"""


def anomaly_samples(spark: SparkSession, root: str) -> DataFrame:
    """First five offending records in file order for the key, date and description rules."""
    cols = FILE_ORDER + ["item_key", "item_name", "created_text", "description"]
    return quality.first_offenders(_flagged(spark, root), ["missing_key", "bad_date", "short_description"],
                                   FILE_ORDER, 5, cols)


ANOMALY_SAMPLES_SQL = """
WITH f AS (""" + FLAG_ANOMALIES_SQL + """),
r AS (SELECT 'missing_key' AS rule, source_file, record_pos FROM f WHERE missing_key
      UNION ALL SELECT 'bad_date', source_file, record_pos FROM f WHERE bad_date
      UNION ALL SELECT 'short_description', source_file, record_pos FROM f WHERE short_description),
k AS (SELECT rule, CAST(row_number() OVER (PARTITION BY rule ORDER BY source_file, record_pos) AS INTEGER) AS rank,
             source_file, record_pos FROM r QUALIFY rank <= 5)
SELECT DISTINCT k.rule, k.rank, k.source_file, k.record_pos, c.item_key, c.item_name, c.created_text, c.description
FROM k JOIN catalogue_records c USING (source_file, record_pos)
"""


def unknown_regions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL region values outside the territories' region domain."""
    domain = quality.region_domain_from(territories(spark, root))
    return quality.values_outside(catalogue(spark, root), "region", domain).select("region", "records")


UNKNOWN_REGIONS_SQL = """
SELECT region, count(*) AS records FROM catalogue_records
WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM territories)
GROUP BY region
"""


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """One overall quality score from the four anomaly rules."""
    return quality.quality_score(_flagged(spark, root))


QUALITY_SCORE_SQL = """
WITH f AS (""" + FLAG_ANOMALIES_SQL + """),
t AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE missing_key) + count(*) FILTER (WHERE bad_date) + count(*) FILTER (WHERE unknown_region) + count(*) FILTER (WHERE short_description)
               AS total_flags FROM f)
SELECT total_rows, total_flags,
       CASE WHEN total_rows > 0 THEN
         ((20000 * (4 * total_rows - total_flags) + 4 * total_rows) // (8 * total_rows)) / 100.0 END AS score
FROM t
"""


def region_value_domain(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-NULL region values with their 0-based positions."""
    return value_domain(catalogue(spark, root), "region")


REGION_VALUE_DOMAIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS position, region
FROM (SELECT DISTINCT region FROM catalogue_records WHERE region IS NOT NULL)
"""


def fill_missing_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned-model text columns with 'inconnu' in place of NULL."""
    df = catalogue(spark, root).select(*FILE_ORDER, *cleaning.CLEANED_TEXT_COLUMNS)
    return cleaning.fill_missing(df, cleaning.CLEANED_TEXT_COLUMNS)


FILL_MISSING_PLACEHOLDERS_SQL = """
SELECT source_file, record_pos, coalesce(item_name, 'inconnu') AS item_name, coalesce(author, 'inconnu') AS author,
       coalesce(created_text, 'inconnu') AS created_text, coalesce(region, 'inconnu') AS region,
       coalesce(department, 'inconnu') AS department
FROM catalogue_records
"""


class CleaningRun:
    """Rows of a cleaning run plus the row counts observed while they are computed."""

    def __init__(self, rows: DataFrame, observations: dict[str, Observation]):
        self.rows = rows
        self._observations = observations

    def report(self) -> list[dict]:
        """Rows before and after each step; available once ``rows`` has been computed."""
        counts = {k: o.get.get("rows", 0) for k, o in self._observations.items()}
        return [
            {"step": "drop_missing_title", "before": counts["input"], "after": counts["titled"],
             "removed": counts["input"] - counts["titled"]},
            {"step": "keep_first_per_title_museum", "before": counts["titled"], "after": counts["kept"],
             "removed": counts["titled"] - counts["kept"]},
        ]


def clean_catalogue(df: DataFrame) -> CleaningRun:
    """Drop untitled records, fill missing eras, keep the first record per (title, museum).

    Row counts are gathered with ``observe`` during the job that computes the
    rows, so the report costs no extra pass over the data.
    """
    obs = {k: Observation(f"clean_{k}") for k in ("input", "titled", "kept")}
    counted = df.observe(obs["input"], F.count(F.lit(1)).alias("rows"))
    titled = cleaning.require_present(counted, ["title"]).observe(obs["titled"], F.count(F.lit(1)).alias("rows"))
    filled = cleaning.fill_missing(titled, ["era"])
    kept = cleaning.keep_first(filled, ["title", "museum_code"], FILE_ORDER)
    return CleaningRun(kept.observe(obs["kept"], F.count(F.lit(1)).alias("rows")), obs)


PROFILE_COLUMNS = FILE_ORDER + ["item_key", "title", "museum_code", "era", "item_name", "author",
                                "created_text", "region", "department", "description"]


def profile_clean_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalogue: titled records, era filled, first per (title, museum code).

    The rows are written to the shared folder, and the row counts before and
    after each step are logged.
    """
    run = clean_catalogue(catalogue(spark, root).select(*PROFILE_COLUMNS))
    rows = convert_to_parquet(run.rows.select(*PROFILE_COLUMNS), scratch_path(spark, "clean_catalogue"))
    for step in run.report():
        log.info("%(step)s: %(before)d rows before, %(after)d after", step)
    return rows


PROFILE_CLEAN_CATALOGUE_SQL = """
SELECT source_file, record_pos, item_key, title, museum_code, coalesce(era, 'inconnu') AS era, item_name, author,
       created_text, region, department, description
FROM catalogue_records WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title, museum_code ORDER BY source_file, record_pos) = 1
"""


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per (title, museum code) group: its first record in file order and its size."""
    df = catalogue(spark, root).select(*FILE_ORDER, "title", "museum_code")
    return (cleaning.keep_first(df, ["title", "museum_code"], FILE_ORDER, count_name="group_rows")
            .select(*FILE_ORDER, "title", "museum_code", "group_rows"))


DEDUP_KEEP_FIRST_SQL = """
SELECT source_file, record_pos, title, museum_code, group_rows FROM (
  SELECT source_file, record_pos, title, museum_code,
         row_number() OVER (PARTITION BY title, museum_code ORDER BY source_file, record_pos) AS rn,
         count(*) OVER (PARTITION BY title, museum_code) AS group_rows
  FROM catalogue_records) WHERE rn = 1
"""


def museum_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies of each museum's records and the share of rules they keep, the museums to review first on top."""
    broken = [F.count_if(rule).alias(rule) for rule in quality.ANOMALY_RULES]
    museums = _flagged(spark, root).groupBy("museum_code").agg(
        F.max("museum_name").alias("museum_name"), F.count("*").alias("records"), *broken)
    judged = len(quality.ANOMALY_RULES) * F.col("records")
    kept = judged - sum(F.col(rule) for rule in quality.ANOMALY_RULES)
    return museums.select("museum_code", "museum_name", "records", "missing_key", "bad_date", "unknown_region", "short_description",
                          percent(kept, judged).alias("score")).orderBy("score", "museum_code")


MUSEUM_QUALITY_SCORES_SQL = """
WITH f AS (""" + FLAG_ANOMALIES_SQL + """),
p AS (SELECT DISTINCT source_file, record_pos, museum_code, museum_name FROM catalogue_records),
m AS (SELECT museum_code, max(museum_name) AS museum_name, count(*) AS records,
             count(*) FILTER (WHERE missing_key) AS missing_key, count(*) FILTER (WHERE bad_date) AS bad_date,
             count(*) FILTER (WHERE unknown_region) AS unknown_region,
             count(*) FILTER (WHERE short_description) AS short_description
      FROM f JOIN p USING (source_file, record_pos) GROUP BY museum_code)
SELECT *, ((20000 * (4 * records - missing_key - bad_date - unknown_region - short_description) + 4 * records)
           // (8 * records)) / 100.0 AS score FROM m
"""
