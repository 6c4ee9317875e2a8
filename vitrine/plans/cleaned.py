"""The cleaned catalogue model, its data tests, the published report views and the daily job."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import RunClock, date_or_bare_year
from vitrine.operators import cleaning, quality
from vitrine.plans import catalogue_reports as reports
from vitrine.plans.loads import LOAD_PROCESS, SOURCE_SYSTEM, STAGING_BUSINESS, load_staging
from vitrine.session import scratch_path
from vitrine.sources.json_files import read_through_snapshot
from vitrine.sources.tables import catalogue
from vitrine.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_CLOCK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
MODEL_VIEW = "cleaned_model"


def staged_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in STAGING_BUSINESS.fields])


def cleaned_model(spark: SparkSession, root: str) -> DataFrame:
    """Keyed rows with 'inconnu' for missing text and descriptions cut to 300 characters, as a view."""
    cleaning.cleaned_model(staged_columns(catalogue(spark, root))).createOrReplaceTempView(MODEL_VIEW)
    return spark.table(MODEL_VIEW)


CLEANED_MODEL_SQL = """
SELECT coalesce(item_name, 'inconnu') AS item_name, coalesce(author, 'inconnu') AS author,
       coalesce(created_text, 'inconnu') AS created_text, coalesce(region, 'inconnu') AS region,
       coalesce(department, 'inconnu') AS department, substr(description, 1, 300) AS description
FROM catalogue_records WHERE item_key IS NOT NULL
"""


def model_tests(model: DataFrame, clock: RunClock) -> DataFrame:
    """Data tests of the model: failing rows and verdict per test, in one scan."""
    return quality.test_verdicts(model, {
        "not_null_created_text": F.col("created_text").isNull(),
        "not_null_region": F.col("region").isNull(),
        "created_not_future": date_or_bare_year("created_text") > clock.date,
    })


def cleaned_model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Not-null tests on creation date and region, and the creation date not in the future."""
    return model_tests(cleaned_model(spark, root), RunClock(DEFAULT_CLOCK))


_PARSED_CREATED_SQL = """CASE
  WHEN regexp_matches(trim(created_text, ' '), '^[0-9]{4}\\z') THEN try_cast(trim(created_text, ' ') || '-01-01' AS DATE)
  WHEN regexp_matches(trim(created_text, ' '), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z')
  THEN try_cast(printf('%s-%02d-%02d', split_part(trim(created_text, ' '), '-', 1),
                       CAST(split_part(trim(created_text, ' '), '-', 2) AS INTEGER),
                       CAST(split_part(trim(created_text, ' '), '-', 3) AS INTEGER)) AS DATE) END"""

CLEANED_MODEL_TESTS_SQL = f"""
WITH m AS ({CLEANED_MODEL_SQL}),
c AS (SELECT count(*) FILTER (WHERE created_text IS NULL) AS a, count(*) FILTER (WHERE region IS NULL) AS b,
             count(*) FILTER (WHERE {_PARSED_CREATED_SQL} > DATE '2025-06-01') AS f FROM m)
SELECT 'not_null_created_text' AS test, a AS failing_rows, a = 0 AS passed FROM c
UNION ALL SELECT 'not_null_region', b, b = 0 FROM c
UNION ALL SELECT 'created_not_future', f, f = 0 FROM c
"""

PUBLISHED_REPORTS = {
    "author_presence_by_department": reports.author_presence_by_department,
    "region_profile": reports.region_profile,
    "top_authors_per_region": reports.top_authors_per_region,
    "description_length_buckets": reports.description_length_buckets,
}


def publish_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish four staging reports and the model under SQL names; row count per name via SQL.

    Each report job publishes its own view; the counts are read back through the SQL names.
    """
    for job in PUBLISHED_REPORTS.values():
        job(spark, root)
    cleaned_model(spark, root)
    names = list(PUBLISHED_REPORTS) + [MODEL_VIEW]
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))


class DataTestFailure(RuntimeError):
    """A data test of the daily job failed; ``verdicts`` holds every test's result."""

    def __init__(self, verdicts: DataFrame, failed: list[str]):
        super().__init__(f"data tests failed: {', '.join(failed)}")
        self.verdicts = verdicts
        self.failed = failed


@dataclass
class DailyTargets:
    snapshot: str
    enriched: str
    tables: str
    model: str


def daily_targets(spark: SparkSession, name: str = "daily") -> DailyTargets:
    base = scratch_path(spark, name)
    return DailyTargets(f"{base}/snapshot", f"{base}/enriched", f"{base}/tables", f"{base}/model")


def run_daily(spark: SparkSession, source: str, targets: DailyTargets, source_system: str = SOURCE_SYSTEM,
              load_process: str = LOAD_PROCESS, clock: RunClock | None = None) -> DataFrame:
    """Extract through the snapshot, enrich, load staging, build the model, then test it.

    Each step reads what the previous one wrote: the model is built only from
    the committed staging table and the tests run on the written model. The
    run raises ``DataTestFailure`` when a test fails.
    """
    clock = clock or RunClock()
    raw = read_through_snapshot(spark, source, targets.snapshot)
    cleaning.enrich(raw, clock).write.mode("errorifexists").parquet(targets.enriched)
    staging_table = VersionedTable(spark, targets.tables, "staging", fresh=True)
    load_staging(raw, staging_table, source_system, load_process, clock)
    cleaning.cleaned_model(staging_table.read()).write.mode("errorifexists").parquet(targets.model)
    model = spark.read.parquet(targets.model)
    model.createOrReplaceTempView(MODEL_VIEW)
    verdicts = model_tests(model, clock)
    rows = verdicts.collect()
    failed = [r["test"] for r in rows if not r["passed"]]
    result = spark.createDataFrame(rows, verdicts.schema)
    if failed:
        raise DataTestFailure(result, failed)
    log.info("daily run passed %d data tests", len(rows))
    return result

PUBLISH_REPORT_VIEWS_SQL = """
SELECT 'author_presence_by_department' AS view_name, count(DISTINCT department) AS row_count
FROM catalogue_records WHERE department IS NOT NULL
UNION ALL SELECT 'region_profile', count(DISTINCT region) FROM catalogue_records WHERE region IS NOT NULL
UNION ALL SELECT 'top_authors_per_region', count(*) FROM (
  SELECT region, author, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, author) AS rk
  FROM catalogue_records WHERE region IS NOT NULL AND author IS NOT NULL GROUP BY region, author) WHERE rk <= 5
UNION ALL SELECT 'description_length_buckets', count(DISTINCT CASE WHEN description IS NULL THEN 0
  WHEN length(description) < 50 THEN 1 WHEN length(description) < 100 THEN 2 WHEN length(description) < 200 THEN 3
  WHEN length(description) < 500 THEN 4 ELSE 5 END) FROM catalogue_records
UNION ALL SELECT 'cleaned_model', count(*) FROM catalogue_records WHERE item_key IS NOT NULL
"""
