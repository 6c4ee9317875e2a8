"""Bring the warehouse up to date after a staging load.

    python -m vitrine warehouse-refresh /data/tables --warehouse /data/warehouse --database museum --clock 2025-06-01

One run takes one load through every table: the department dimension, the
production table, the quarantine of repeated keys, the version history and
four reports. All of them are written to fresh folders. A row in the ledger of runs then
makes them valid together, and the names in the catalog are pointed at them.
A run that stops halfway leaves all names as they were and is done again; a
load that stands in the ledger is never applied twice.

With a metastore that outlives the session, so do the names. Where the catalog is kept
in memory only, ``Warehouse.publish_names`` gives them to a new application.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import plausible_year, trim_spaces
from vitrine.operators import history, reports, warehouse
from vitrine.plans.history import HISTORY_REPLAY_SQL, VERSION_SCHEMA, load_times, replay
from vitrine.plans.history_audit import correct_withdrawals
from vitrine.plans.production import report_dimension_violations
from vitrine.session import scratch_path
from vitrine.sources.history_store import HistoryStore, instant
from vitrine.sources.named_views import publish_view
from vitrine.sources.paths import exists
from vitrine.sources.tables import staging, withdrawals

log = logging.getLogger(__name__)

# The command's catalog: names last beyond the session.
SESSION_SETTINGS = {"spark.sql.catalogImplementation": "hive"}
CURRENT_YEAR = 2025
LOAD_TS = history.LOAD_TS
LEDGER_COLUMNS = [LOAD_TS, "staged_rows", "promoted", "production_rows", "open_versions", "closed_versions"]
LEDGER_SCHEMA = T.StructType([
    T.StructField(LOAD_TS, T.TimestampType()), T.StructField("staged_rows", T.LongType()),
    T.StructField("promoted", T.BooleanType()), T.StructField("production_rows", T.LongType()),
    T.StructField("open_versions", T.LongType()), T.StructField("closed_versions", T.LongType()),
    T.StructField("folder", T.StringType()), T.StructField("production", T.StringType())])
REPORTS = {
    "author_presence_by_department": lambda rows: reports.presence_by(rows, "department", "author"),
    "region_profile": lambda rows: reports.group_profile(
        rows, "region", {"departments": "department", "authors": "author"}, "description"),
    "top_authors_per_region": lambda rows: reports.top_n_per_group(rows, "region", "author", 5),
    "description_length_buckets": lambda rows: reports.length_histogram(rows, "description"),
}


def repeated_key_rows(load: DataFrame, current_year: int) -> DataFrame:
    """The staged rows whose trimmed key occurs more than once in the load.

    None of them enters the history. ``in_production`` marks those that
    production takes all the same, as the only row of their key with a plausible year.
    """
    rows = load.where(F.col("item_key").isNotNull()).select(
        "*", trim_spaces("item_key").alias("trimmed_key"), plausible_year("created_text", current_year).isNotNull().alias("dated"))
    repeated = rows.groupBy("trimmed_key").agg(F.count("*").alias("copies"), F.count_if("dated").alias("dated_copies"))
    return (rows.join(repeated.where("copies > 1"), "trimmed_key")
            .withColumn("in_production", F.col("dated") & (F.col("dated_copies") == 1))
            .drop("dated", "copies", "dated_copies"))


class Warehouse:
    """The warehouse's tables below one folder, and their names in one database of the catalog."""

    def __init__(self, spark: SparkSession, base: str, database: str = "museum"):
        self.spark, self.base, self.database = spark, base.rstrip("/"), database
        self.history = HistoryStore(spark, f"{self.base}/history", VERSION_SCHEMA)

    def ledger(self) -> DataFrame:
        """One row per applied load, with the folders that hold its tables."""
        runs = f"{self.base}/ledger/*"
        if not exists(self.spark, runs):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(runs)

    def _write(self, rows: DataFrame, path: str) -> str:
        rows.write.mode("errorifexists").parquet(path)
        return path

    def apply_load(self, load_time: dt.datetime, staging_rows: DataFrame, withdrawal_rows: DataFrame, current_year: int,
                   before: T.Row | None) -> None:
        """Write every table for one load and enter it in the ledger; ``before`` is the ledger's last row."""
        load = staging_rows.where(F.col(LOAD_TS) == F.lit(load_time))
        run = uuid.uuid4().hex[:12]
        folder = f"{self.base}/loads/{run}"
        tables = {"department_dimension": warehouse.build_dimension(load), "quarantine": repeated_key_rows(load, current_year),
                  **{name: report(load) for name, report in REPORTS.items()}}
        # These jobs don't depend on each other, so the cluster may run them side by side.
        with ThreadPoolExecutor(len(tables)) as together:
            list(together.map(lambda name: self._write(tables[name], f"{folder}/{name}"), tables))
        report_dimension_violations(self.spark.read.parquet(f"{folder}/department_dimension"))

        candidates = warehouse.production_candidates(load, current_year)
        broken = {r.check_name: r.violations for r in warehouse.load_contract_violations(candidates).collect()
                  if r.check_name != "duplicate_key" and r.violations}
        if broken:
            log.error("load of %s is not promoted, production stays as it was: %s", load_time, broken)
        if not broken or before is None:
            fresh = candidates.limit(0) if broken else warehouse.without_repeated_keys(candidates)
            production = self._write(fresh, f"{folder}/production")
        else:
            production = before.production

        at, applied = F.col("withdrawn_at"), self.history.applied_through()
        if applied is not None:
            correct_withdrawals(self.history, staging_rows, withdrawal_rows.where(at <= F.lit(applied)))
        replay(self.history, staging_rows.where(F.col(LOAD_TS) <= F.lit(load_time)), withdrawal_rows.where(at <= F.lit(load_time)))
        row = (load_time, load.count(), not broken, self.spark.read.parquet(production).count(),
               self.history.current().count(), self.history.archive().count(), folder, production)
        self._write(self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1), f"{self.base}/ledger/{run}")
        log.info("load of %s: %d staged rows, %d in production", *row[:2], row[3])

    def publish_names(self) -> None:
        """Point the catalog's names at the tables of the ledger's last load."""
        runs = self.ledger().orderBy(LOAD_TS).collect()
        if not runs:
            return
        last = runs[-1]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        tables = {name: [f"{last.folder}/{name}"] for name in ("department_dimension", *REPORTS)}
        tables |= {"production": [last.production], "quarantine": [f"{r.folder}/quarantine" for r in runs]}
        for name, folders in tables.items():
            publish_view(self.spark, f"{self.database}.{name}", folders, self.spark.read.parquet(folders[0]).columns)
        self.history.publish_names(f"{self.database}.catalogue_current", f"{self.database}.catalogue_archive")
        ledger = [f"{self.base}/ledger/{r.folder.rsplit('/', 1)[1]}" for r in runs]
        publish_view(self.spark, f"{self.database}.refresh_runs", ledger, LEDGER_COLUMNS)


def refresh_warehouse(target: Warehouse, staging_rows: DataFrame, withdrawal_rows: DataFrame,
                      current_year: int = CURRENT_YEAR) -> DataFrame:
    """Apply every load that the ledger lacks, in time order, and return the ledger.

    Withdrawals dated up to a load take effect with it; those that come in later correct the history. A load that breaks a width rule of the production
    table leaves that table as it was; its history and reports are kept all the same.
    """
    done = target.ledger().orderBy(LOAD_TS).collect()
    known = {instant(r[LOAD_TS]) for r in done}
    for load_time in load_times(staging_rows):
        if instant(load_time) not in known:
            target.apply_load(load_time, staging_rows, withdrawal_rows, current_year, done[-1] if done else None)
            done = target.ledger().orderBy(LOAD_TS).collect()
    target.publish_names()
    return target.ledger().select(*LEDGER_COLUMNS)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build a warehouse from all staging loads, one run after another, and return its ledger."""
    target = Warehouse(spark, scratch_path(spark, "refreshed-warehouse"))
    return refresh_warehouse(target, staging(spark, root), withdrawals(spark, root))


# The tables after each load, derived from what was known at its time. v holds the versions that were open or closed then.
WAREHOUSE_REFRESH_SQL = """
WITH t AS (SELECT load_timestamp_utc AS loaded_at, count(*) AS staged_rows FROM staging_loads GROUP BY 1),
c AS (SELECT load_timestamp_utc AS loaded_at, trim(item_key, ' ') AS item_key, department, source_system FROM staging_loads
      WHERE item_key IS NOT NULL AND regexp_matches(substr(trim(created_text, ' '), 1, 4), '^[12][0-9]{3}\\z')
        AND TRY_CAST(substr(trim(created_text, ' '), 1, 4) AS INTEGER) BETWEEN 1000 AND 2025),
k AS (SELECT loaded_at, item_key, count(*) AS copies,
             bool_or(length(item_key) > 20 OR coalesce(length(trim(department, ' ')) > 30, false)
                     OR coalesce(length(source_system) > 20, false)) AS wide FROM c GROUP BY 1, 2),
p AS (SELECT t.loaded_at, t.staged_rows, NOT coalesce(bool_or(wide), false) AS promoted, count(*) FILTER (WHERE copies = 1) AS rows
      FROM t LEFT JOIN k USING (loaded_at) GROUP BY 1, 2),
v AS (""" + HISTORY_REPLAY_SQL + """)
SELECT p.loaded_at AS load_timestamp_utc, p.staged_rows, p.promoted,
       coalesce((SELECT arg_max(q.rows, q.loaded_at) FROM p q WHERE q.promoted AND q.loaded_at <= p.loaded_at), 0) AS production_rows,
       (SELECT count(*) FROM v WHERE sys_start_time <= p.loaded_at AND (sys_end_time IS NULL OR sys_end_time > p.loaded_at)) AS open_versions,
       (SELECT count(*) FROM v WHERE sys_end_time <= p.loaded_at) AS closed_versions
FROM p
"""


def main(spark: SparkSession, argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="vitrine warehouse-refresh", description="Apply new staging loads to the warehouse.")
    parser.add_argument("source", help="folder holding staging_loads.parquet and withdrawals.parquet")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse's tables")
    parser.add_argument("--database", default="museum", help="database of the catalog that holds their names")
    parser.add_argument("--clock", type=dt.date.fromisoformat, default=dt.date.today(),
                        help="date of the run; later years of creation are implausible")
    args = parser.parse_args(argv)
    refresh_warehouse(Warehouse(spark, args.warehouse, args.database), staging(spark, args.source),
                      withdrawals(spark, args.source), args.clock.year).orderBy(LOAD_TS).show(1000, truncate=False)
