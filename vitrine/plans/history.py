"""Catalogue history jobs: open versions, upserts, versioning, withdrawals, as-of queries.

The replay jobs keep history in a ``HistoryStore``: an empty store is filled
in one job by the window backfill; a store that already holds history takes
each new load (with the withdrawals that follow it) as one committed step,
as the daily job does, and a stopped replay resumes after its last
committed step. Change labels and per-load counts are derived in one pass
with window functions partitioned by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import history, warehouse
from vitrine.session import scratch_path
from vitrine.sources.history_store import HistoryStore, StaleLoadError, instant
from vitrine.sources.tables import staging, withdrawals

# Instant of the point-in-time query: 2025-04-01 00:00:00 UTC.
AS_OF_INSTANT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)

VERSION_SCHEMA = T.StructType([
    T.StructField("item_key", T.StringType()), T.StructField("item_name", T.StringType()),
    T.StructField("author", T.StringType()), T.StructField("created_year", T.IntegerType()),
    T.StructField("department", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("date_import_utc", T.TimestampType()), T.StructField("source_system", T.StringType()),
    T.StructField("sys_start_time", T.TimestampType()), T.StructField("sys_end_time", T.TimestampType()),
])


def open_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest staging load prepared as history input (repeated keys set aside)."""
    return history.prepare_loads(warehouse.latest_load(staging(spark, root)))


def load_times(staging_rows: DataFrame) -> list:
    """The distinct load instants in time order (one value per load)."""
    return [r[0] for r in staging_rows.select(history.LOAD_TS).distinct().orderBy(history.LOAD_TS).collect()]


def _micros(t) -> int:
    """Microseconds since the epoch of a collected timestamp."""
    return int(round(t.timestamp() * 1_000_000))


def _catch_up_withdrawals(store: HistoryStore, rows: DataFrame, until) -> None:
    """Apply withdrawals made since the last load (before ``until``) that the store has not seen yet.

    One made before the last load would have changed what that load did, so it
    raises ``StaleLoadError`` if its version is still open.
    """
    done, at = store.applied_through(), F.col("withdrawn_at")
    missed = history.earliest_withdrawals(store.current(), rows if until is None else rows.where(at < F.lit(until)))
    late, due = missed.agg(F.count_if(F.col("_retire_at") < F.lit(done)), F.count(F.lit(1))).first()
    if late:
        raise StaleLoadError(f"{late} withdrawals from before the load at {done} came in after it")
    if due:
        store.apply(None, None, rows if until is None else rows.where(at < F.lit(until)), applied_through=done)


def replay(store: HistoryStore, staging_rows: DataFrame, withdrawal_rows: DataFrame | None = None,
           stepwise: bool = False) -> HistoryStore:
    """Apply every load not yet applied, each with the withdrawals up to the next load.

    An empty store is filled in one job by the window backfill (unless
    ``stepwise``); a store that already holds history applies the pending
    loads one committed step at a time, as the daily job does. All pending
    loads are prepared in one pass and written once, partitioned by load,
    so each step reads only its own partition. A withdrawal at the same
    instant as a load applies after it; one before the first load has
    nothing to close. Withdrawals that came in since the last replay apply
    before the next load, or by themselves when no load is pending. A load
    that comes in after a later one was applied raises ``StaleLoadError``.
    """
    times = load_times(staging_rows)
    done = store.applied_through()
    pending = [t for t in times if done is None or instant(t) > instant(done)]
    late = {instant(t) for t in times} - {instant(t) for t in pending} - store.applied_loads()
    if late:
        raise StaleLoadError(f"loads at {sorted(late)} came in after the load at {done}")
    if done is not None and withdrawal_rows is not None:
        _catch_up_withdrawals(store, withdrawal_rows, pending[0] if pending else None)
    if not pending:
        return store
    prepared = history.prepare_loads(staging_rows.where(F.col(history.LOAD_TS) >= F.lit(pending[0])))
    if done is None and not stepwise:
        versions = history.version_history(prepared, withdrawal_rows)
        store.backfill(versions, times)
        return store
    spark = staging_rows.sparkSession
    prepared_path = f"{store.base}/_prepared/{_micros(pending[0])}"
    (prepared.withColumn("_load", F.unix_micros(F.col(history.START)))
     .write.mode("overwrite").partitionBy("_load").parquet(prepared_path))
    staged = spark.read.schema(T.StructType(VERSION_SCHEMA.fields + [T.StructField("_load", T.LongType())])).parquet(
        prepared_path)
    for t in pending:
        i = times.index(t)
        batch = None
        if withdrawal_rows is not None:
            at = F.col("withdrawn_at")
            cond = at >= F.lit(t)
            if i + 1 < len(times):
                cond = cond & (at < F.lit(times[i + 1]))
            batch = withdrawal_rows.where(cond)
        incoming = staged.where(F.col("_load") == _micros(t)).select(*history.VERSION_COLUMNS)
        store.apply(t, incoming, batch, applied_through=t)
    return store


CURRENT_VIEW, ARCHIVE_VIEW = "catalogue_current", "catalogue_archive"


def new_store(spark: SparkSession, name: str, buckets: int | None = None) -> HistoryStore:
    """A fresh store whose commits publish the ``catalogue_current`` and ``catalogue_archive`` views.

    ``buckets`` keeps each version bucketed by key, for daily steps over a
    large current table (see ``HistoryStore``).
    """
    return HistoryStore(spark, scratch_path(spark, name), VERSION_SCHEMA, fresh=True,
                        names=(CURRENT_VIEW, ARCHIVE_VIEW), buckets=buckets)


def upsert_current(spark: SparkSession, root: str) -> DataFrame:
    """The current table after applying every staging load in time order."""
    return replay(new_store(spark, "history_current"), staging(spark, root)).current()


def apply_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current and archived versions after applying every staging load in time order."""
    return replay(new_store(spark, "history_versions"), staging(spark, root)).versions()


def retire_withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """Withdraw records from the final current table; returns the retired versions.

    The step writes the new current table without them and appends them to
    the archive of the same store.
    """
    store = replay(new_store(spark, "history_retire"), staging(spark, root))
    store.apply(None, None, withdrawals(spark, root), applied_through=store.applied_through())
    return store.closed_by_last_step()


def history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every version after replaying all loads and withdrawals in time order."""
    return replay(new_store(spark, "history_replay"), staging(spark, root), withdrawals(spark, root)).versions()


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every version from all loads and withdrawals in one pass; equals the step-by-step replay."""
    return backfill_versions(spark, root)


def quarantined_load_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per load, the trimmed keys set aside for occurring more than once in it, with their row counts."""
    shaped = history.shape_versions(staging(spark, root))
    return (shaped.groupBy(F.col(history.START).alias(history.LOAD_TS), history.KEY)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


QUARANTINED_LOAD_KEYS_SQL = """
SELECT load_timestamp_utc, trim(item_key, ' ') AS item_key, count(*) AS rows FROM staging_loads
WHERE item_key IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def backfill_versions(spark: SparkSession, root: str, with_withdrawals: bool = True) -> DataFrame:
    """The same versions as the replay, derived in one pass with windows partitioned by key."""
    prepared = history.prepare_loads(staging(spark, root))
    w = withdrawals(spark, root) if with_withdrawals else None
    return history.version_history(prepared, w).select(*history.VERSION_COLUMNS)


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each prepared key of the latest load labelled new, changed or unchanged."""
    rows = staging(spark, root)
    labelled = history.load_changes(history.prepare_loads(rows))
    newest = rows.agg(F.max(history.LOAD_TS)).scalar()
    return labelled.where(F.col(history.START) == newest).select(history.KEY, "change")


def change_counts_per_load(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged, absent and quarantined keys of each load."""
    rows = staging(spark, root)
    labelled = history.load_changes(history.prepare_loads(rows))
    per_load = labelled.groupBy(F.col(history.START).alias(history.LOAD_TS)).agg(
        F.count_if(F.col("change") == "new").alias("new_keys"),
        F.count_if(F.col("change") == "changed").alias("changed_keys"),
        F.count_if(F.col("change") == "unchanged").alias("unchanged_keys"))
    quarantined = (history.repeated_in_load(history.shape_versions(rows))
                   .groupBy(F.col(history.START).alias(history.LOAD_TS))
                   .agg(F.count(F.lit(1)).alias("quarantined_keys")))
    loads = rows.select(history.LOAD_TS).distinct()
    counts = (loads.join(per_load, history.LOAD_TS, "left").join(quarantined, history.LOAD_TS, "left")
              .na.fill(0, ["new_keys", "changed_keys", "unchanged_keys", "quarantined_keys"]))
    # One row per load: the running total over loads stays as small as the number of loads.
    seen_before = F.coalesce(F.sum("new_keys").over(
        Window.orderBy(history.LOAD_TS).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select(history.LOAD_TS, "new_keys", "changed_keys", "unchanged_keys",
                         (seen_before - F.col("changed_keys") - F.col("unchanged_keys")).alias("absent_keys"),
                         "quarantined_keys")


AS_OF_FUNCTION = "catalogue_as_of"
VERSIONS_VIEW = "catalogue_versions"


def register_as_of(spark: SparkSession, versions: DataFrame) -> None:
    """Publish versions as a view and a SQL table function ``catalogue_as_of(ts [, key])``."""
    versions.createOrReplaceTempView(VERSIONS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {AS_OF_FUNCTION}(at TIMESTAMP, key STRING DEFAULT NULL)
        RETURNS TABLE (item_key STRING, item_name STRING, author STRING, created_year INT, department STRING,
                       description STRING, date_import_utc TIMESTAMP, source_system STRING,
                       sys_start_time TIMESTAMP, sys_end_time TIMESTAMP)
        RETURN SELECT * FROM {VERSIONS_VIEW}
               WHERE sys_start_time <= at AND (sys_end_time IS NULL OR at < sys_end_time)
                 AND (key IS NULL OR item_key = key)""")


def as_of_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Versions valid at the as-of instant, queried through the SQL table function."""
    register_as_of(spark, history_replay(spark, root))
    return spark.sql(f"SELECT * FROM {AS_OF_FUNCTION}(TIMESTAMP '{AS_OF_INSTANT:%Y-%m-%d %H:%M:%S}+00:00')")


def check_history_periods(spark: SparkSession, root: str) -> DataFrame:
    """Broken validity periods in the replayed history (none for a valid history)."""
    return history.check_periods(history_replay(spark, root))


# SQL statements of the history results. prep: every load prepared as open versions, keys repeated
# within a load set aside; lab: prepared rows labelled against the previous load of the same key.
_HISTORY_CTES = """
prep AS (
  SELECT trim(item_key, ' ') AS item_key, trim(item_name, ' ') AS item_name, trim(author, ' ') AS author,
         CASE WHEN regexp_matches(substr(created_text, 1, 4), '^[0-9]{4}\\z')
              THEN CAST(substr(created_text, 1, 4) AS INTEGER) END AS created_year,
         trim(department, ' ') AS department, description, load_timestamp_utc AS date_import_utc, source_system,
         load_timestamp_utc AS sys_start_time, CAST(NULL AS TIMESTAMPTZ) AS sys_end_time
  FROM staging_loads WHERE item_key IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY load_timestamp_utc, trim(item_key, ' ')) = 1),
lab AS (
  SELECT *, CASE WHEN lag(sys_start_time) OVER w IS NULL THEN 'new'
                 WHEN coalesce(item_name, '') <> coalesce(lag(item_name) OVER w, '')
                   OR coalesce(author, '') <> coalesce(lag(author) OVER w, '')
                   OR coalesce(department, '') <> coalesce(lag(department) OVER w, '')
                   OR coalesce(description, '') <> coalesce(lag(description) OVER w, '')
                   OR coalesce(created_year, -1) <> coalesce(lag(created_year) OVER w, -1) THEN 'changed'
                 ELSE 'unchanged' END AS change
  FROM prep WINDOW w AS (PARTITION BY item_key ORDER BY sys_start_time)),
ver AS (
  SELECT item_key, item_name, author, created_year, department, description, date_import_utc, source_system,
         sys_start_time, lead(sys_start_time) OVER (PARTITION BY item_key ORDER BY sys_start_time) AS sys_end_time
  FROM lab WHERE change <> 'unchanged')
"""

OPEN_VERSIONS_SQL = "WITH " + _HISTORY_CTES + """
SELECT * FROM prep WHERE sys_start_time = (SELECT max(load_timestamp_utc) FROM staging_loads)
"""

UPSERT_CURRENT_SQL = "WITH " + _HISTORY_CTES + "SELECT * FROM ver WHERE sys_end_time IS NULL"

APPLY_VERSIONS_SQL = "WITH " + _HISTORY_CTES + "SELECT * FROM ver"

DETECT_CHANGES_SQL = "WITH " + _HISTORY_CTES + """
SELECT item_key, change FROM lab WHERE sys_start_time = (SELECT max(load_timestamp_utc) FROM staging_loads)
"""

CHANGE_COUNTS_PER_LOAD_SQL = "WITH " + _HISTORY_CTES + """,
loads AS (SELECT DISTINCT load_timestamp_utc FROM staging_loads),
per AS (SELECT sys_start_time AS load_timestamp_utc, count(*) FILTER (WHERE change = 'new') AS new_keys,
               count(*) FILTER (WHERE change = 'changed') AS changed_keys,
               count(*) FILTER (WHERE change = 'unchanged') AS unchanged_keys
        FROM lab GROUP BY 1),
q AS (SELECT load_timestamp_utc, count(*) AS quarantined_keys FROM (
        SELECT load_timestamp_utc, trim(item_key, ' ') AS k FROM staging_loads WHERE item_key IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
j AS (SELECT l.load_timestamp_utc, coalesce(new_keys, 0) AS new_keys, coalesce(changed_keys, 0) AS changed_keys,
             coalesce(unchanged_keys, 0) AS unchanged_keys, coalesce(quarantined_keys, 0) AS quarantined_keys
      FROM loads l LEFT JOIN per USING (load_timestamp_utc) LEFT JOIN q USING (load_timestamp_utc))
SELECT load_timestamp_utc, new_keys, changed_keys, unchanged_keys,
       coalesce(sum(new_keys) OVER (ORDER BY load_timestamp_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         - changed_keys - unchanged_keys AS absent_keys,
       quarantined_keys
FROM j
"""

RETIRE_WITHDRAWN_SQL = "WITH " + _HISTORY_CTES + """,
cur AS (SELECT * FROM ver WHERE sys_end_time IS NULL),
w AS (SELECT DISTINCT trim(item_key, ' ') AS item_key, withdrawn_at FROM withdrawals),
e AS (SELECT cur.item_key, min(w.withdrawn_at) AS retire_at FROM cur JOIN w
        ON cur.item_key = w.item_key AND w.withdrawn_at >= cur.sys_start_time GROUP BY cur.item_key)
SELECT cur.item_key, item_name, author, created_year, department, description, date_import_utc, source_system,
       sys_start_time, e.retire_at AS sys_end_time
FROM cur JOIN e ON cur.item_key = e.item_key
"""

# Loads and withdrawals as one event sequence per key; a withdrawal applies after a load at the same instant.
_REPLAY_CTES = _HISTORY_CTES + """,
ev AS (
  SELECT item_key, item_name, author, created_year, department, description, date_import_utc, source_system,
         sys_start_time AS t, 0 AS kind FROM prep
  UNION ALL
  SELECT DISTINCT trim(item_key, ' '), NULL, NULL, NULL, NULL, NULL, NULL, NULL, withdrawn_at, 1 FROM withdrawals),
evl AS (
  SELECT *, lag(kind) OVER w AS pk,
         CASE WHEN lag(kind) OVER w IS NULL OR lag(kind) OVER w = 1 THEN 'new'
              WHEN coalesce(item_name, '') <> coalesce(lag(item_name) OVER w, '')
                OR coalesce(author, '') <> coalesce(lag(author) OVER w, '')
                OR coalesce(department, '') <> coalesce(lag(department) OVER w, '')
                OR coalesce(description, '') <> coalesce(lag(description) OVER w, '')
                OR coalesce(created_year, -1) <> coalesce(lag(created_year) OVER w, -1) THEN 'changed'
              ELSE 'unchanged' END AS change
  FROM ev WINDOW w AS (PARTITION BY item_key ORDER BY t, kind)),
eff AS (SELECT *, lead(t) OVER (PARTITION BY item_key ORDER BY t, kind) AS next_t FROM evl
        WHERE (kind = 0 AND change <> 'unchanged') OR (kind = 1 AND pk = 0)),
rep AS (SELECT item_key, item_name, author, created_year, department, description, date_import_utc, source_system,
               t AS sys_start_time, next_t AS sys_end_time FROM eff WHERE kind = 0)
"""

HISTORY_REPLAY_SQL = "WITH " + _REPLAY_CTES + "SELECT * FROM rep"

HISTORY_BACKFILL_SQL = HISTORY_REPLAY_SQL

AS_OF_SNAPSHOT_SQL = "WITH " + _REPLAY_CTES + """
SELECT * FROM rep WHERE sys_start_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND (sys_end_time IS NULL OR TIMESTAMPTZ '2025-04-01 00:00:00+00' < sys_end_time)
"""
