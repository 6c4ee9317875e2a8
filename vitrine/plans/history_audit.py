"""What changed in the versioned catalogue, and corrections of it when requests come in late."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import trim_spaces
from vitrine.operators import history
from vitrine.operators.history import END, KEY, START
from vitrine.plans.history import HISTORY_REPLAY_SQL, history_replay
from vitrine.sources.history_store import HistoryStore


def catalogue_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every record that a load changed, with its old and new value."""
    return history.change_log(history_replay(spark, root))


CATALOGUE_CHANGE_LOG_SQL = "WITH rep AS (" + HISTORY_REPLAY_SQL + """),
pairs AS (SELECT n AS n, o AS o FROM rep n JOIN rep o ON n.item_key = o.item_key AND n.sys_start_time = o.sys_end_time)
""" + " UNION ALL ".join(f"""
SELECT n.item_key AS item_key, n.sys_start_time AS changed_at, '{field}' AS field, CAST(o.{field} AS VARCHAR) AS old_value,
       CAST(n.{field} AS VARCHAR) AS new_value, n.source_system AS source_system
FROM pairs WHERE coalesce(CAST(o.{field} AS VARCHAR), '') <> coalesce(CAST(n.{field} AS VARCHAR), '')
""" for field in history.LOGGED_FIELDS)

CORRECTION_SCHEMA = "item_key string, sys_start_time timestamp, correction string, old_end timestamp, new_end timestamp"


def _missed_keys(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Keys with a withdrawal inside a version's period: it would have ended the version, had it been known."""
    asked = requests.select(trim_spaces(KEY).alias("asked_key"), "withdrawn_at").distinct()
    inside = ((F.col(KEY) == F.col("asked_key")) & (F.col("withdrawn_at") >= F.col(START))
              & (F.col(END).isNull() | (F.col("withdrawn_at") < F.col(END))))
    return versions.select(KEY, START, END).join(asked, inside).select(KEY).distinct()


def correct_withdrawals(store: HistoryStore, staging_rows: DataFrame, withdrawal_rows: DataFrame) -> DataFrame:
    """Correct the stored history for withdrawals that came in after later loads; returns the versions that changed.

    ``withdrawal_rows`` holds all requests known by now and ``staging_rows`` the loads that the store has applied.
    Only the keys of requests that the store has missed are derived again from their loads. Each row of the
    result is a version that was ``added`` or ``closed_earlier``, with its end before and after. Requests that
    have been applied, or have no effect, change nothing.
    """
    spark, folder = staging_rows.sparkSession, f"{store.base}/_corrections/{uuid.uuid4().hex[:12]}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    keys = written(_missed_keys(store.versions(), withdrawal_rows), "keys")
    if keys.isEmpty():
        return spark.createDataFrame([], CORRECTION_SCHEMA)
    wanted = keys.select(F.col(KEY).alias("wanted_key"))

    def of_keys(rows: DataFrame) -> DataFrame:
        return rows.join(wanted, trim_spaces(rows[KEY]) == F.col("wanted_key"), "left_semi")

    loads = of_keys(staging_rows.where(F.col(history.LOAD_TS) <= F.lit(store.applied_through())))
    derived = written(history.version_history(history.prepare_loads(loads), of_keys(withdrawal_rows))
                      .select(*history.VERSION_COLUMNS), "versions")
    stored = of_keys(store.versions()).select(KEY, START, F.col(END).alias("old_end"), F.lit(True).alias("was_there"))
    changed = (derived.join(stored, [KEY, START], "left")
               .where(F.col("was_there").isNull() | ~F.col(END).eqNullSafe(F.col("old_end")))
               .select(KEY, START, F.when(F.col("was_there"), "closed_earlier").otherwise("added").alias("correction"), "old_end",
                       F.col(END).alias("new_end")))
    changed = written(changed, "changed")
    if not changed.isEmpty():
        store.replace_keys(keys, derived)
    return changed
