"""The warehouse after each load: against SQL, after stops, with blocked and late input made up for the test."""

import datetime as dt
import os
import subprocess
import sys

import pytest

from tests.oracle import assert_same, duck
from tests.test_history import  UTC
from vitrine.plans import history, refresh
from vitrine.plans.production import BUILD_DEPARTMENT_DIMENSION_SQL, PROMOTE_TO_PRODUCTION_SQL
from vitrine.session import scratch_path
from vitrine.sources.tables import staging, withdrawals

WITHDRAWALS = "withdrawal_id long, item_key string, withdrawn_at timestamp, reason string"


def ledger(rows):
    return [tuple(r)[1:] for r in sorted(rows.collect())]


@pytest.fixture
def target(spark):
    return refresh.Warehouse(spark, scratch_path(spark, "t_warehouse"), "museum_tests")


def test_names_hold_the_tables_of_the_last_load(spark, sf0001, target):
    loads, requests = staging(spark, sf0001), withdrawals(spark, sf0001)
    first = refresh.refresh_warehouse(target, loads, requests)
    assert first.count() == loads.select("load_timestamp_utc").distinct().count()
    con, fresh = duck(sf0001), spark.newSession()
    last = loads.agg({"load_timestamp_utc": "max"}).first()[0]
    until = "(SELECT * FROM withdrawals WHERE withdrawn_at <= (SELECT max(load_timestamp_utc) FROM staging_loads))"
    replayed = history.HISTORY_REPLAY_SQL.replace("FROM withdrawals", f"FROM {until}")
    assert_same(fresh.table("museum_tests.production"), con, PROMOTE_TO_PRODUCTION_SQL)
    assert_same(fresh.table("museum_tests.department_dimension"), con, BUILD_DEPARTMENT_DIMENSION_SQL)
    assert_same(fresh.sql("SELECT * FROM museum_tests.catalogue_current UNION ALL SELECT * FROM museum_tests.catalogue_archive"),
                con, replayed)
    assert_same(fresh.table("museum_tests.region_profile").select("region", "records"), con,
                f"SELECT region, count(*) FROM staging_loads WHERE region IS NOT NULL AND load_timestamp_utc = '{last.astimezone(UTC)}' GROUP BY 1")
    assert_same(fresh.table("museum_tests.refresh_runs"), con, refresh.WAREHOUSE_REFRESH_SQL)
    again = refresh.refresh_warehouse(refresh.Warehouse(spark, target.base, "museum_tests"), loads, requests)
    assert ledger(again) == ledger(first) and len(target.history.commits()) == len(
        refresh.Warehouse(spark, target.base).history.commits())
