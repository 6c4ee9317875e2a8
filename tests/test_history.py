"""Versioned history: a hand-made scenario, a brute-force replay, and period checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import history
from vitrine.plans import history as jobs
from vitrine.sources.tables import staging, withdrawals

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 2, 1, tzinfo=UTC),
              dt.datetime(2025, 3, 1, tzinfo=UTC))
STAGING_SCHEMA = ("item_key string, item_name string, author string, created_text string, region string, "
                  "department string, description string, load_timestamp_utc timestamp, source_system string, "
                  "load_process string")


def _until(rows, column, last):
    return rows.where(F.col(column) <= F.lit(last))


def _brute_force(staging_rows, withdrawal_rows):
    """Sequential replay in plain Python: the rules applied one event at a time."""
    def trim(s):
        return None if s is None else s.strip(" ")

    def year(s):
        head = None if s is None else s[:4]
        return int(head) if head and len(head) == 4 and all("0" <= c <= "9" for c in head) else None

    def tracked(v):
        return tuple("" if v[c] is None else v[c] for c in ("item_name", "author", "department", "description")) + (
            -1 if v["created_year"] is None else v["created_year"],)

    loads = {}
    for r in staging_rows:
        if r["item_key"] is not None:
            loads.setdefault(r["load_timestamp_utc"], []).append(r)
    events = [(t, 0, rows) for t, rows in loads.items()]
    events += [(w["withdrawn_at"], 1, trim(w["item_key"])) for w in withdrawal_rows]
    events.sort(key=lambda e: (e[0], e[1]))
    current, archive = {}, []
    for t, kind, payload in events:
        if kind == 1:
            if payload in current and current[payload]["sys_start_time"] <= t:
                v = current.pop(payload)
                archive.append({**v, "sys_end_time": t})
            continue
        by_key = {}
        for r in payload:
            by_key.setdefault(trim(r["item_key"]), []).append(r)
        for k, rs in by_key.items():
            if len(rs) > 1:
                continue
            r = rs[0]
            v = {"item_key": k, "item_name": trim(r["item_name"]), "author": trim(r["author"]),
                 "created_year": year(r["created_text"]), "department": trim(r["department"]),
                 "description": r["description"], "date_import_utc": t, "source_system": r["source_system"],
                 "sys_start_time": t, "sys_end_time": None}
            if k not in current:
                current[k] = v
            elif tracked(current[k]) != tracked(v):
                archive.append({**current[k], "sys_end_time": t})
                current[k] = v
    rows = list(current.values()) + archive
    return sorted((tuple(r[c] for c in history.VERSION_COLUMNS) for r in rows), key=_sort_key)


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (False, v) for v in row)


@pytest.mark.parametrize("root_name", ["odd", "sf0.001"])
def test_replay_matches_brute_force(spark, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    want = _brute_force(staging(spark, root).collect(), withdrawals(spark, root).collect())
    got = sorted((tuple(r) for r in jobs.history_replay(spark, root).select(*history.VERSION_COLUMNS).collect()),
                 key=_sort_key)
    assert got == want


def test_check_periods_finds_each_kind(spark):
    rows = [("k", T1, T2), ("k", T2, None),          # valid chain
            ("r", T1, None), ("r", T1, T2),          # repeated start
            ("e", T2, T1),                           # empty period
            ("o", T1, T3), ("o", T2, None)]          # overlap
    v = spark.createDataFrame(rows, "item_key string, sys_start_time timestamp, sys_end_time timestamp")
    found = {(r["item_key"], r["kind"]) for r in history.check_periods(v).collect()}
    assert ("r", "repeated_start") in found and ("e", "empty_period") in found and ("o", "overlap") in found
    assert not any(k == "k" for k, _ in found)


def test_valid_history_has_no_broken_periods(spark, odd):
    assert jobs.check_history_periods(spark, odd).count() == 0
