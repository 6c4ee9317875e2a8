"""The change log against SQL, and late withdrawals against a history that knew them in time."""

import pytest

from tests.oracle import assert_same, duck
from vitrine.plans import history, history_audit
from vitrine.sources.tables import staging, withdrawals


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_change_log_matches_sql(spark, data, request):
    root = request.getfixturevalue(data)
    assert_same(history_audit.catalogue_change_log(spark, root), duck(root), history_audit.CATALOGUE_CHANGE_LOG_SQL)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_late_withdrawals_lead_to_the_same_history(spark, data, request):
    root = request.getfixturevalue(data)
    loads, requests = staging(spark, root), withdrawals(spark, root)
    store = history.replay(history.new_store(spark, "t_late"), loads, requests.where("withdrawal_id % 2 = 0"), stepwise=data == "odd")
    before = {(r.item_key, r.sys_start_time): r.sys_end_time for r in store.versions().collect()}
    changed = history_audit.correct_withdrawals(store, loads, requests).collect()
    assert_same(store.versions(), duck(root), history.HISTORY_REPLAY_SQL)
    after = {(r.item_key, r.sys_start_time): r.sys_end_time for r in store.versions().collect()}
    differing = {(k, before.get(k), after[k]) for k in after if k not in before or before[k] != after[k]}
    assert {((r.item_key, r.sys_start_time), r.old_end, r.new_end) for r in changed} == differing and differing
    commits = len(store.commits())
    assert history_audit.correct_withdrawals(store, loads, requests).isEmpty() and len(store.commits()) == commits
