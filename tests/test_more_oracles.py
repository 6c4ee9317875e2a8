"""History, loads, exports and the cleaned model against SQL statements of the same results."""

import os

import pytest
from vitrine.plans import cleaned, exports, history, production


def test_daily_run_fails_on_a_failing_test_and_keeps_its_outputs(spark, sf001):
    import json
    import tempfile

    from vitrine.functions import RunClock
    from vitrine.plans.cleaned import DataTestFailure, daily_targets, run_daily
    # A small export made up for the test: one record dated in the future.
    folder = tempfile.mkdtemp(prefix="vitrine-daily-")
    records = [{"item_key": "1", "created_text": "2999", "region": "R"}, {"item_key": "2", "created_text": "1900"}]
    with open(os.path.join(folder, "e.json"), "w", encoding="utf-8") as handle:
        json.dump(records, handle)
    targets = daily_targets(spark, "daily_test")
    with pytest.raises(DataTestFailure) as failure:
        run_daily(spark, folder, targets, clock=RunClock(cleaned.DEFAULT_CLOCK))
    assert failure.value.failed == ["created_not_future"]
    assert spark.read.parquet(targets.model).count() == 2
    assert spark.read.parquet(targets.enriched).count() == 2
