"""Staging reports and production jobs against SQL statements of the same results."""

import os

import pytest

from tests.oracle import assert_same, duck
from vitrine.plans import production as pr
from vitrine.plans import staging_reports as sr

CASES = [
    (sr.loads_by_day, sr.LOADS_BY_DAY_SQL),
    (sr.loads_by_batch, sr.LOADS_BY_BATCH_SQL),
    (sr.staging_summary, sr.STAGING_SUMMARY_SQL),
    (sr.max_text_lengths, sr.MAX_TEXT_LENGTHS_SQL),
    (pr.build_department_dimension, pr.BUILD_DEPARTMENT_DIMENSION_SQL),
    (pr.promote_to_production, pr.PROMOTE_TO_PRODUCTION_SQL),
    (pr.check_load_contract, pr.CHECK_LOAD_CONTRACT_SQL),
    (pr.orphan_departments, pr.ORPHAN_DEPARTMENTS_SQL),
    (pr.compare_row_counts, pr.COMPARE_ROW_COUNTS_SQL),
    (pr.production_summary, pr.PRODUCTION_SUMMARY_SQL),
    (pr.production_records_by_region, pr.PRODUCTION_RECORDS_BY_REGION_SQL),
    (pr.records_per_century, pr.RECORDS_PER_CENTURY_SQL),
    (pr.region_attach_dimension, pr.REGION_ATTACH_DIMENSION_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_same(job(spark, root), duck(root), sql)
