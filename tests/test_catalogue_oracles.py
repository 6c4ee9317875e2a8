"""Catalogue reports against SQL statements of the same results."""

import pytest

from tests.oracle import assert_same, duck
from vitrine.plans import catalogue_quality as cq
from vitrine.plans import catalogue_reports as cr
from vitrine.plans import enrichment as en

CASES = [
    (cr.records_per_region, cr.RECORDS_PER_REGION_SQL),
    (cr.museum_diversity, cr.MUSEUM_DIVERSITY_SQL),
    (cr.image_rate_by_department, cr.IMAGE_RATE_BY_DEPARTMENT_SQL),
    (cr.image_rate_overall, cr.IMAGE_RATE_OVERALL_SQL),
    (cr.description_length_by_region, cr.DESCRIPTION_LENGTH_BY_REGION_SQL),
    (cr.top_authors, cr.TOP_AUTHORS_SQL),
    (cr.top_cities, cr.TOP_CITIES_SQL),
    (cr.top_object_types, cr.TOP_OBJECT_TYPES_SQL),
    (cr.region_share, cr.REGION_SHARE_SQL),
    (cr.author_presence_by_department, cr.AUTHOR_PRESENCE_BY_DEPARTMENT_SQL),
    (cr.description_coverage_by_region, cr.DESCRIPTION_COVERAGE_BY_REGION_SQL),
    (cr.region_profile, cr.REGION_PROFILE_SQL),
    (cr.top_authors_per_region, cr.TOP_AUTHORS_PER_REGION_SQL),
    (cr.description_length_buckets, cr.DESCRIPTION_LENGTH_BUCKETS_SQL),
    (cr.departments_within_regions, cr.DEPARTMENTS_WITHIN_REGIONS_SQL),
    (cr.completeness_report, cr.COMPLETENESS_REPORT_SQL),
    (cr.length_profile, cr.LENGTH_PROFILE_SQL),
    (cr.joint_missing_author_description, cr.JOINT_MISSING_AUTHOR_DESCRIPTION_SQL),
    (cr.duplicate_item_keys, cr.DUPLICATE_ITEM_KEYS_SQL),
    (cq.flag_anomalies, cq.FLAG_ANOMALIES_SQL),
    (cq.anomaly_summary, cq.ANOMALY_SUMMARY_SQL),
    (cq.anomaly_samples, cq.ANOMALY_SAMPLES_SQL),
    (cq.unknown_regions, cq.UNKNOWN_REGIONS_SQL),
    (cq.quality_score, cq.QUALITY_SCORE_SQL),
    (cq.region_value_domain, cq.REGION_VALUE_DOMAIN_SQL),
    (cq.fill_missing_placeholders, cq.FILL_MISSING_PLACEHOLDERS_SQL),
    (cq.profile_clean_catalogue, cq.PROFILE_CLEAN_CATALOGUE_SQL),
    (cq.dedup_keep_first, cq.DEDUP_KEEP_FIRST_SQL),
    (en.enrichment_stats, en.ENRICHMENT_STATS_SQL),
    (en.creation_year_summary, en.CREATION_YEAR_SUMMARY_SQL),
    (en.incremental_changes, en.INCREMENTAL_CHANGES_SQL),
    (en.update_freshness_stats, en.UPDATE_FRESHNESS_STATS_SQL),
    (en.updates_per_year, en.UPDATES_PER_YEAR_SQL),
    (en.enrich_catalogue, en.ENRICH_CATALOGUE_SQL),
    (en.distinct_normalised_regions, en.DISTINCT_NORMALISED_REGIONS_SQL),
    (en.top_normalised_regions, en.TOP_NORMALISED_REGIONS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root_name):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_same(job(spark, root), duck(root), sql)
