"""Physical plans have the shape large inputs need."""

import contextlib
import io
import re

import pytest

from vitrine.plans import approx, catalogue_quality, catalogue_reports, enrichment, production, staging_reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JVM_ONLY = [
    catalogue_reports.records_per_region, catalogue_reports.museum_diversity, catalogue_reports.region_profile,
    catalogue_reports.top_authors_per_region, catalogue_reports.completeness_report,
    catalogue_quality.flag_anomalies, catalogue_quality.anomaly_samples, catalogue_quality.profile_clean_catalogue,
    catalogue_quality.dedup_keep_first, enrichment.enrichment_stats, enrichment.top_normalised_regions,
    production.production_records_by_region, production.check_load_contract, staging_reports.staging_summary,
    approx.approx_distinct_authors_by_region, approx.approx_median_year_by_region,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", text)


@pytest.mark.parametrize("job", [catalogue_quality.null_profile, catalogue_reports.completeness_report,
                                 catalogue_reports.length_profile, catalogue_quality.quality_score])
def test_single_scan(spark, sf001, job):
    text = plan(job(spark, sf001))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    assert len(scans) == 1 + ("territories.parquet" in text)


@pytest.mark.parametrize("job", [catalogue_reports.top_authors_per_region, catalogue_quality.anomaly_samples])
def test_group_limit_before_shuffle(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(catalogue_reports.records_per_region(spark, sf001))
    assert "ReadSchema: struct<region:string>" in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(catalogue_reports.author_presence_by_department(spark, sf001))
    assert "PushedFilters: [IsNotNull(department)]" in text


@pytest.mark.parametrize("job", [production.production_records_by_region, production.region_attach_dimension,
                                 catalogue_quality.flag_anomalies])
def test_dimension_join_is_broadcast(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_first_row_per_key_is_an_aggregation_not_a_window(spark, sf001):
    text = plan(catalogue_quality.dedup_keep_first(spark, sf001))
    assert re.search(r"(Hash|Sort)Aggregate", text) and "partial_min" in text and "Window" not in text
