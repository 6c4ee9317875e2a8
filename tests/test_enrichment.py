"""Enrichment and title-cased region reports against plain-Python versions."""

import re
from collections import Counter

from tests.test_functions import _python_title
from vitrine.plans import enrichment as en
from vitrine.sources.tables import catalogue


def _first_year(s):
    m = re.search(r"[0-9]{4}", s) if s is not None else None
    return int(m.group(0)) if m else None


def test_enrich_catalogue_matches_python(spark, odd):
    rows = {(r["source_file"], r["record_pos"]): r for r in catalogue(spark, odd).collect()}
    got = en.enrich_catalogue(spark, odd).collect()
    assert len(got) == len(rows)
    for g in got:
        r = rows[(g["source_file"], g["record_pos"])]
        d = r["description"]
        assert g["created_year"] == _first_year(r["created_text"])
        assert g["region_normalised"] == _python_title(r["region"])
        assert g["description_summary"] == (d[:200] + "..." if d is not None and len(d) > 200 else d)
        assert g["rights_protected"] == (r["rights_note"] is not None)
        assert str(g["import_date"]) == "2025-06-01"


def test_normalised_region_reports(spark, sf001):
    regions = [_python_title(r[0]) for r in catalogue(spark, sf001).select("region").collect()]
    assert en.distinct_normalised_regions(spark, sf001).first()[0] == len({r for r in regions if r is not None})
    counts = Counter(regions)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:10]
    got = [(r["region_normalised"], r["records"]) for r in en.top_normalised_regions(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_analysis_report_document(spark, sf001):
    from vitrine.plans import catalogue_reports as cr
    doc = en.analysis_report_document(spark, sf001).first()
    regions = cr.records_per_region(spark, sf001)
    assert doc["total_records"] == catalogue(spark, sf001).count()
    assert doc["regions"]["groups"] == regions.count()
    want = sorted(((r["region"], r["records"]) for r in regions.collect()),
                  key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:3]
    assert [(t["region"], t["records"]) for t in doc["regions"]["top_3"]] == want
    assert doc["images"]["with_image"] == cr.image_rate_overall(spark, sf001).first()["with_image"]


def test_cleaning_run_reports_rows_per_step(spark, odd):
    from pyspark.sql import functions as F

    from vitrine.plans.catalogue_quality import clean_catalogue
    df = catalogue(spark, odd)
    run = clean_catalogue(df)
    kept = run.rows.count()
    total = df.count()
    titled = df.where(F.col("title").isNotNull()).count()
    report = {r["step"]: r for r in run.report()}
    assert report["drop_missing_title"]["before"] == total and report["drop_missing_title"]["after"] == titled
    step = report["keep_first_per_title_museum"]
    assert (step["before"], step["after"], step["removed"]) == (titled, kept, titled - kept)
