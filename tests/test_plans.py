"""Physical plans: no cross joins, no row-at-a-time Python, filters reach the scan."""

import os

import pytest

from shelfspark.plans import jobs
from shelfspark.plans.context import Inputs

BATCH_JOBS = [
    "capture_quarantine", "latest_captures", "late_captures", "changed_pages", "seed_requests",
    "missing_seed_codes", "uncaptured_seeds", "html_records", "json_records", "extract_attribute_cards",
    "extract_promo_cards", "extract_brand_links", "extract_capacity_cards", "extract_category_tabs",
    "extract_brand_tiles", "extract_embedded_html", "extract_spec_table", "extract_next_link",
    "flatten_category_tree", "resolve_page_chain", "broken_page_chains", "empty_result_pages",
    "weekly_deal_price_history", "flyer_manifest", "ordered_rules", "export_keywords", "shadowed_rules",
    "promo_listings_csv", "shop_listings_csv", "combined_catalog", "repeated_loads", "approx_price_quantiles",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_joins_or_row_python(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name,pushed", [
    ("extract_brand_links", "StringEndsWith(url,/brands)"),
    ("extract_spec_table", "StringContains(url,/product/)"),
    ("json_records", "StringEndsWith(url,/products)"),
    ("weekly_deal_price_history", "EqualTo(url,https://www.promo-mart.test/promo/weekly-deals)"),
    ("extract_embedded_html", "StringEndsWith(url,/api/product)"),
    ("api_catalog", "StringEndsWith(url,/categories)"),
    ("empty_result_pages", "StringContains(url,/category/)"),
])
def test_url_filters_reach_the_scan(spark, data_root, name, pushed):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert pushed in df._jdf.queryExecution().executedPlan().toString()


def test_only_validation_runs_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    # The only Python stage is strict JSON validation of JSON-looking bodies.
    text = plan_text(Inputs(spark, folder).usable)
    assert text.count("ArrowEvalPython") == 1
    assert "PythonUDF" not in text
    # Bodies are fetched after validation, without Python.
    assert "Python" not in plan_text(jobs.latest_captures(spark, folder))
