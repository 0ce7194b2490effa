"""Jobs whose result SQL can state, compared with that SQL in DuckDB over the same tables."""

import os

import pytest

from compare import assert_same
from shelfspark.plans import crawl, extracts, jobs, loads, rules
from shelfspark.sources import captures
from shelfspark.streaming import captures as streams

CASES = [
    (jobs.capture_quarantine, captures.CAPTURE_QUARANTINE_SQL),
    (jobs.latest_captures, captures.LATEST_CAPTURES_SQL),
    (jobs.late_captures, captures.LATE_CAPTURES_SQL),
    (jobs.changed_pages, captures.CHANGED_PAGES_SQL),
    (jobs.flatten_category_tree, crawl.FLATTEN_CATEGORY_TREE_SQL),
    (jobs.seed_requests, crawl.SEED_REQUESTS_QUERY_SQL),
    (jobs.missing_seed_codes, crawl.MISSING_SEED_CODES_SQL),
    (jobs.uncaptured_seeds, crawl.UNCAPTURED_SEEDS_SQL),
    (jobs.empty_result_pages, crawl.EMPTY_RESULT_PAGES_SQL),
    (jobs.json_records, extracts.JSON_RECORDS_SQL),
    (jobs.ordered_rules, rules.ORDERED_RULES_SQL),
    (jobs.export_keywords, rules.EXPORT_KEYWORDS_SQL),
    (jobs.shadowed_rules, rules.SHADOWED_RULES_SQL),
    (jobs.capture_stream_latest, captures.LATEST_CAPTURES_SQL),
    (jobs.captures_per_hour_stream, streams.CAPTURES_PER_HOUR_SQL),
    (jobs.repeated_loads, loads.REPEATED_LOADS_SQL),
    (jobs.seen_urls, loads.SEEN_URLS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), sql, folder)
