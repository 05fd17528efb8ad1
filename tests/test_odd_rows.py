"""Jobs over the small warehouse copy holding NULLs, repeated rows and repeated keys:
every job runs, and each keyed result has one row per key."""

from __future__ import annotations

import os

import pytest

from fieldstack.plans import checks, ingestion, qc, reporting

KEYS = {
    "speeder_flags": ["form_id", "submission_uuid"],
    "out_of_region_flags": ["form_id", "submission_uuid"],
    "wrong_location_flags": ["form_id", "submission_uuid"],
    "clustered_enumerator_flags": ["form_id", "submission_uuid"],
    "outlier_flags": ["form_id", "submission_uuid", "field"],
    "rejection_flags": ["form_id", "submission_uuid"],
    "duplicate_phone_flags": ["submission_uuid", "matched_uuid"],
    "enumerator_scores": ["form_id", "enumerator_id"],
    "enumerator_leaderboard": ["form_id", "enumerator_id"],
    "enumerator_review_slice": ["form_id", "enumerator_id"],
    "append_new_flags": ["form_id", "flag_type"],
    "union_active_forms": ["form_id", "submission_uuid"],
    "achievements_by_state": ["form_id", "client_schema", "state_name", "interviewer_id"],
    "duplicate_respondents": ["form_id", "client_schema", "state_name", "respondent_key"],
    "regional_performance": ["form_id", "client_schema", "region_name"],
    "executive_overview": ["form_id"],
    "dim_state": ["state_key"],
    "dim_enumerator": ["project_name", "enumerator_key"],
    "fact_enumerator_scorecard": ["project_name", "enumerator_id"],
    "project_risk_summary": ["project_name"],
    "advance_sync_state": ["pipeline_name"],
    "route_payloads": ["request_id"],
    "flatten_submissions": ["request_id", "item_index", "field"],
    "upsert_submissions": ["submission_uuid"],
    "append_repeat_rows": ["_parent_uuid", "_repeat_index"],
    "read_uploads": ["file_id", "row_number", "column_name"],
    "clean_quota_rows": ["file_id", "row_number"],
    "upsert_quotas": ["form_id", "client_schema", "state_name", "wave_name"],
    "import_quota_file": ["form_id", "client_schema", "state_name", "wave_name"],
    "deduplicate_flags": ["submission_uuid", "flag_type"],
    "value_counts": ["position"],
    "range_overlap_check": ["submission_uuid", "problem"],
}


def job(name):
    for mod in (qc, reporting, checks, ingestion):
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows warehouse in the test data folder")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, odd, name):
    df = job(name)(spark, odd)
    keys = KEYS[name]
    rows = df.select(*keys).collect()
    assert len(rows) == len(set(tuple(r) for r in rows))
