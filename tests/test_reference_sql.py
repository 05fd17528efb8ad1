"""Every job with a reference statement returns the same rows as that statement
run by DuckDB over the same tables, at sf0.01 and over the odd-rows copy (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from fieldstack.plans import checks, ingestion, qc, reporting
from fieldstack.plans.reference_sql import all_reference_sql
from tests.conftest import rows_of

TABLES = ("appraisal_responses", "census_responses", "retail_responses", "payload_requests", "upload_files",
          "sync_runs", "flag_log", "sample_frame", "registered_forms", "state_quotas", "gps_boxes",
          "form_versions", "pages")


def job(name):
    for mod in (qc, reporting, checks, ingestion):
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} warehouse in the test data folder")
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return root, c


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_matches_reference(spark, warehouse, name):
    root, con = warehouse
    sql = all_reference_sql()[name]
    df = job(name)(spark, root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got = df.select(*cols).collect()
    assert rows_of(got) == rows_of(expected)
