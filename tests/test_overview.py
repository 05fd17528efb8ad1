"""Quality overview, reporting rebuild and pairs of a busy phone, on made-up rows or counted again."""

from __future__ import annotations

import datetime as dt

from fieldstack.operators import marts, quality, reports
from fieldstack.plans import reporting
from fieldstack.sources.tables import FormSpec


def test_overview_counts_a_submission_once(spark):
    day = dt.datetime(2026, 5, 1)
    log = spark.createDataFrame([(1, "u1", "s", "f", "a", "low", "{}", day), (2, "u1", "s", "f", "b", "critical", "{}", day),
                                 (3, "u2", "s", "f", "a", "medium", "{}", None)],
                                "flag_id bigint, submission_uuid string, client_schema string, form_id string, "
                                "flag_type string, severity string, detail string, flagged_at timestamp")
    got = {(r.card, r.dimension, r.metric): r.value for r in reports.qc_overview(log, marts.flag_summary(log)).collect()}
    assert [got["totals", None, m] for m in ("flags", "flagged_submissions", "low_flags", "medium_flags", "high_flags")] == [3, 2, 1, 1, 0]
    assert got["by_day", "2026-05-01", "flagged_submissions"] == 1
    assert got["by_type", "a", "flags"] == 2


def test_a_busy_phone_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PAIR_ROWS", 4)
    rows = [(f"u{i}", "080" if i < 30 else f"09{i // 2}", "2026-05-01") for i in range(40)]
    df = spark.createDataFrame(rows, "submission_uuid string, respondent_phone string, submission_date string")
    pairs = quality.duplicate_phones([(FormSpec("f", "s", "t"), df)]).collect()
    assert sorted((r.submission_uuid, r.matched_uuid) for r in pairs) == sorted(
        (a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and a[1] == b[1])


def test_rebuild_stores_every_table_and_runs_all_assertions(spark, sf0001, tmp_path):
    out = str(tmp_path / "layer")
    rows = reporting.rebuild_reporting_layer(spark, sf0001, out=out).collect()
    tables = {r.table_name: r.row_count for r in rows if r.table_name}
    assert set(tables) == set(reporting.LAYER_KEYS)
    assert all(spark.read.parquet(f"{out}/{name}.parquet").count() == n for name, n in tables.items())
    found = {r.test: r.failures for r in rows if not r.table_name}
    assert len(found) == 12 and found["range_overlap_check"] > 0
    assert all(r.passed for r in rows if r.test == "unique_key")
