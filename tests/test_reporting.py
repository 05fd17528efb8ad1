"""Marts, star schema and measures on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldstack.functions import mask_reference, title_words
from fieldstack.operators import conform, marts, reports


def test_title_words_and_masking(spark):
    df = spark.createDataFrame([("ude-okana", "abcd"), ("AKWA  ibom", "abcde"), (None, "08012345678"), ("x", None)],
                               "s string, k string")
    got = [(r.t, r.m) for r in df.select(title_words(F.col("s")).alias("t"), mask_reference(F.col("k")).alias("m")).collect()]
    assert got == [("Ude-Okana", "****"), ("Akwa  Ibom", "abc*de"), (None, "080******78"), ("X", "Unknown")]


def test_decode_states(spark):
    df = spark.createDataFrame([("s1", "025", "x"), ("s2", "25", None), ("s3", "99", "Somewhere"), ("s4", "", "")],
                               "submission_uuid string, sta string, region string")
    boxes = spark.createDataFrame([("Lagos", "025")], "region string, region_code string")
    got = [(r.state_name, r.decoded) for r in conform.decode_states(df, boxes).orderBy("submission_uuid").collect()]
    assert got == [("Lagos", True), ("Lagos", True), ("99", False), ("Unknown", False)]


def test_quota_status_order(spark):
    ach = spark.createDataFrame(
        [("f", "s", st, "i", n, 0, 0, 0, 0, 0, None, None) for st, n in [("A", 7), ("B", 8), ("C", 10)]],
        "form_id string, client_schema string, state_name string, interviewer_id string, total_submissions long, "
        "approved_submissions long, rejected_submissions long, pending_or_unknown_submissions long, "
        "missing_state_count long, missing_interviewer_count long, first_submission_date date, "
        "latest_submission_date date")
    q = spark.createDataFrame(
        [("f", "s", st, "default", 10, True, None, dt.datetime(2026, 1, 1)) for st in ["A", "b ", "C", "D"]],
        "form_id string, client_schema string, state_name string, wave_name string, quota_target int, "
        "active boolean, notes string, updated_at timestamp")
    got = {r.state_name: r.quota_status for r in marts.quota_attainment(ach, q).collect()}
    assert got == {"A": "behind", "b ": "on_track", "C": "met", "D": "not_started"}


def test_sla_breach_is_strict(spark):
    as_of = F.lit(dt.datetime(2026, 6, 29)).cast("timestamp")
    forms = spark.createDataFrame([("a", "s", "c", None, None), ("b", "s", "c", None, None)],
                                  "form_id string, client_schema string, client string, etl_deployment string, "
                                  "qc_deployment string")
    state = spark.createDataFrame([("a", dt.datetime(2026, 6, 28), None, "success", dt.datetime(2026, 6, 28)),
                                   ("b", dt.datetime(2026, 6, 27, 23, 59, 59), None, "success",
                                    dt.datetime(2026, 6, 28))],
                                  "pipeline_name string, last_successful_sync timestamp, last_submission_key string, "
                                  "last_run_status string, updated_at timestamp")
    got = {r.pipeline_name: r.is_sla_breached for r in marts.pipeline_health(forms, state, as_of).collect()}
    assert got == {"a": False, "b": True}


def test_score_buckets(spark):
    board = spark.createDataFrame([("f", 0.0), ("f", 99.0), ("f", 100.0), ("f", None)],
                                  "form_id string, quality_score double")
    got = sorted((r.score_bucket, r.enumerators) for r in reports.score_histogram(board).collect())
    assert got == [(1, 2), (5, 1), (6, 1)]


def test_rolling_count_spans_rows_not_days(spark):
    log = spark.createDataFrame([(1, "u1", "s", "f", "t", "high", "{}", dt.datetime(2026, 3, 1)),
                                 (2, "u2", "s", "f", "t", "high", "{}", dt.datetime(2026, 3, 31))],
                                "flag_id bigint, submission_uuid string, client_schema string, form_id string, "
                                "flag_type string, severity string, detail string, flagged_at timestamp")
    got = [r.rolling_7d_count for r in marts.flag_summary(log).orderBy("flag_date").collect()]
    assert got == [1, 2]
