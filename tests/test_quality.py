"""Quality checks on small hand-built forms (every threshold and its edge)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldstack.operators import quality
from fieldstack.sources.tables import FormSpec

CENSUS = FormSpec("household_census", "client_internal", "census_responses")
APPRAISAL = FormSpec("network_appraisal", "client_telco", "appraisal_responses")


def census(spark, rows, cols):
    return [(CENSUS, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))]


def test_duplicate_phone_pairs_and_rerun(spark):
    rows = [("u1", "0801", "2026-03-02 10:00:00"), ("u2", "0801", "2026-03-02 11:00:00"),
            ("u3", "0801", "2026-03-02"), ("u4", "0801", "2026-03-03 09:00:00"),
            ("u5", " ", "2026-03-02 10:00:00"), ("u6", " ", "2026-03-02 10:00:00"),
            ("u7", "0801", "not recorded"), ("u8", None, "2026-03-02 10:00:00")]
    forms = census(spark, rows, ["submission_uuid", "respondent_phone", "submission_date"])
    pairs = quality.duplicate_phones(forms)
    got = sorted((r.submission_uuid, r.matched_uuid) for r in pairs.collect())
    assert got == [("u1", "u2"), ("u1", "u3"), ("u2", "u1"), ("u2", "u3"), ("u3", "u1"), ("u3", "u2")]
    found = quality.as_findings("duplicate_phone", pairs)
    log = quality.append_to_log(spark.createDataFrame([], "flag_id bigint, submission_uuid string, "
                                                          "client_schema string, form_id string, flag_type string, "
                                                          "severity string, detail string, flagged_at timestamp"),
                                found, F.lit(dt.datetime(2026, 6, 29)))
    assert quality.new_findings(found, log).count() == 0


def test_speeder_threshold_is_interpolated_and_strict(spark):
    rows = [("a", "10"), ("b", "20"), ("c", "30"), ("d", "100"), ("e", "NA"), ("f", ""), ("g", "NaN")]
    forms = census(spark, rows, ["submission_uuid", "duration_seconds"])
    out = quality.speeders(forms).collect()
    assert [(r.submission_uuid, r.p10_threshold) for r in out] == [("a", 13.0)]


def test_wrong_location_distance(spark):
    form = spark.createDataFrame([("s1", "r1", "6.001", "3.0"), ("s2", "r1", "6.0005", "3.0")],
                                 "submission_uuid string, respondent_id string, latitude string, longitude string")
    frame = spark.createDataFrame(
        [("r1", "household_census", "client_internal", None, 6.0, 3.0, 100),
         ("r1", "household_census", "client_internal", None, 6.0, 3.0, 100)],
        "respondent_id string, form_id string, client_schema string, location_name string, expected_lat double, "
        "expected_lon double, tolerance_metres int")
    out = quality.wrong_location([(CENSUS, form)], frame).collect()
    assert [(r.submission_uuid, r.distance_metres) for r in out] == [("s1", 111.2)]


def test_clustering_needs_five_located_rows_and_flags_all_rows(spark):
    cols = "submission_uuid string, enumerator_id string, latitude string, longitude string"
    four = [(f"s{i}", "e1", "6.0", "3.0") for i in range(4)]
    assert quality.clustered_enumerators([(CENSUS, spark.createDataFrame(four, cols))]).count() == 0
    six = [(f"s{i}", "e1", "6.0", "3.0") for i in range(5)] + [("s9", "e1", "", None)]
    out = quality.clustered_enumerators([(CENSUS, spark.createDataFrame(six, cols))])
    assert out.count() == 6


def test_outliers_ignore_constant_fields(spark):
    rows = [(f"s{i}", "5", str(10 if i else 10_000)) for i in range(30)]
    forms = census(spark, rows, ["submission_uuid", "age", "income"])
    out = quality.outliers(forms).collect()
    assert [(r.submission_uuid, r.field) for r in out] == [("s0", "income")]


def test_rejections_are_exact(spark):
    rows = [("a", "rejected"), ("b", "Rejected "), ("c", "REJECTED"), ("d", None)]
    forms = census(spark, rows, ["submission_uuid", "review_status"])
    assert [r.submission_uuid for r in quality.rejections(forms).collect()] == ["a"]


def test_out_of_region_edges_inside(spark):
    form = spark.createDataFrame(
        [("in", "Lagos", "6.0", "3.0"), ("edge", "Lagos", "7.0", "4.0"), ("out", "Lagos", "7.1", "3.5"),
         ("zero", "Lagos", "0", "3.5"), ("blank", "Lagos", "", "3.5"), ("other", "lagos", "9", "9")],
        "submission_uuid string, region string, latitude string, longitude string")
    boxes = spark.createDataFrame([("Lagos", "025", 6.0, 7.0, 3.0, 4.0)],
                                  "region string, region_code string, min_lat double, max_lat double, "
                                  "min_lon double, max_lon double")
    out = sorted(r.submission_uuid for r in quality.out_of_region([(CENSUS, form)], boxes).collect())
    assert out == ["out", "zero"]


def test_scores(spark):
    subs = spark.createDataFrame([("s1", "e1"), ("s2", "e1"), ("s3", "e2")],
                                 "submission_uuid string, enumerator_id string")
    sev = ["critical", "high", "high", "medium"] + ["critical"] * 11
    uuids = ["s1", "s1", "s2", "s2"] + ["s3"] * 11
    log = spark.createDataFrame(
        [(i, u, "client_internal", "household_census", "x", s, "{}", None) for i, (u, s) in enumerate(zip(uuids, sev))],
        "flag_id bigint, submission_uuid string, client_schema string, form_id string, flag_type string, "
        "severity string, detail string, flagged_at timestamp")
    out = {r.enumerator_id: float(r.quality_score) for r in quality.score_enumerators([(CENSUS, subs)], log).collect()}
    assert out == {"e1": 78.0, "e2": 0.0}


def test_qc_run_then_rerun_adds_nothing(spark, sf0001):
    from fieldstack.plans import qc
    from fieldstack.sources.tables import Warehouse
    wh = Warehouse(spark, sf0001)
    fresh, new_log, scores = qc.qc_run(wh)
    assert fresh.count() > 0
    again, _, _ = qc.qc_run(wh, log=new_log)
    assert again.count() == 0
    assert scores.select("form_id", "enumerator_id").distinct().count() == scores.count()
