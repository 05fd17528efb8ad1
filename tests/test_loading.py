"""Repeated, stopped and streamed loads leave the tables that one load leaves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldstack.operators import ingest, marts, quality
from fieldstack.plans import ingestion, loading, qc
from fieldstack.plans.ingestion import webhook_secret
from fieldstack.plans.layer import ReportingLayer
from fieldstack.sources import commits, payloads
from fieldstack.sources.commits import BUCKET, CommittedTables
from fieldstack.sources.tables import Warehouse

LOADED = ("appraisal_responses", "census_responses", "retail_responses", "household_census_members", "failed_payloads",
          "raw_payloads", "form_versions", "loaded_requests")


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-load-")


def content(spark, root, out, names=LOADED) -> dict:
    """The rows of every table as text, whatever their order and that of their columns."""
    wh = Warehouse(spark, root, overlay=CommittedTables(spark, out))
    found = {}
    for name in names:
        table = wh.maybe(name)
        if table is not None:
            found[name] = sorted(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in table.collect())
    return found


@pytest.fixture(scope="module")
def whole(spark, sf0001):
    """Tables and summary of one load of all requests."""
    out = folder()
    summary = ingestion.load_form_exports(spark, sf0001, out)
    return content(spark, sf0001, out), sorted(map(str, summary.collect())), out


def test_a_load_in_parts_and_out_of_order_equals_one_load(spark, sf0001, whole, monkeypatch):
    monkeypatch.setattr(commits, "ROWS_PER_BUCKET", 40)  # several buckets
    out, secret = folder(), webhook_secret(spark)
    requests = Warehouse(spark, sf0001).table("payload_requests")
    for part in (2, 0, 1):
        loading.load_requests(spark, sf0001, requests.where(F.col("request_id") % 3 == part), out, secret)
    got = content(spark, sf0001, out)
    for name in LOADED:
        if name != "form_versions":  # one extension for each load that brought new fields
            assert got.get(name) == whole[0].get(name), name
    assert sorted(map(str, loading.summary_since(spark, sf0001, out).collect())) == whole[1]


def test_a_second_load_changes_nothing(spark, sf0001, whole):
    again = ingestion.load_form_exports(spark, sf0001, whole[2]).collect()
    assert all((r["inserted"], r["updated"], r["child_rows_added"], r["new_columns"]) == (0, 0, 0, []) for r in again)
    assert content(spark, sf0001, whole[2]) == whole[0]


@pytest.mark.parametrize("writes", [1, 3, 6, "marker"])
def test_a_stopped_load_is_run_again(spark, sf0001, whole, monkeypatch, writes):
    out, write = folder(), CommittedTables._write

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt("stopped by the test")

    def some(self, *args):
        return stop() if self.writes == writes else write(self, *args)

    with monkeypatch.context() as m:
        m.setattr(CommittedTables, "commit" if writes == "marker" else "_write", stop if writes == "marker" else some)
        with pytest.raises(KeyboardInterrupt):
            ingestion.load_form_exports(spark, sf0001, out)
    assert CommittedTables(spark, out).entries == {}
    os.makedirs(f"{out}/_commits/1")  # a marker that was never finished
    summary = ingestion.load_form_exports(spark, sf0001, out)
    assert content(spark, sf0001, out) == whole[0] and sorted(map(str, summary.collect())) == whole[1]


def test_only_touched_buckets_are_rewritten(spark, monkeypatch):
    monkeypatch.setattr(commits, "ROWS_PER_BUCKET", 10)
    out = folder()
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    tables = CommittedTables(spark, out)
    tables.replace("t", rows, "k", size=200)
    tables.commit()
    first = dict(tables.entries["t"].folders)
    tables = CommittedTables(spark, out)
    batch = spark.createDataFrame([("3", 1), ("new", 1)], "k string, v int")
    touched = tables.touched("t", batch, "k")
    old = tables.read("t", touched)
    tables.replace("t", old.join(batch, "k", "left_anti").unionByName(batch), "k", touched)
    assert CommittedTables(spark, out).read("t").where("v = 1").count() == 0  # not valid yet
    tables.commit()
    now = CommittedTables(spark, out)
    assert {int(b) for b, f in now.entries["t"].folders.items() if first.get(b) != f} == set(touched) and len(touched) <= 2 < len(first)
    assert now.read("t").count() == 201 and now.read("t").agg(F.sum("v")).first()[0] == 2


def test_whole_sync(spark, sf0001):
    out = folder()
    rows = {r["form_id"]: r for r in loading.full_sync_run(spark, sf0001, out).collect()}
    assert sum(r["inserted"] for r in rows.values()) > 0
    wh = Warehouse(spark, sf0001, overlay=CommittedTables(spark, out))
    start = Warehouse(spark, sf0001).table("flag_log").count()
    assert wh.table("flag_log").count() == start + sum(r["new_flags"] for r in rows.values())
    assert wh.table("enumerator_scores").where("computed_at is null").count() == 0
    before = content(spark, sf0001, out, (*LOADED, "flag_log", "enumerator_scores"))
    again = {r["form_id"]: r for r in loading.full_sync_run(spark, sf0001, out).collect()}
    for form, r in again.items():
        assert (r["inserted"], r["updated"], r["new_flags"], r["total_flags"]) == (0, 0, 0, rows[form]["total_flags"])
        assert r["review_before"] == r["review_after"] == rows[form]["review_after"]
    assert content(spark, sf0001, out, tuple(before)) == before


def test_flags_are_appended_once(spark, sf0001):
    out = folder()
    assert sum(r["appended"] for r in qc.append_new_flags(spark, sf0001, out).collect()) > 0
    assert sum(r["appended"] for r in qc.append_new_flags(spark, sf0001, out).collect()) == 0
    assert qc.run_form_qc(spark, sf0001, out).count() == 0


def test_reports_after_partial_loads_equal_a_full_count(spark, sf0001, monkeypatch):
    monkeypatch.setattr(commits, "ROWS_PER_BUCKET", 40)
    out, secret = folder(), webhook_secret(spark)
    requests = Warehouse(spark, sf0001).table("payload_requests")
    for part in (1, 0):
        loading.load_requests(spark, sf0001, requests.where(F.col("request_id") % 2 == part), out, secret)
        kept = ReportingLayer(spark, sf0001, warehouse=Warehouse(spark, sf0001, overlay=CommittedTables(spark, out)))
        assert "n" in kept.tallies.columns
        for mart, node in ((marts.project_daily, kept.daily), (marts.achievements, kept.ach)):
            assert sorted(map(str, node.collect())) == sorted(map(str, mart(kept.subs).collect()))


@pytest.mark.parametrize("buckets", [0, 3])
def test_a_merge_keeps_repeated_and_missing_keys(spark, buckets):
    table = spark.createDataFrame([("a", "1", "x"), ("a", "2", "x"), (None, "3", "x"), ("b", "4", "x")], "submission_uuid string, q string, r string")
    values = spark.createDataFrame([("a", "q", "9"), ("new", "q", "5"), (None, "q", "6")], "submission_uuid string, field string, value string")
    merged = ingest.merge_into(table, values, ["q"], F.lit("2026-01-01").cast("timestamp"), buckets=buckets)
    assert sorted((str(r.submission_uuid), r.q, str(r.r), r.updated_at is None) for r in merged.collect()) == [
        ("None", "3", "x", True), ("None", "6", "None", False), ("a", "9", "x", False), ("a", "9", "x", False),
        ("b", "4", "x", True), ("new", "5", "None", False)]


def test_a_table_is_shuffled_once_to_be_merged_and_written(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = spark.range(50).select(F.col("id").cast("string").alias("submission_uuid"), F.lit("1").alias("q"))
        values = spark.createDataFrame([("3", "q", "9")], "submission_uuid string, field string, value string")
        merged = ingest.merge_into(table, values, ["q"], F.current_timestamp(), buckets=2)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(_bucket") == 1 and "Join" not in plan


def test_values_of_requests_are_found_without_joins_and_shuffled_once(spark):
    # Made-up deliveries: a field that only the earlier item has, a list that was a text before, a missing key.
    bodies = {"1": ['{"KEY": "a", "q": "1", "r": "x"}', '{"KEY": "b", "r": ["y"]}', '{"KEY": "a", "q": "2"}'],
              "2": ['{"KEY": "b", "q": null, "review_status": "approved"}', '{"KEY": null, "q": "3"}'], "3": ['{"KEY": "c"}']}
    routed = spark.createDataFrame([(r, "f", "s", "accepted", items) for r, items in bodies.items()],
                                   "request_id string, form_id string, client_schema string, outcome string, texts array<string>").select(
        "request_id", "form_id", "client_schema", "outcome", F.lit("2026-01-01").cast("timestamp").alias("received_at"),
        F.transform("texts", F.parse_json).alias("items"))
    found = ingest.reduce_requests(ingest.request_values(routed), 2)
    values = {(r.submission_uuid, r.field): r.value for r in found.collect()}
    assert values == {("a", "q"): "2", ("a", "r"): None, ("a", "review_status"): "unknown",
                      ("b", "q"): None, ("b", "r"): None, ("b", "review_status"): "approved",
                      (None, "q"): None, (None, "review_status"): None, ("c", "review_status"): "unknown"}
    plain = ingest.reduce_candidates(ingest.batch_candidates(ingest.flatten(payloads.accepted_items(routed))))
    assert sorted(map(str, plain.collect())) == sorted(map(str, found.drop(BUCKET).collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ingest.reduce_requests(ingest.request_values(routed), 2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_buckets_of_wide_tables_hold_fewer_rows(spark):
    tables = CommittedTables(spark, folder())
    assert tables.bucket_count("t", None, 2_000_000) == 2
    assert tables.bucket_count("t", None, 2_000_000, columns=25) == 10


def test_a_sync_scores_the_loaded_tables_once(spark, sf0001, monkeypatch):
    scored, score = [], quality.score_enumerators

    def counted(forms, log):
        scored.append(log)
        return score(forms, log)

    monkeypatch.setattr(quality, "score_enumerators", counted)
    out = folder()
    rows = {r["form_id"]: r["review_after"] for r in loading.full_sync_run(spark, sf0001, out).collect()}
    assert len(scored) == 2  # the given tables and the loaded ones
    wh = Warehouse(spark, sf0001, overlay=CommittedTables(spark, out))
    low = score(wh.form_frames(), wh.table("flag_log")).where("quality_score < 60").groupBy("form_id").count().collect()
    assert {form: n for form, n in rows.items() if n} == {r["form_id"]: r["count"] for r in low}
