"""Fieldwork jobs on small made-up rows, compared with plain Python where counting is involved."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from fieldstack.operators import ingest
from fieldstack.plans import ingestion, qc, reporting
from fieldstack.sources.tables import Warehouse
from fieldstack.streaming import outages

SECRET = "made-up-secret"
REGISTRY = ("form_id string, client string, client_schema string, table_name string, active boolean, etl_deployment string, "
            "qc_deployment string, registered_at timestamp, updated_at timestamp")
REQUESTS = "request_id bigint, form_id string, body binary, signature string, token string, received_at timestamp"
DAY = dt.datetime(2026, 6, 1)


def put(spark, root, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")


def registry_row(form_id):
    return (form_id, "client_x", "schema_x", form_id, True, None, None, DAY, DAY)


def request(number, form_id, items, minutes=0):
    body = items if isinstance(items, bytes) else json.dumps(items).encode()
    signature = hmac.new(SECRET.encode(), body, hashlib.sha256).hexdigest()
    return number, form_id, bytearray(body), signature, None, DAY + dt.timedelta(minutes=minutes)


def test_outages_match_a_plain_scan_and_alert_once(spark, tmp_path):
    draw = random.Random(7)
    runs = [(i, draw.choice("ab"), DAY + dt.timedelta(hours=draw.randrange(80)), draw.choice(["failed", "failed", "success", "Failed"]))
            for i in range(120)]
    expected = {}
    for _, group in itertools.groupby(sorted(runs, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        first = None
        for number, pipeline, at, status in group:
            if status == "failed":
                first = number if first is None else first
                _, start, _, n, _ = expected.get(first, (pipeline, at, at, 0, None))
                expected[first] = (pipeline, start, at, n + 1, None)
            elif first is not None:
                expected[first], first = (*expected[first][:4], at), None
    root, work, ddl = str(tmp_path / "root"), str(tmp_path / "work"), "run_id bigint, pipeline_name string, run_at timestamp, status string"
    draw.shuffle(runs)
    spark.createDataFrame(runs[:70], ddl).coalesce(2).write.parquet(f"{root}/sync_runs.parquet")
    outages.stream_sync_outages(spark, root, work=work, max_files=1)
    spark.createDataFrame(runs[70:], ddl).coalesce(2).write.mode("append").parquet(f"{root}/sync_runs.parquet")
    for _ in range(2):  # the second run finds nothing new
        got = {r.first_run_id: (r.pipeline_name, r.first_failed_at, r.last_failed_at, r.failures, r.recovered_at)
               for r in outages.stream_sync_outages(spark, root, work=work, max_files=1).collect()}
        assert got == expected
        alerts = spark.read.parquet(f"{work}/alerts").count()
    outages.stream_sync_outages(spark, root, work=work)
    assert spark.read.parquet(f"{work}/alerts").count() == alerts >= len(expected)


def test_schema_history_request_by_request(spark, tmp_path):
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    put(spark, root, "registered_forms", [registry_row("f"), registry_row("g")], REGISTRY)
    put(spark, root, "payload_requests", [
        request(1, "f", [{"KEY": "1", "b": 1}], 5), request(2, "f", {"KEY": "2", "B": 1}, 1), request(3, "f", {"KEY": "3"}, 9),
        request(4, "g", {"KEY": "1", "x": 1}), request(5, "g", {"KEY": "1", "x": 1, "y": 2}, 1),
        request(6, "g", {"KEY": "1", "x": 2, "y": 2}, 2)], REQUESTS)
    put(spark, root, "form_versions", [("f", "h", ["KEY", "b"], DAY)],
        "form_id string, version_hash string, column_manifest array<string>, detected_at timestamp")
    got = {r.request_id: (r.drift, r.added, r.strict_halt) for r in
           ingestion.schema_version_history(spark, root, out=out, secret=SECRET).collect()}
    assert got == {2: ("extension", ["B"], True), 1: ("subset", [], False), 3: ("subset", [], True),
                   4: ("baseline", [], False), 5: ("extension", ["y"], True), 6: ("unchanged", [], True)}
    assert spark.read.parquet(f"{out}/form_versions").count() == 3
    assert spark.read.parquet(f"{out}/audit_log").count() == 2


def test_dead_letters_are_replayed_once(spark, tmp_path):
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    put(spark, root, "registered_forms", [registry_row("f")], REGISTRY)
    put(spark, root, "f", [("old", "1", DAY - dt.timedelta(days=1)), ("newer", "1", DAY + dt.timedelta(days=1))],
        "submission_uuid string, age string, updated_at timestamp")
    put(spark, root, "payload_requests", [
        request(1, "f", [{"KEY": "new", "age": 3}, {"age": 4}, 5, {"KEY": "old", "age": 6}, {"KEY": "newer", "age": 7}]),
        request(2, "f", b"{broken"), request(3, "f", {"KEY": "accepted", "age": 1}), request(4, "f", [])], REQUESTS)

    def replay():
        return {r.request_id: (r.status, r.loaded, r.skipped, r.retry_count)
                for r in ingestion.replay_dead_letters(spark, root, out=out, secret=SECRET).collect()}
    assert replay() == {1: ("replayed", 3, 2, 1), 2: ("pending", 0, 0, 1), 4: ("pending", 0, 0, 1)}
    assert {r.submission_uuid: r.age for r in spark.read.parquet(f"{out}/run=1/f.parquet").collect()} == {
        "new": "3", "old": "6", "newer": "1"}
    assert replay() == {2: ("pending", 0, 0, 2), 4: ("pending", 0, 0, 2)}


def test_names_that_differ_by_case_are_stored_apart(spark):
    stored = spark.createDataFrame([("k", "a", DAY)], "submission_uuid string, state string, updated_at timestamp")
    at = "struct<received_at:timestamp,request_id:bigint,item_index:int>"
    rows = spark.createDataFrame([("k", "State", "b", (DAY, 1, 0))], f"submission_uuid string, field string, value string, _order {at}")
    once = ingest.merge_into(stored, rows, ["State"], F.current_timestamp())
    other, = set(once.columns) - set(stored.columns)
    assert [(r.state, r[other]) for r in once.collect()] == [("a", "b")]
    assert ingest.merge_into(once, rows, ["State"], F.current_timestamp()).columns == once.columns


def test_a_newly_registered_form_is_reported_checked_and_sliced(spark, sf0001, tmp_path):
    root, over = sf0001, str(tmp_path)
    known = Warehouse(spark, root).table("registered_forms")
    new = spark.createDataFrame([registry_row("clinic_visits")], REGISTRY)
    for name in ("sync_runs", "gps_boxes"):
        Warehouse(spark, root).table(name).write.parquet(f"{over}/{name}.parquet")
    known.unionByName(new, allowMissingColumns=True).write.parquet(f"{over}/registered_forms.parquet")
    put(spark, over, "clinic_visits", [("c1", "rejected", "Zarimo", "2026-06-02 10:00:00", DAY)],
        "submission_uuid string, review_status string, state string, submission_date string, updated_at timestamp")
    assert [r.state_name for r in reporting.union_active_forms(spark, over).where("form_id = 'clinic_visits'").collect()] == ["Zarimo"]
    assert [r.submission_uuid for r in qc.rejection_flags(spark, over).collect()] == ["c1"]
    assert [r.submission_uuid for r in ingestion.incremental_slice(spark, over, statuses="all").collect()] == ["c1"]


def test_a_missing_webhook_secret_is_refused(spark, monkeypatch):
    monkeypatch.delenv("FIELDSTACK_WEBHOOK_SECRET", raising=False)
    other = spark.newSession()
    with pytest.raises(ValueError, match="secret"):
        ingestion.webhook_secret(other)
