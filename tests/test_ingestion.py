"""Webhook bodies, uploads and quota sheets on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os
import tempfile

from pyspark.sql import functions as F

from fieldstack.operators import ingest
from fieldstack.plans import ingestion
from fieldstack.sources import payloads, uploads
from fieldstack.streaming import ingest_streams

# Made-up shared secret for these tests only.
SECRET = "test-secret"
T0 = dt.datetime(2026, 3, 1)


def sign(body: bytes) -> str:
    return hmac.new(SECRET.encode(), body, hashlib.sha256).hexdigest()


def requests_df(spark, bodies, form="f1", signed=True):
    rows = []
    for i, b in enumerate(bodies):
        raw = b.encode()
        rows.append((i + 1, form, bytearray(raw), sign(raw) if signed else None, None if signed else SECRET,
                     T0 + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, "request_id bigint, form_id string, body binary, signature string, "
                                       "token string, received_at timestamp")


def registry(spark):
    return spark.createDataFrame([("f1", "c1", "s1", True), ("off", "c2", "s2", False)],
                                 "form_id string, client string, client_schema string, active boolean")


def test_signatures_and_tokens(spark):
    raw = b'[{"KEY": "a"}]'
    rows = [(1, bytearray(raw), sign(raw), None), (2, bytearray(raw), sign(raw).upper(), None),
            (3, bytearray(raw), None, SECRET), (4, bytearray(raw), "", "wrong"), (5, bytearray(raw), None, None)]
    df = spark.createDataFrame(rows, "request_id bigint, body binary, signature string, token string")
    got = [(r.method, r.verified) for r in payloads.verify(df, SECRET).orderBy("request_id").collect()]
    assert got == [("signature", True), ("signature", False), ("token", True), ("token", False), ("token", False)]


def test_routing_outcomes(spark):
    bodies = ['[{"KEY": "a"}]', '{"KEY": "b"}', "[]", '"x"', "[{", '[{"KEY": "c"}, {"x": 1}]']
    r = payloads.route(requests_df(spark, bodies), registry(spark), SECRET)
    got = [(x.outcome, x.reason, x.items_count) for x in r.orderBy("request_id").collect()]
    assert got == [("accepted", None, 1), ("accepted", None, 1), ("dead_letter", "missing_key", None),
                   ("dead_letter", "missing_key", None), ("dead_letter", "malformed_json", None),
                   ("dead_letter", "missing_key", None)]
    refused = payloads.route(requests_df(spark, ['[{"KEY": "a"}]'], form="off"), registry(spark), SECRET)
    assert [(x.outcome, x.reason) for x in refused.collect()] == [("refused", "unmapped_form")]


def test_fingerprint_hash(spark):
    r = payloads.route(requests_df(spark, ['[{"KEY": "a", "SubmissionDate": "x", "age": "1"}]']),
                       registry(spark), SECRET)
    fp = ingest.fingerprint(payloads.accepted_items(r)).collect()[0]
    assert fp.field_names == ["KEY", "SubmissionDate", "age"]
    assert fp.version_hash == "527c5158c3511c43"


def test_repeat_positions_skip_non_objects(spark):
    body = json.dumps([{"KEY": "p", "members": [{"age": "34"}, 5, {"age": "6", "x": None}]}])
    items = payloads.accepted_items(payloads.route(requests_df(spark, [body]), registry(spark), SECRET))
    kids = ingest.repeat_rows(items).orderBy("_repeat_index").collect()
    assert [(k._repeat_index, k.fields["age"]) for k in kids] == [(0, "34"), (2, "6")]
    assert kids[1].fields["x"] is None


def test_batch_merge_null_overwrites_and_absent_survives(spark):
    stored = spark.createDataFrame([("a", "old1", "old2", T0)],
                                   "submission_uuid string, c1 string, c2 string, updated_at timestamp")
    bodies = [json.dumps([{"KEY": "a", "c1": None, "review_status": "approved"}]),
              json.dumps([{"KEY": "b", "c2": "new", "review_status": "pending"}])]
    items = payloads.accepted_items(payloads.route(requests_df(spark, bodies), registry(spark), SECRET))
    long = ingest.flatten(items)
    winners = ingest.reduce_candidates(ingest.batch_candidates(long, per_request=True)).drop("form_id")
    as_of = F.lit(dt.datetime(2026, 6, 29)).cast("timestamp")
    merged = ingest.merge_into(stored, winners, ["c1", "c2", "review_status"], as_of)
    got = {r.submission_uuid: (r.c1, r.c2, r.review_status) for r in merged.collect()}
    assert got == {"a": (None, "old2", "approved"), "b": (None, "new", "pending")}


def test_split_records_quotes_newlines_and_bom(spark):
    text = '\ufeffa,b\n1,"x, ""y""\nz"\n2\n\n'
    df = spark.createDataFrame([(text, ",")], "content string, delim string")
    recs = df.select(uploads.split_records(F.col("content"), F.col("delim")).alias("r")).collect()[0].r
    assert recs == [["a", "b"], ["1", 'x, "y"\nz'], ["2"]]


def test_upload_validation(spark):
    files = spark.createDataFrame(
        [(1, "incoming/f/ok file.csv", "Name ,Age (yrs)\nA, 1\nB\n", T0), (2, "incoming/f/one.csv", "a\n1\n", T0),
         (3, "incoming/f/empty.tsv", "a\tb\n", T0), (4, "quotas/q.csv", "x,y\n1,2\n", T0)],
        "file_id bigint, file_name string, content string, received_at timestamp")
    parsed = uploads.parse_files(uploads.incoming(files))
    got = {r.file_id: (r.error, r.table_name, list(r.header)) for r in parsed.collect()}
    assert got[1] == (None, "ok_file", ["Name", "Age__yrs_"])
    assert got[2][0] == "too_few_columns" and got[3][0] == "no_rows" and 4 not in got
    cells = {(r.row_number, r.column_name): r.value for r in uploads.cells(parsed).collect()}
    assert cells == {(1, "Name"): "A", (1, "Age__yrs_"): " 1", (2, "Name"): "B", (2, "Age__yrs_"): ""}


def test_stream_restart_equals_batch(spark, sf001):
    """A stream stopped after two micro-batches and restarted from its checkpoint
    leaves the same result as the batch load over the same requests."""
    root = tempfile.mkdtemp(prefix="run-warehouse-")
    for name in os.listdir(sf001):
        if name != "payload_requests.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(root, name))
    src = spark.read.parquet(os.path.join(sf001, "payload_requests.parquet"))
    src.repartition(5, "request_id").write.parquet(os.path.join(root, "payload_requests.parquet"))
    work = tempfile.mkdtemp(prefix="run-stream-")
    ingest_streams.stream_webhook_requests(spark, root, work=work, max_files=1, stop_after=2)
    streamed = ingest_streams.stream_webhook_requests(spark, root, work=work, max_files=1)
    again = ingest_streams.stream_webhook_requests(spark, root, work=work, max_files=1)
    batch = ingestion.load_form_exports(spark, root)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    assert rows(streamed) == rows(batch) == rows(again)


def test_bad_requests_affect_only_themselves(spark):
    """Made-up bodies and signatures: bytes that are no UTF-8, a repeated name, a signature with an accent."""
    bodies = [b'[{"KEY": "a"}]', b'\xff\xfe[', b'[{"KEY": "b", "x": "1", "x": "2"}]']
    rows = [(i, "f1", bytearray(b), sign(b), None, T0) for i, b in enumerate(bodies)]
    rows.append((3, "f1", bytearray(bodies[0]), "signé", None, T0))
    df = spark.createDataFrame(rows, "request_id bigint, form_id string, body binary, signature string, "
                                     "token string, received_at timestamp")
    routed = payloads.route(df, registry(spark), SECRET)
    assert {r.request_id: r.reason for r in routed.collect()} == {0: None, 1: "malformed_json", 2: None}
    assert ingestion.dead_letter_rows(routed).count() == 1
    assert {r.request_id: r.error for r in payloads.export_items(df).collect()} == {
        0: None, 1: "invalid_json", 2: None, 3: None}


def test_odd_uploads_keep_their_cells(spark):
    long = "x" * 200_000
    rows = [(1, "incoming/f/a.csv", f"a,b,,\n1,2,3,4\n{long},5\n", T0), (2, "incoming/f/b.csv", 'a,b\n"open', T0)]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, content string, received_at timestamp")
    parsed = uploads.parse_files(uploads.incoming(files))
    cells = {(r.file_id, r.row_number): r.cells for r in ingestion.upload_rows(parsed).collect()}
    assert cells[1, 1] == {"a": "1", "b": "2", "": "3", "_2": "4"}
    assert cells[1, 2]["a"] == long and cells[2, 1] == {"a": "open", "b": ""}


def test_stream_goes_on_after_files_without_any_text(spark):
    """Empty uploads, alone in their tasks, are rejected; the stream goes on."""
    root = tempfile.mkdtemp(prefix="run-uploads-")
    rows = [(1, "incoming/f/a.csv", "a,b\n1,2\n", T0), (2, "incoming/f/b.csv", "", T0), (3, "incoming/f/c.tsv", "\n\n", T0)]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, content string, received_at timestamp")
    files.write.parquet(f"{root}/upload_files.parquet")
    found = ingest_streams.stream_uploaded_files(spark, root).collect()
    assert {r.file_id: (r.table_name, r.status, r.row_count) for r in found} == {
        1: ("a", "success", 1), 2: (None, "failed", 0), 3: (None, "failed", 0)}


def test_quota_sheets_without_any_text_have_no_rows(spark):
    root = tempfile.mkdtemp(prefix="run-quotas-")
    spark.createDataFrame([(1, "quotas/q.csv", "", T0)], "file_id bigint, file_name string, content string, received_at timestamp") \
        .write.parquet(f"{root}/upload_files.parquet")
    registry(spark).write.parquet(f"{root}/registered_forms.parquet")
    assert ingestion.clean_quota_rows(spark, root).collect() == []


def test_absurd_numbers_and_bare_times_are_null(spark):
    from fieldstack.functions import parse_iso_ts, to_number
    texts = ["1e999", "12.5", "10:15", "2026", "2026-03-01T10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_number(F.col("t"))).collect()] == [None, 12.5, None, 2026.0, None]
    assert [r[0] is None for r in df.select(parse_iso_ts(F.col("t"))).collect()] == [True, True, True, True, False]
