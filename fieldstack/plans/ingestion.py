"""Ingestion jobs: captured webhook deliveries, dropped files and quota sheets.

Jobs that produce tables write them to ``out`` (by default a fresh folder under the
session's checkpoint folder), never over a path being read; rows that a rerun brings
again are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.functions import parse_export_ts, parse_iso_ts, quote
from fieldstack.operators import conform, ingest
from fieldstack.operators.common import bounded_broadcast, union_all
from fieldstack.session import scratch_dir, stored
from fieldstack.sources import payloads, uploads
from fieldstack.plans.loading import dead_letter_rows, load_requests, merge_form
from fieldstack.sources.commits import CommittedTables
from fieldstack.sources.files import list_dirs, path_exists
from fieldstack.sources.tables import Warehouse
from fieldstack.operators.transforms import deduplicate

#: Minutes of overlap re-read before a form's sync cursor.
OVERLAP_MINUTES = 10
QUOTA_TRUE = ("", "1", "true", "yes", "y", "active")


def webhook_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The secret to verify deliveries with: the argument, else the session setting
    ``fieldstack.webhook.secret``, else environment variable FIELDSTACK_WEBHOOK_SECRET."""
    secret = secret or spark.conf.get("fieldstack.webhook.secret", None) or os.environ.get("FIELDSTACK_WEBHOOK_SECRET")
    if not secret:
        raise ValueError("set fieldstack.webhook.secret (or FIELDSTACK_WEBHOOK_SECRET) to the webhook's shared secret")
    return secret


# ------------------------------------------------------------------ webhook bodies

def read_export_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per exported item of every captured body; non-arrays as errors."""
    return payloads.export_items(Warehouse(spark, root).table("payload_requests"))


def verify_signatures(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Whether each request's signature (or token) authenticates it."""
    return payloads.verify(Warehouse(spark, root).table("payload_requests"), webhook_secret(spark, secret))


def routed(wh: Warehouse, secret: str | None = None) -> DataFrame:
    return payloads.route(wh.table("payload_requests"), wh.table("registered_forms"), webhook_secret(wh.spark, secret))


def route_payloads(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Verified requests classified as refused, dead-lettered or accepted."""
    r = routed(Warehouse(spark, root), secret)
    return r.select("request_id", "form_id", "client_schema", "outcome", "reason", F.col("items_count").alias("items"))


def _items(spark, root, secret=None) -> DataFrame:
    return payloads.accepted_items(routed(Warehouse(spark, root), secret))


def archive_raw_payloads(spark: SparkSession, root: str, out: str | None = None,
                         secret: str | None = None) -> DataFrame:
    """Index of the raw-body archive of accepted requests (client, form, arrival day).

    Bodies not yet archived (keyed by request_id) are appended under ``out/raw_payloads``,
    partitioned by client, form and arrival date.
    """
    out = out or scratch_dir(spark, "archive")
    r = routed(Warehouse(spark, root), secret).where(F.col("outcome") == "accepted")
    index = r.select("request_id", "client", "form_id", F.to_date("received_at").alias("arrival_date"),
                     F.octet_length("body").cast("bigint").alias("byte_length"), "body")
    _append_keyed(spark, index, f"{out}/raw_payloads", ["request_id"], ["client", "form_id", "arrival_date"])
    return index.drop("body")


def _append_keyed(spark, rows: DataFrame, path: str, keys: list[str], partitions: list[str] | None = None):
    """Append rows whose key is not stored at ``path`` yet (idempotent replays)."""
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        rows = rows.join(stored, keys, "left_anti")
    w = rows.write.mode("append")
    if partitions:
        w = w.partitionBy(*partitions)
    w.parquet(path)


def dead_letter_backlog(spark: SparkSession, root: str, out: str | None = None,
                        secret: str | None = None) -> DataFrame:
    """Pending dead letters per form with the first and last arrival. The letters are added to
    ``out/failed_payloads``."""
    out = out or scratch_dir(spark, "dead-letters")
    dl = dead_letter_rows(routed(Warehouse(spark, root), secret))
    _append_keyed(spark, dl, f"{out}/failed_payloads", ["request_id"])
    return dl.where(F.col("status") == "pending").groupBy("form_id").agg(
        F.countDistinct("request_id").alias("pending"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def schema_fingerprint(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Sorted incoming field names per form and their short hash."""
    return ingest.fingerprint(_items(spark, root, secret))


def schema_drift(spark: SparkSession, root: str, out: str | None = None,
                 secret: str | None = None) -> DataFrame:
    """Incoming field sets against the latest stored manifest, per form.

    New manifests (baseline, extension) are appended to ``out/form_versions`` and a
    schema_change row for each to ``out/audit_log``.
    """
    out = out or scratch_dir(spark, "schema-drift")
    wh = Warehouse(spark, root)
    d = stored(ingest.drift(ingest.fingerprint(_items(spark, root, secret)), wh.table("form_versions")), "schema-drift")
    new = d.where(F.col("merged").isNotNull())
    _append_keyed(spark, new.select("form_id", F.col("new_hash").alias("version_hash"),
                                    F.col("merged").alias("column_manifest"), wh.as_of_col().alias("detected_at")),
                  f"{out}/form_versions", ["form_id", "version_hash"])
    _append_keyed(spark, new.select(F.lit("schema_change").alias("action"), "form_id",
                                    F.to_json(F.struct("drift", "added", "omitted", "new_hash")).alias("detail"),
                                    wh.as_of_col().alias("created_at")),
                  f"{out}/audit_log", ["action", "form_id", "detail"])
    return d


def schema_version_history(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Which request extended its form's field manifest, and which ones strict mode halts.

    Every baseline and extension is appended to ``form_versions`` and every extension to
    ``audit_log`` under ``out`` (by default a fresh folder under the session's checkpoint folder).
    """
    wh = Warehouse(spark, root)
    history = stored(ingest.version_history(_items(spark, root, secret), wh.table("form_versions")), "schema-history")
    out = out or scratch_dir(spark, "schema-versions")
    new = history.where(F.col("drift").isin("baseline", "extension"))
    _append_keyed(spark, new.select("form_id", "version_hash", F.col("manifest").alias("column_manifest"),
                                    F.col("received_at").alias("detected_at")),
                  f"{out}/form_versions", ["form_id", "version_hash"])
    _append_keyed(spark, new.where("drift = 'extension'").select(
        F.lit("schema_change").alias("action"), "form_id", "request_id",
        F.to_json(F.struct("added", "version_hash")).alias("detail"), F.col("received_at").alias("created_at")),
        f"{out}/audit_log", ["request_id"])
    return history.select("request_id", "form_id", "drift", "added", "version_hash", "strict_halt")


def flatten_submissions(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Long (request, item, field, value) rows of accepted submissions."""
    return ingest.flatten(_items(spark, root, secret)).select(
        "request_id", "item_index", "submission_uuid", "field", "value")


def explode_repeat_groups(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Child rows of repeat groups keyed by parent and zero-based position."""
    return ingest.repeat_rows(_items(spark, root, secret)).select(
        "request_id", "form_id", "_parent_uuid", "group_name", "_repeat_index", "fields")


def profile_payload_fields(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Presence and kind of every field of every form's accepted submissions."""
    return ingest.profile(_items(spark, root, secret))


def evolve_form_schema(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Column sets of form and child tables after a load: kept, added as text, none dropped."""
    wh = Warehouse(spark, root)
    items = _items(spark, root, secret)
    long = ingest.flatten(items)
    reg = wh.table("registered_forms").select("form_id", "table_name")
    incoming = long.select("form_id", "field").distinct()
    parts = []
    for spec, df in wh.form_frames():
        existing = spark.createDataFrame([(c, t, False) for c, t in df.dtypes],
                                         "column_name string, data_type string, is_new boolean")
        new = (incoming.where(F.col("form_id") == spec.form_id).select(F.col("field").alias("column_name"))
               .join(existing.select("column_name"), "column_name", "left_anti")
               .select("column_name", F.lit("string").alias("data_type"), F.lit(True).alias("is_new")))
        parts.append(existing.unionByName(new).select(F.lit(spec.form_id).alias("form_id"), "*"))
    tables = union_all(parts)
    tables = tables.join(bounded_broadcast(reg), "form_id", "left").select(
        F.coalesce("table_name", "form_id").alias("table_name"), "column_name", "data_type", "is_new")
    kids = ingest.repeat_rows(items)
    kids = kids.join(bounded_broadcast(reg), "form_id", "left")
    child_cols = kids.select(F.concat_ws("_", F.coalesce("table_name", "form_id"), "group_name").alias("table_name"),
                             F.explode(F.map_keys("fields")).alias("column_name")).distinct()
    child_tables = child_cols.select("table_name").distinct()
    fixed = child_tables.select("table_name", F.explode(F.array(
        F.struct(F.lit("_parent_uuid").alias("column_name"), F.lit("string").alias("data_type")),
        F.struct(F.lit("_repeat_index").alias("column_name"), F.lit("int").alias("data_type")))).alias("c")) \
        .select("table_name", "c.column_name", "c.data_type")
    children = fixed.unionByName(child_cols.where(~F.col("column_name").isin("_parent_uuid", "_repeat_index"))
                                 .withColumn("data_type", F.lit("string")))
    return tables.unionByName(children.withColumn("is_new", F.lit(True)))


def upsert_submissions(spark: SparkSession, root: str, out: str | None = None, form_id: str = "household_census",
                       secret: str | None = None) -> DataFrame:
    """All accepted submissions of one form merged as one batch into its stored table.

    The last arrival of a key supplies every batch column (NULL overwrites); other columns
    keep stored values. ``out`` gets the merged table; where it holds one already, only the
    buckets with the batch's keys are written anew.
    """
    tables = CommittedTables(spark, out or scratch_dir(spark, "merged-submissions"))
    wh = Warehouse(spark, root, overlay=tables)
    spec = wh.form(form_id)
    long = ingest.flatten(_items(spark, root, secret)).where(F.col("form_id") == form_id)
    winners = stored(ingest.reduce_candidates(ingest.batch_candidates(long, per_request=False)), "batch-values")
    merge_form(tables, wh, spec, winners)
    tables.commit()
    merged = tables.read(spec.table)
    listed = ["submission_uuid", "review_status", "state", "respondent_phone", "household_size", "enumerator_id",
              "consent_version", "updated_at"]
    cols = [F.col(quote(c)) if c in merged.columns else F.lit(None).cast("string").alias(c) for c in listed]
    return merged.select(*cols)


def append_repeat_rows(spark: SparkSession, root: str, form_id: str = "household_census", group: str = "members",
                       secret: str | None = None) -> DataFrame:
    """A child table built in arrival order where the first write of a position wins."""
    kids = ingest.repeat_rows(_items(spark, root, secret)).where(
        (F.col("form_id") == form_id) & (F.col("group_name") == group))
    first = ingest.first_writes(kids)
    return first.select("_parent_uuid", "_repeat_index", F.col("fields")["member_name"].alias("member_name"),
                        F.col("fields")["age"].alias("age"), F.col("fields")["sex"].alias("sex"))


def load_form_exports(spark: SparkSession, root: str, out: str | None = None,
                      secret: str | None = None) -> DataFrame:
    """Apply every verified, routable submission to the stored form tables, one request at a
    time in arrival order, and report per active form. A later load into the same ``out``
    applies only requests that are new."""
    requests = Warehouse(spark, root).table("payload_requests")
    return load_requests(spark, root, requests, out or scratch_dir(spark, "warehouse"), webhook_secret(spark, secret))


def _replays(spark, out: str) -> tuple[int, list[str]]:
    """Number of the next replay, and the folders of the finished ones, latest first. A
    replay writes its letters last, so a folder without them was left by a stopped run."""
    runs = sorted((int(d.removeprefix("run=")) for d in list_dirs(spark, out) if d.startswith("run=")), reverse=True)
    return (runs[0] + 1 if runs else 1), [f"{out}/run={n}" for n in runs
                                          if path_exists(spark, f"{out}/run={n}/letters.parquet/_SUCCESS")]


def replay_dead_letters(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """Load what the pending dead letters hold, leaving out items without a KEY.

    Each run writes a folder of its own under ``out`` (by default a fresh one under the
    session's checkpoint folder): the form tables it changed and all letters with status and
    retry count. Later runs start from those, so a replayed letter is not loaded again. A
    submission stored after the letter arrived keeps its newer values.
    """
    out = out or scratch_dir(spark, "replayed-letters")
    number, finished = _replays(spark, out)
    wh = Warehouse(spark, root)
    items = F.coalesce("items", F.array().cast("array<variant>"))
    keyed = F.filter(items, payloads.holds_key)
    letters = routed(wh, secret).where("outcome = 'dead_letter'").withColumn("keyed", keyed).withColumn(
        "skipped", (F.size(items) - F.size("keyed")).cast("bigint"))
    before = None
    if finished:
        before = spark.read.parquet(f"{finished[0]}/letters.parquet")
        letters = (letters.join(before.where("status = 'replayed'"), "request_id", "left_anti")
                   .join(before.select("request_id", "retry_count"), "request_id", "left"))
    else:
        letters = letters.withColumn("retry_count", F.lit(0))
    recovered = payloads.accepted_items(letters.withColumn("items", F.col("keyed")).withColumn("outcome", F.lit("accepted")))
    recovered = recovered.where("submission_uuid is not null")
    winners = stored(ingest.reduce_candidates(ingest.batch_candidates(ingest.flatten(recovered))), "recovered-fields")
    target = f"{out}/run={number}"
    for r in winners.groupBy("form_id").agg(F.sort_array(F.collect_set("field")).alias("fields")).collect():
        spec = wh.form(r["form_id"])
        held = [f for f in finished if path_exists(spark, f"{f}/{spec.table}.parquet")]
        table = spark.read.parquet(f"{held[0]}/{spec.table}.parquet") if held else wh.maybe(spec.table)
        if table is None:
            continue
        newer = table.select(ingest.KEY_COLUMN, F.col("updated_at").alias("_stored_at"))
        rows = winners.where(F.col("form_id") == r["form_id"]).alias("w").join(
            newer.alias("n"), (F.col(f"w.{ingest.KEY_COLUMN}") == F.col(f"n.{ingest.KEY_COLUMN}"))
            & (F.col("_stored_at") > F.col("_order.received_at")), "left_anti")
        ingest.merge_into(table, rows.drop("form_id"), r["fields"], wh.as_of_col()).write.parquet(f"{target}/{spec.table}.parquet")
    loaded = F.size("keyed").cast("bigint")
    done = letters.select("request_id", "form_id", F.when(loaded > 0, "replayed").otherwise("pending").alias("status"),
                          loaded.alias("loaded"), "skipped", (F.coalesce("retry_count", F.lit(0)) + 1).alias("retry_count"),
                          F.lit(number).alias("run"))
    if before is not None:
        done = done.unionByName(before.where("status = 'replayed'"))
    done.write.parquet(f"{target}/letters.parquet")
    return spark.read.parquet(f"{target}/letters.parquet").where(F.col("run") == number).drop("run")


# ------------------------------------------------------------------ cursor slices

def incremental_slice(spark: SparkSession, root: str, statuses: str = "approved,pending",
                      overlap_minutes: int = OVERLAP_MINUTES) -> DataFrame:
    """Each active form's stored submissions newer than its cursor minus the overlap."""
    wh = Warehouse(spark, root)
    runs = wh.table("sync_runs")
    cursor = runs.where(F.col("status") == "success").groupBy("pipeline_name").agg(
        F.max_by("run_at", F.struct("run_at", "run_id")).alias("cursor"))
    wanted = [s.strip().lower() for s in statuses.split(",") if s.strip()]
    filter_on = bool(wanted) and not any(s in ("all", "*") for s in wanted)
    time_of = {
        "network_appraisal": lambda df: parse_export_ts(F.col("SubmissionDate")),
        "household_census": lambda df: parse_iso_ts(F.col("submission_date")),
        "shop_audit": lambda df: parse_iso_ts(F.col("submitted_at")),
    }
    parts = []
    for form_id, _schema, _client, df in wh.active_forms():
        if df is None:
            continue
        status = F.col("review_status") if "review_status" in df.columns else F.lit(None).cast("string")
        submitted = time_of.get(form_id, conform.submission_time)(df)
        parts.append(df.select(F.lit(form_id).alias("form_id"), "submission_uuid",
                               submitted.alias("submitted_at"), F.lower(F.trim(status)).alias("_status")))
    subs = union_all(parts)
    j = subs.join(F.broadcast(cursor), subs["form_id"] == cursor["pipeline_name"], "left")
    keep = F.col("cursor").isNull() | (F.col("submitted_at") >= F.col("cursor") - F.expr(f"INTERVAL {overlap_minutes} MINUTES"))
    if filter_on:
        keep = keep & F.col("_status").isin(*wanted)
    return j.where(keep).select("form_id", "submission_uuid", "submitted_at")


# ------------------------------------------------------------------ uploads

def _parsed(spark, root) -> DataFrame:
    return uploads.parse_files(uploads.incoming(Warehouse(spark, root).table("upload_files")))


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Text cells of every accepted upload with cleaned headers."""
    return uploads.cells(_parsed(spark, root))


def archive_key(file_id, file_name):
    return F.concat(F.lit("uploads/"), file_id.cast("string"), F.lit("/"), F.regexp_extract(file_name, r"([^/]*)$", 1))


def upload_audit_events(spark: SparkSession, root: str) -> DataFrame:
    """One file_ingest audit record per dropped upload."""
    p = _parsed(spark, root)
    ok = F.col("error").isNull()
    return p.select("file_id", F.lit("file_ingest").alias("action"), "file_name",
                    F.when(ok, archive_key(F.col("file_id"), F.col("file_name"))).alias("archive_key"),
                    F.when(ok, F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
                    F.when(ok, "success").otherwise("failed").alias("status"), "error")


def upload_rows(parsed: DataFrame) -> DataFrame:
    """Accepted files' rows as (table, file_id, row, map of cells, _file_row_id)."""
    ok = parsed.where(F.col("error").isNull())
    rows = ok.select("table_name", "file_id", "received_at", "header", F.posexplode("records").alias("i", "rec"))
    cells = uploads.row_cells(uploads.unique_names(F.col("header")), F.col("rec"))
    return rows.select("table_name", "file_id", "received_at", (F.col("i") + 1).alias("row_number"),
                       cells.alias("cells"),
                       F.concat_ws("-", F.col("file_id").cast("string"), (F.col("i") + 1).cast("string"))
                       .alias("_file_row_id"))


def append_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted uploads appended to the all-text table named after the file stem.

    Each table is written under ``out/uploads/<table>`` with text columns plus
    ``_file_row_id`` (file id and row number). Rows that are there already stay as they are.
    """
    out = out or scratch_dir(spark, "uploads")
    p = _parsed(spark, root)
    ok = p.where(F.col("error").isNull())
    summary = ok.groupBy("table_name").agg(
        F.count("*").alias("files"), F.sum("data_rows").cast("bigint").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(uploads.unique_names(F.col("header")))))).alias("column_names"))
    rows = upload_rows(p)
    for r in summary.select("table_name", "column_names").collect():
        t = rows.where(F.col("table_name") == r["table_name"])
        names = ingest.storable_names(["_file_row_id"], r["column_names"])
        _append_keyed(spark, t.select(*[F.col("cells")[c].alias(n) for c, n in names.items()], "_file_row_id"),
                      f"{out}/uploads/{r['table_name']}", ["_file_row_id"])
    return summary


# ------------------------------------------------------------------ quota sheets

def quota_rows(wh: Warehouse) -> DataFrame:
    """Cleaned and validated rows of every quota sheet."""
    files = wh.table("upload_files").where(F.col("file_name").startswith("quotas/")).withColumn("_delim", F.lit(","))
    recs = files.withColumn("_recs", uploads.split_records(F.col("content"), F.col("_delim")))
    header = F.transform(F.get("_recs", F.lit(0)), lambda h: F.lower(F.trim(h)))
    rows = recs.select("file_id", "received_at", header.alias("header"),
                       F.posexplode(F.slice(F.col("_recs"), 2, 1 << 30)).alias("i", "rec"))
    cells = F.transform_values(uploads.row_cells(F.col("header"), F.col("rec")), lambda _, x: uploads.clean_cell(x))
    rows = rows.select("file_id", "received_at", (F.col("i") + 2).cast("int").alias("row_number"),
                       cells.alias("c"))

    def cell(name):
        return F.coalesce(F.col("c")[name], F.lit(""))

    reg = bounded_broadcast(wh.table("registered_forms").select(F.col("form_id").alias("_rf"),
                                                                F.col("client_schema").alias("_rs")))
    rows = rows.join(reg, cell("form_id") == F.col("_rf"), "left")
    target = cell("quota_target")
    schema = F.when(cell("client_schema") != "", cell("client_schema")).otherwise(F.col("_rs"))
    error = (F.when((cell("form_id") == "") | (cell("state_name") == ""), "missing_form_or_state")
             .when(~target.rlike(r"^[+-]?[0-9]+$"), "bad_target")
             .when(target.rlike(r"^-0*[1-9]"), "negative_target")
             .when(target.try_cast("int").isNull(), "bad_target")
             .when(schema.isNull(), "no_schema"))
    valid = error.isNull()

    def v(c):
        return F.when(valid, c)
    return rows.select(
        "file_id", "received_at", "row_number", v(cell("form_id")).alias("form_id"), v(schema).alias("client_schema"),
        v(cell("state_name")).alias("state_name"),
        v(F.when(cell("wave_name") == "", "default").otherwise(cell("wave_name"))).alias("wave_name"),
        v(target.try_cast("int")).alias("quota_target"),
        v(F.lower(cell("active")).isin(*QUOTA_TRUE)).alias("active"),
        v(F.when(cell("notes") != "", cell("notes"))).alias("notes"),
        valid.alias("valid"), error.alias("error"))


def clean_quota_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every quota sheet row cleaned and validated."""
    return quota_rows(Warehouse(spark, root)).drop("received_at")


QUOTA_KEY = ["form_id", "client_schema", "state_name", "wave_name"]


def _quota_upsert(wh: Warehouse, rows: DataFrame) -> DataFrame:
    stored = wh.table("state_quotas")
    # Rows repeating a key are copies; keep the latest per key.
    stored = deduplicate(stored, QUOTA_KEY, [F.col("updated_at"), F.col("created_at")], last=True)
    order = F.struct("received_at", "file_id", "row_number")
    return ingest.keyed_upsert(stored, rows, QUOTA_KEY, ["quota_target", "active", "notes"], wh.as_of_col(), order)


def upsert_quotas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid quota rows upserted row by row (last row of a key wins)."""
    wh = Warehouse(spark, root)
    return _kept_quotas(spark, _quota_upsert(wh, quota_rows(wh).where(F.col("valid"))), out)


def _kept_quotas(spark: SparkSession, quotas: DataFrame, out: str | None) -> DataFrame:
    """Write the quota table as a new snapshot and return it as stored."""
    tables = CommittedTables(spark, out or scratch_dir(spark, "quotas"))
    tables.replace("state_quotas", quotas, "form_id", size=1)
    tables.commit()
    return tables.read("state_quotas")


def import_quota_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quota sheets imported whole: a sheet with any bad row changes nothing."""
    wh = Warehouse(spark, root)
    rows = quota_rows(wh)
    bad = rows.where(~F.col("valid")).select("file_id").distinct()
    good = rows.join(bad, "file_id", "left_anti")
    out = out or scratch_dir(spark, "quotas")
    _append_keyed(spark, rows.where(~F.col("valid")), f"{out}/quota_rejections", ["file_id", "row_number"])
    return _kept_quotas(spark, _quota_upsert(wh, good), out)
