"""Loading captured requests into a warehouse again and again.

Each load applies the requests that earlier loads haven't, rewrites only the parts of tables
that hold their submissions, and becomes valid at once. Late requests take the place that
their arrival order gives them, because the latest order of every loaded value is kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators import conform, ingest, marts, quality
from fieldstack.operators.common import union_all
from fieldstack.plans.layer import tally_table
from fieldstack.session import scratch_dir, stored
from fieldstack.sources import payloads
from fieldstack.sources.commits import BUCKET, CommittedTables, bucket_of
from fieldstack.sources.tables import FormSpec, Warehouse

KEY = ingest.KEY_COLUMN
VALUES = [KEY, "form_id", "field"]
CHILD_KEY = ["_parent_uuid", "_repeat_index"]
SUMMARY_DDL = ("form_id string, inserted bigint, updated bigint, child_rows_added bigint, "
               "new_columns array<string>, final_rows bigint")


def dead_letter_rows(routed: DataFrame) -> DataFrame:
    """Dead letters: payload, error and status 'pending', one per request_id."""
    letters = routed.where(F.col("outcome") == "dead_letter")
    return letters.select("request_id", "form_id", "client_schema", F.make_valid_utf8(F.col("body").cast("string")).alias("raw_payload"),
                          F.col("reason").alias("error_message"), F.lit("pending").alias("status"),
                          F.lit(0).alias("retry_count"), "received_at")


def merge_form(tables: CommittedTables, wh: Warehouse, spec: FormSpec, winners: DataFrame) -> DataFrame:
    """Merge field values into a form's table; only buckets that hold their keys are rewritten,
    and only their submissions are counted anew for the reports."""
    touched = tables.touched(spec.table, winners, KEY)
    before = wh.table(spec.table) if touched is None else tables.read(spec.table, touched)
    fields = sorted(r["field"] for r in winners.select("field").distinct().collect())
    buckets = tables.bucket_count(spec.table, touched, before.count() if touched is None else 0, len(before.columns))
    merged = ingest.merge_into(before, winners.drop("form_id"), fields, wh.as_of_col(), buckets=buckets)
    rows = tables.replace(spec.table, merged, BUCKET, touched, buckets=buckets, placed=True)
    subs = conform.union_forms([(spec.form_id, spec.client_schema, rows)], wh.table("gps_boxes"))
    if subs is not None:
        subs = subs.withColumn(BUCKET, bucket_of(KEY, buckets)).repartition(BUCKET)
        tables.replace(tally_table(spec.table), marts.tally(subs, BUCKET), BUCKET, touched, buckets=buckets, placed=True)
    return rows


def load_requests(spark: SparkSession, root: str, requests: DataFrame, out: str, secret: str) -> DataFrame:
    """Apply ``requests`` to the tables under ``root`` as earlier loads into ``out`` left them.

    Returns per active form what this load changed. Requests that an earlier load has seen
    change nothing. A load that stops leaves the tables as they were; run it again.
    """
    tables = CommittedTables(spark, out)
    wh = Warehouse(spark, root, overlay=CommittedTables(spark, out))
    seen = tables.read("loaded_requests")
    if seen is not None:
        requests = requests.join(seen.select("request_id"), "request_id", "left_anti")
    routed = stored(payloads.route(requests, wh.table("registered_forms"), secret), "routed-requests")
    items = payloads.accepted_items(routed)
    received = {r["form_id"]: r["fields"] for r in items.groupBy("form_id").agg(F.sum(F.size("fields")).alias("fields")).collect()}
    values, current = _field_values(tables, ingest.request_values(routed), sum(received.values()))
    children = stored(ingest.first_writes(ingest.repeat_rows(items)), "repeat-rows")
    forms = [(fid, wh.form(fid), table) for fid, _s, _c, table in wh.active_forms() if table is not None]

    for form_id, spec, _table in forms:
        if form_id in received:
            merge_form(tables, wh, spec, current.where(F.col("form_id") == form_id))
    added = _merge_children(tables, wh, children)
    _append_logs(tables, wh, routed, items)
    tables.commit()
    return load_summary(spark, forms, values, added)


def _field_values(tables: CommittedTables, packed: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The about ``size`` values that the requests bring, and those of them that no earlier load
    has a later one for."""
    name = "field_values"
    if name not in tables.entries and size:
        buckets = tables.bucket_count(name, None, size)
        values = tables.replace(name, ingest.reduce_requests(packed, buckets), BUCKET, buckets=buckets, placed=True)
        return values, values
    values = stored(ingest.reduce_requests(packed), "field-values")
    touched = tables.touched(name, values, KEY)
    if not touched:
        return values, values
    buckets = tables.bucket_count(name, touched, 0)
    merged = ingest.reduce_candidates(tables.read(name, touched).unionByName(values), buckets)
    merged = tables.replace(name, merged, BUCKET, touched, buckets=buckets, placed=True)
    return values, stored(values.join(merged.select(*VALUES, "_order"), [*VALUES, "_order"], "left_semi"), "current-values")


def _merge_children(tables: CommittedTables, wh: Warehouse, children: DataFrame) -> DataFrame:
    """Add child rows, one table for each repeat group, and return how many each form got. The
    first write of a position counts, whichever load brings it."""
    added = []
    groups = children.groupBy("form_id", "group_name").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.map_keys("fields"))))).alias("names"))
    for form_id, group, names in sorted(groups.collect()):
        own = children.where((F.col("form_id") == form_id) & (F.col("group_name") == group))
        # Fields named like the key columns would hide them.
        columns = ingest.storable_names([*CHILD_KEY, "_order"], [n for n in names if n.lower() not in CHILD_KEY])
        rows = own.select(*CHILD_KEY, *[F.col("fields")[n].alias(c) for n, c in columns.items()], "_order")
        name = child_table(wh, form_id, group)
        touched = tables.touched(name, rows, CHILD_KEY[0])
        before = None
        if touched is not None:
            before = tables.read(name, touched)
            both = before.unionByName(rows, allowMissingColumns=True)
            rest = [c for c in both.columns if c not in CHILD_KEY]
            rows = both.groupBy(*CHILD_KEY).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in rest]), "_order").alias("x")) \
                .select(*CHILD_KEY, "x.*")
        tables.replace(name, rows, CHILD_KEY[0], touched, size=own.count())
        fresh = own if before is None else own.join(before.select(*CHILD_KEY), CHILD_KEY, "left_anti")
        added.append(fresh.groupBy("form_id").agg(F.count("*").alias("child_rows")))
    return union_all(added) or wh.spark.createDataFrame([], "form_id string, child_rows bigint")


def child_table(wh: Warehouse, form_id: str, group: str) -> str:
    """Child tables are named after their form's registered table."""
    return f"{wh.registered_names.get(form_id, form_id)}_{group}"


def _append_logs(tables: CommittedTables, wh: Warehouse, routed: DataFrame, items: DataFrame) -> None:
    accepted = routed.where(F.col("outcome") == "accepted")
    tables.append("raw_payloads", accepted.select("request_id", "client", "form_id", F.to_date("received_at").alias("arrival_date"), "body"),
                  ["client", "form_id", "arrival_date"])
    tables.append("failed_payloads", dead_letter_rows(routed))
    drift = ingest.drift(ingest.fingerprint(items), wh.table("form_versions"))
    longer = stored(drift.where(F.col("drift").isin("baseline", "extension")), "longer-manifests")
    tables.append("form_versions", longer.select("form_id", F.col("new_hash").alias("version_hash"),
                                                 F.col("merged").alias("column_manifest"), wh.as_of_col().alias("detected_at")))
    tables.append("audit_log", longer.select(F.lit("schema_change").alias("action"), "form_id",
                                             F.to_json(F.struct("added", "omitted", "new_hash")).alias("detail"),
                                             wh.as_of_col().alias("created_at")))
    runs = items.groupBy("form_id").agg(
        F.max("received_at").alias("run_at"), F.count("*").alias("rows_loaded"),
        F.max_by("submission_uuid", ingest.item_order()).alias("last_submission_key"))
    tables.append("sync_runs", runs.select(
        F.xxhash64("form_id", "run_at", "last_submission_key").alias("run_id"), F.col("form_id").alias("pipeline_name"), "run_at",
        F.lit("success").alias("status"), "rows_loaded", "last_submission_key", F.lit(None).cast("string").alias("error_message")))
    tables.append("loaded_requests", routed.select("request_id", "form_id", "outcome"))


def load_summary(spark: SparkSession, forms: list, values: DataFrame, children: DataFrame) -> DataFrame:
    """Per form what ``values`` and ``children`` change in its table: keys inserted and updated,
    child rows, new columns and the rows it then has. ``forms``: id, layout and table before."""
    if not forms:
        return spark.createDataFrame([], SUMMARY_DDL)
    keys = union_all([table.select(F.lit(fid).alias("form_id"), KEY, F.lit(True).alias("old")) for fid, _spec, table in forms])
    columns = spark.createDataFrame([(fid, c) for fid, _spec, table in forms for c in table.columns], "form_id string, field string")
    touched = values.select("form_id", KEY).distinct().join(keys, ["form_id", KEY], "left").groupBy("form_id").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if("old").alias("updated"))
    sizes = keys.groupBy("form_id").agg(F.count("*").alias("rows"))
    kids = children.groupBy("form_id").agg(F.sum("child_rows").alias("child_rows_added"))
    new = (values.select("form_id", "field").distinct().join(columns, ["form_id", "field"], "left_anti")
           .groupBy("form_id").agg(F.array_sort(F.collect_list("field")).alias("new_columns")))
    found = spark.createDataFrame([(fid,) for fid, _spec, _table in forms], "form_id string")
    for part in (touched, sizes, kids, new):
        found = found.join(part, "form_id", "left")
    return found.fillna(0).select(
        "form_id", "inserted", "updated", "child_rows_added",
        F.coalesce("new_columns", F.array().cast("array<string>")).alias("new_columns"),
        (F.col("rows") + F.col("inserted")).alias("final_rows"))


def summary_since(spark: SparkSession, root: str, out: str) -> DataFrame:
    """What all loads into ``out`` together changed in the tables under ``root``."""
    tables, start = CommittedTables(spark, out), Warehouse(spark, root)
    forms = [(fid, start.form(fid), table) for fid, _s, _c, table in start.active_forms() if table is not None]
    values = tables.read("field_values")
    if values is None:
        values = spark.createDataFrame([], f"form_id string, {KEY} string, field string")
    children = union_all([
        tables.read(name).agg(F.count("*").alias("child_rows")).select(F.lit(fid).alias("form_id"), "child_rows")
        for fid, _spec, _table in forms for name in tables.entries
        if name.startswith(child_table(start, fid, "")) and CHILD_KEY[0] in tables.read(name).columns])
    return load_summary(spark, forms, values,
                        children if children is not None else spark.createDataFrame([], "form_id string, child_rows bigint"))


# ------------------------------------------------------------------ checks and reports after a load

def check_forms(spark: SparkSession, root: str, out: str, forms: set[str] | None = None) -> DataFrame:
    """Check the loaded tables of ``forms`` (None: all), add the new findings to the flag log and
    store every enumerator's score. Returns the new findings; a second run has none."""
    tables = CommittedTables(spark, out)
    wh = Warehouse(spark, root, overlay=CommittedTables(spark, out))
    checked = [(spec, table) for spec, table in wh.form_frames() if forms is None or spec.form_id in forms]
    log = wh.table("flag_log")
    found = quality.all_findings(checked, wh.maybe("gps_boxes"), wh.maybe("sample_frame")) if checked else None
    if found is None:
        found = spark.createDataFrame([], "submission_uuid string, client_schema string, form_id string, flag_type string, "
                                          "severity string, field string, detail string")
    fresh = stored(quality.new_findings(found, log), "new-findings")
    tables.append("flag_log", quality.flag_rows(fresh, wh.as_of_col()))
    scores = quality.score_enumerators(wh.form_frames(), quality.append_to_log(log, fresh, wh.as_of_col()))
    if scores is not None:
        tables.replace("enumerator_scores", scores.withColumn("computed_at", wh.as_of_col()), "enumerator_id", size=1)
    tables.commit()
    return fresh


def full_sync_run(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """One whole sync: load the received requests, check the forms that got any, rescore
    enumerators and rebuild the reports. Returns per active form what changed.

    Everything goes to ``out`` (by default a fresh folder under the session's checkpoint
    folder). A second run over the same folder changes nothing; a stopped one is simply run
    again. Reports that fail are logged and leave the load as it is.
    """
    from fieldstack.plans import reporting
    from fieldstack.plans.ingestion import webhook_secret
    out = out or scratch_dir(spark, "warehouse")
    before = Warehouse(spark, root, overlay=CommittedTables(spark, out))
    loaded = load_requests(spark, root, before.table("payload_requests"), out, webhook_secret(spark, secret))
    requests = CommittedTables(spark, out).read("loaded_requests")
    received = {r["form_id"] for r in requests.where("outcome = 'accepted'").select("form_id").distinct().collect()}
    fresh = check_forms(spark, root, out, received)
    after = Warehouse(spark, root, overlay=CommittedTables(spark, out))
    scores = after.overlay.read("enumerator_scores")  # of these very tables and this log
    try:
        reporting.rebuild_reporting_layer(spark, root, out=scratch_dir(spark, "reports"), warehouse=after, scores=scores).collect()
    except Exception as problem:
        logging.getLogger(__name__).warning("the reports were not rebuilt: %s", problem)
    flags = after.table("flag_log")
    found = loaded.select("form_id", "inserted", "updated").join(
        after.table("registered_forms").where("active").select("form_id", "client_schema"), "form_id")
    counts = {
        "new_flags": fresh.groupBy("form_id").agg(F.count("*").alias("new_flags")),
        "total_flags": flags.groupBy("form_id", "client_schema").agg(F.count("*").alias("total_flags")),
        "review_before": _in_review(spark, quality.score_enumerators(before.form_frames(), before.table("flag_log")), "review_before"),
        "review_after": _in_review(spark, scores, "review_after")}
    for part in counts.values():
        found = found.join(part, [c for c in ("form_id", "client_schema") if c in part.columns], "left")
    return found.fillna(0).select("form_id", "inserted", "updated", *counts)


def _in_review(spark: SparkSession, scores: DataFrame | None, name: str, threshold: int = 60) -> DataFrame:
    if scores is None:
        return spark.createDataFrame([], f"form_id string, {name} bigint")
    return scores.where(F.col("quality_score") < threshold).groupBy("form_id").agg(F.count("*").alias(name))
