"""Data assertions and table transforms over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.functions import parse_iso_ts
from fieldstack.operators import assertions as A, transforms as T
from fieldstack.operators.common import union_all
from fieldstack.plans.layer import ReportingLayer
from fieldstack.session import scratch_dir, written
from fieldstack.sources.tables import Warehouse

SEVERITIES = ("critical", "high", "medium", "low")
RUN_STATUSES = ("success", "success_no_data", "failed")
REVIEW_STATUSES = ("approved", "rejected", "pending")

#: Tables a complete warehouse holds (the last is declared but never populated).
EXPECTED_TABLES = ("appraisal_responses", "census_responses", "retail_responses", "payload_requests",
                   "upload_files", "sync_runs", "flag_log", "sample_frame", "registered_forms",
                   "state_quotas", "gps_boxes", "form_versions", "alert_suppression")

FIELDWORK_START = "2026-03-02"
FIELDWORK_END = "2026-06-29"


def column_checks(spark: SparkSession, root: str) -> DataFrame:
    """The project's not-null, unique and accepted-values tests, one row per rule."""
    wh = Warehouse(spark, root)
    parts = []
    for spec, df in wh.form_frames():
        rules = [("submission_uuid", "not_null"), ("submission_uuid", "unique")]
        if spec.table == "retail_responses":
            rules.append(("review_status", "accepted_values", REVIEW_STATUSES))
        parts.append(A.column_tests(df, spec.table, rules))
    parts.append(A.column_tests(wh.table("registered_forms"), "registered_forms",
                                [("form_id", "not_null"), ("form_id", "unique")]))
    parts.append(A.column_tests(wh.table("flag_log"), "flag_log",
                                [("flag_id", "not_null"), ("flag_id", "unique"), ("submission_uuid", "not_null"),
                                 ("severity", "accepted_values", SEVERITIES)]))
    parts.append(A.column_tests(wh.table("sync_runs"), "sync_runs", [("status", "accepted_values", RUN_STATUSES)]))
    parts.append(A.column_tests(wh.table("sample_frame"), "sample_frame", [("expected_lat", "not_null")]))
    return union_all(parts)


def _constraint_rules(wh: Warehouse) -> list[tuple[str, list[str], DataFrame]]:
    q = wh.table("state_quotas")
    fl = wh.table("flag_log")
    sf = wh.table("sample_frame")
    gb = wh.table("gps_boxes")
    qkey = ["form_id", "client_schema", "state_name", "wave_name"]
    skey = ["respondent_id", "form_id", "client_schema"]
    return [
        ("state_quotas", qkey, A.with_broken_rules(
            q, qkey,
            not_null=qkey + ["quota_target", "active", "created_at", "updated_at"],
            checks={"quota_target>=0": F.col("quota_target") >= 0}, unique_key=True)),
        ("flag_log", ["flag_id"], A.with_broken_rules(
            fl, ["flag_id"], not_null=[c for c in fl.columns if c != "flagged_at"],
            accepted={"severity": SEVERITIES})),
        ("sample_frame", skey, A.with_broken_rules(
            sf, skey,
            not_null=skey + ["expected_lat", "expected_lon", "tolerance_metres"], unique_key=True)),
        ("gps_boxes", ["region"], A.with_broken_rules(
            gb, ["region"], not_null=["region"],
            checks={"min_lat<=max_lat": F.col("min_lat") <= F.col("max_lat"),
                    "min_lon<=max_lon": F.col("min_lon") <= F.col("max_lon")}, unique_key=True)),
    ]


def constraint_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected control-table rows with the rule each breaks. Valid and rejected rows are written
    apart to ``out``, by default a fresh folder under the session's checkpoint folder."""
    out = out or scratch_dir(spark, "constraint-split")
    rules = _constraint_rules(Warehouse(spark, root))
    for table, _key, judged in rules:
        A.valid_rows(judged).write.mode("errorifexists").parquet(f"{out}/valid/{table}.parquet")
    rejected = union_all([A.constraint_violations(judged, table, key) for table, key, judged in rules])
    return written(rejected, f"{out}/rejected.parquet")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Presence, row counts, column types and NULL counts of the expected tables
    (one aggregate pass per present table)."""
    wh = Warehouse(spark, root)
    parts = []
    for name in EXPECTED_TABLES:
        df = wh.maybe(name)
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None, None)],
                "table_name string, present boolean, row_count bigint, column_name string, data_type string, "
                "null_count bigint"))
            continue
        fields = df.schema.fields
        agg = df.agg(F.count("*").alias("_n"),
                     *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_c{i}") for i, f in enumerate(fields)])
        rows = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                            F.lit(f.dataType.simpleString()).alias("data_type"),
                                            F.col(f"_c{i}").alias("null_count")) for i, f in enumerate(fields)]))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"),
                                F.col("_n").alias("row_count"), rows.alias("r"))
                     .select("table_name", "present", "row_count", "r.column_name", "r.data_type", "r.null_count"))
    return union_all(parts)


def size_history(wh: Warehouse) -> DataFrame:
    """Daily cumulative row counts of each form table, built from load times:
    the size on day d counts rows with updated_at before d + 1 day."""
    parts = []
    for spec, df in wh.form_frames():
        daily = df.groupBy(F.to_date("updated_at").alias("reading_date")).agg(F.count("*").alias("n"))
        span = daily.agg(F.min("reading_date").alias("lo"), F.max("reading_date").alias("hi"))
        days = span.select(F.explode(F.sequence("lo", "hi")).alias("reading_date"))
        filled = days.join(daily, "reading_date", "left").select(
            F.lit(spec.table).alias("table_name"), "reading_date", F.coalesce("n", F.lit(0)).alias("n"))
        parts.append(filled)
    hist = union_all(parts)
    from pyspark.sql import Window
    w = Window.partitionBy("table_name").orderBy("reading_date").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select("table_name", "reading_date", F.sum("n").over(w).cast("bigint").alias("size"))


def growth_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Form-table readings that grew more than 10% over the previous day."""
    return A.growth_alerts(size_history(Warehouse(spark, root)), 10.0)


def row_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Row-level rules (range, predicate, forbidden values, non-empty text)."""
    wh = Warehouse(spark, root)
    gb = wh.table("gps_boxes")
    box_value = F.concat_ws(",", *[F.col(c).cast("string") for c in ("min_lat", "max_lat", "min_lon", "max_lon")])
    box_ok = (F.col("min_lat") < F.col("max_lat")) & (F.col("min_lon") < F.col("max_lon"))
    return union_all([
        A.range_rule(wh.table("sample_frame"), "range_tolerance", ["respondent_id", "form_id", "client_schema"],
                     "tolerance_metres", 1, 1000),
        A.row_rule(gb, "predicate_box", ["region"], box_value, box_ok),
        A.forbidden_rule(wh.table("sync_runs"), "forbidden_status", ["run_id"], "status", ("unknown", "")),
        A.nonempty_rule(wh.table("census_responses"), "nonempty_state", ["submission_uuid"], "state"),
        A.range_rule(wh.table("state_quotas"), "range_quota",
                     ["form_id", "client_schema", "state_name", "wave_name"], "quota_target", 1, 5000),
    ])


def group_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Group-level rules, each group judged on its own."""
    wh = Warehouse(spark, root)
    census, appraisal = wh.table("census_responses"), wh.table("appraisal_responses")
    return union_all([
        A.at_least_one(census, "at_least_one", "income", "state"),
        A.not_constant(appraisal, "not_constant", "network_rating", "region"),
        A.null_share(appraisal, "null_share", "int_name", "deviceid", 0.95),
        A.unique_combination(wh.table("state_quotas"), "unique_combination",
                             ["form_id", "client_schema", "state_name", "wave_name"]),
    ])


def recency_check(spark: SparkSession, root: str) -> DataFrame:
    """Pipelines whose newest run is older than one day at the reporting time."""
    wh = Warehouse(spark, root)
    return A.recency(wh.table("sync_runs"), "run_at", "pipeline_name", wh.as_of_col()).select(
        "pipeline_name", F.col("newest").alias("newest_run_at"))


def _census_frame(wh: Warehouse) -> DataFrame:
    return wh.table("sample_frame").where(F.col("form_id") == "household_census")


def reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Census interviews whose respondent is missing from the census sample frame."""
    wh = Warehouse(spark, root)
    return A.missing_references(wh.table("census_responses"), "respondent_id", _census_frame(wh),
                                "respondent_id").select("submission_uuid", "respondent_id")


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Region names typed in census interviews vs the box table, both ways."""
    wh = Warehouse(spark, root)
    a = wh.table("census_responses").select("region").where(F.col("region").isNotNull())
    return A.set_difference(a, wh.table("gps_boxes").select("region"))


def frequency_diff(spark: SparkSession, root: str) -> DataFrame:
    """Values whose frequency differs between census state and region columns."""
    c = Warehouse(spark, root).table("census_responses")
    return A.count_differences(c.select("state"), c.select("region"))


def row_count_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per respondent: census interviews vs census sample-frame entries, where they differ."""
    wh = Warehouse(spark, root)
    return A.count_differences(wh.table("census_responses").select("respondent_id"),
                               _census_frame(wh).select("respondent_id"), "respondent_id")


def sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Days not following the previous reporting day of the form by one day."""
    daily = ReportingLayer(spark, root).daily
    return A.sequence_gaps(daily, "submission_date", "form_id").select("form_id", "submission_date", "previous_date")


def range_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Census interviews with inverted times or overlapping the enumerator's next one."""
    c = Warehouse(spark, root).table("census_responses")
    rows = c.select("submission_uuid", "enumerator_id", parse_iso_ts(F.col("starttime")).alias("s"),
                    parse_iso_ts(F.col("endtime")).alias("e")).where(
        F.col("enumerator_id").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull())
    return A.range_problems(rows, "submission_uuid", "enumerator_id", "s", "e")


# ------------------------------------------------------------------ transforms

def deduplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """First logged flag per submission and type (earliest, NULL times last, then id)."""
    log = Warehouse(spark, root).table("flag_log")
    order = [F.col("flagged_at").isNull(), F.col("flagged_at"), F.col("flag_id")]
    return T.deduplicate(log, ["submission_uuid", "flag_type"], order)


def union_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three form tables stacked on the superset of their columns."""
    wh = Warehouse(spark, root)
    return T.union_tables({spec.table: df for spec, df in wh.form_frames()})


#: Dwelling types counted by the census pivot (output column -> stored value).
DWELLING_TYPES = {"flat": "flat", "bungalow": "bungalow", "compound": "compound", "hut": "hut",
                  "other": "other", "blank": ""}


def pivot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Census interviews per typed state, one count column per dwelling type."""
    return T.pivot_counts(Warehouse(spark, root).table("census_responses"), "state", "dwelling_type", DWELLING_TYPES)


def unpivot_columns(spark: SparkSession, root: str) -> DataFrame:
    """Appraisal age, income and network rating as (submission, field, value) rows."""
    return T.unpivot(Warehouse(spark, root).table("appraisal_responses"), ["submission_uuid"],
                     ["age", "income", "network_rating"])


def date_spine_fill(spark: SparkSession, root: str, start: str = FIELDWORK_START,
                    end: str = FIELDWORK_END) -> DataFrame:
    """Every active form x fieldwork day, zero-filled from the daily counts."""
    L = ReportingLayer(spark, root)
    spine = T.date_spine_rows(L.active_forms.select("form_id"), start, end)
    d = L.daily.groupBy("form_id", F.col("submission_date").alias("date_day")).agg(
        F.sum("total_submissions").alias("n"))
    return spine.join(d, ["form_id", "date_day"], "left").select(
        "form_id", "date_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_submissions"))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Typed region values of the appraisal form by descending frequency."""
    return T.value_counts(Warehouse(spark, root).table("appraisal_responses"), "region")


def busiest_devices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The devices that sent most appraisal interviews, to find shared or scripted ones."""
    return T.top_values(Warehouse(spark, root).table("appraisal_responses"), "deviceid", k)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic hash key per sample-frame row."""
    sf = Warehouse(spark, root).table("sample_frame")
    return sf.select("respondent_id", "form_id", "client_schema",
                     T.surrogate_key(["respondent_id", "form_id", "location_name"]).alias("surrogate_key"))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """The retail form with empty strings turned into NULL."""
    return T.blank_to_null(Warehouse(spark, root).table("retail_responses"))


def url_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and the page / utm_source parameters of every page URL."""
    pages = Warehouse(spark, root).table("pages")
    u = F.col("url")
    return pages.select("page_id", T.url_host(u).alias("host"), T.url_path(u).alias("path"),
                        T.url_parameter(u, "page").alias("page"), T.url_parameter(u, "utm_source").alias("utm_source"))
