"""Reporting jobs: conformed views, marts, star schema, dashboard cards and measures.

Each job builds only the part of the reporting layer it needs (see ``layer``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators import conform, marts, reports
from fieldstack.operators.common import union_all
from fieldstack.plans.layer import ReportingLayer, sla_table
from fieldstack.session import scratch_dir
from fieldstack.sources.commits import CommittedTables
from fieldstack.sources.tables import Warehouse


def _layer(spark, root) -> ReportingLayer:
    return ReportingLayer(spark, root)


# ------------------------------------------------------------------ conformed views

def review_status_flags(spark: SparkSession, root: str, keep_all_columns: bool = False) -> DataFrame:
    """Cleaned review status and approved/rejected flags for every stored submission."""
    wh = Warehouse(spark, root)
    parts = []
    for spec, df in wh.form_frames():
        cleaned = conform.clean_review_status(df).withColumn("form_id", F.lit(spec.form_id))
        if not keep_all_columns:
            cleaned = cleaned.select("form_id", "submission_uuid", "review_status", "review_status_clean",
                                     "is_approved", "is_rejected")
        parts.append(cleaned)
    return union_all(parts, allow_missing=keep_all_columns)


def _appraisal(spark, root) -> DataFrame:
    wh = Warehouse(spark, root)
    return wh.table(wh.form("network_appraisal").table)


def response_facts(spark: SparkSession, root: str) -> DataFrame:
    """Response fact table of the network appraisal form."""
    return conform.response_facts(_appraisal(spark, root)).drop("review_status")


def conform_fields(spark: SparkSession, root: str) -> DataFrame:
    """State, interviewer and status conformed across the three forms."""
    wh = Warehouse(spark, root)
    return union_all([conform.conform_fields(df).withColumn("form_id", F.lit(s.form_id))
                      for s, df in wh.form_frames()]).select(
        "form_id", "submission_uuid", "state_name", "interviewer_id", "state_missing", "interviewer_missing",
        "review_status")


def conform_dates(spark: SparkSession, root: str) -> DataFrame:
    """One submission date per row from each form's first date column."""
    wh = Warehouse(spark, root)
    return union_all([conform.conform_dates(df).withColumn("form_id", F.lit(s.form_id))
                      for s, df in wh.form_frames()]).select("form_id", "submission_uuid", "source_column",
                                                             "submission_date")


def decode_state_codes(spark: SparkSession, root: str) -> DataFrame:
    """Coded state answers of the network appraisal form decoded through the code book."""
    wh = Warehouse(spark, root)
    return conform.decode_states(_appraisal(spark, root), wh.table("gps_boxes"))


def respondent_keys(spark: SparkSession, root: str) -> DataFrame:
    """A respondent key per submission across the three forms."""
    wh = Warehouse(spark, root)
    return union_all([conform.respondent_keys(df).withColumn("form_id", F.lit(s.form_id))
                      for s, df in wh.form_frames()]).select("form_id", "submission_uuid", "respondent_key")


def union_active_forms(spark: SparkSession, root: str) -> DataFrame:
    """Conformed fields of every active registered form in one narrow table."""
    return _layer(spark, root).subs


# ------------------------------------------------------------------ marts

def daily_response_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals, approvals, rejections and mean minutes of the appraisal form."""
    return marts.daily_response_stats(conform.response_facts(_appraisal(spark, root)))


def brand_tracker_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily brand-tracker rows of the appraisal form (brand scores are placeholders)."""
    wh = Warehouse(spark, root)
    spec = wh.form("network_appraisal")
    return marts.brand_tracker(conform.response_facts(wh.table(spec.table)), spec.form_id, spec.client_schema)


def project_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per active form and day: total, approved, rejected, pending-or-unknown."""
    return _layer(spark, root).daily


def achievements_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per form, state and interviewer: status counts, missing markers and date range."""
    return _layer(spark, root).ach


def duplicate_respondents(spark: SparkSession, root: str) -> DataFrame:
    """Respondents interviewed more than once per form and state."""
    return _layer(spark, root).dups


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per form and state: totals, approval rate and rank by volume."""
    return _layer(spark, root).regional


def quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Active quotas per wave against achieved submissions per state."""
    return _layer(spark, root).quota


def flag_summary_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily flag counts with a running total over seven rows."""
    return _layer(spark, root).summary


def advance_sync_state(spark: SparkSession, root: str) -> DataFrame:
    """Current sync state per pipeline folded from the run log."""
    return marts.sync_state(Warehouse(spark, root).table("sync_runs"))


def sync_health(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the last effective sync success and the fixed-limit verdict."""
    return _layer(spark, root).health


def executive_overview(spark: SparkSession, root: str) -> DataFrame:
    """One portfolio row per active form with an overall status."""
    return _layer(spark, root).overview


def sync_form_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The pipeline SLA table brought in line with the registry (active forms only). It replaces
    the one stored under ``out``, by default a fresh folder under the session's checkpoint folder."""
    tables = CommittedTables(spark, out or scratch_dir(spark, "form-registry"))
    sla = tables.replace("pipeline_sla", sla_table(Warehouse(spark, root).table("registered_forms")), "pipeline_name", size=1)
    tables.commit()
    return sla


# ------------------------------------------------------------------ star schema

def dim_project(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).dim_project


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).dim_state


def dim_enumerator(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).dim_enumerator


def fact_state_quota(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_state_quota


def fact_project_daily(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_project_daily


def fact_qc_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_qc_summary


def fact_enumerator_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_enumerator


def fact_duplicates_masked(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_duplicates


def fact_regional_bands(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_regional


def fact_sync_status(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).fact_sync


def project_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).risk


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _layer(spark, root).kpi


# ------------------------------------------------------------------ dashboard cards

def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.portfolio_kpis(L.overview, L.quota)


def portfolio_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.portfolio_breakdowns(L.overview, L.quota, L.health)


def portfolio_trends(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.portfolio_trends(L.summary, L.daily, L.as_of)


def qc_overview(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.qc_overview(L.log, L.summary)


def field_team_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.field_team_summary(_layer(spark, root).board)


def top_enumerators(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_enumerators(_layer(spark, root).board)


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_queue(_layer(spark, root).board)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_histogram(_layer(spark, root).board)


def project_kpis(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.project_kpis(L.overview, L.dups, L.quota)


def project_detail_cards(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    ids = [fid for fid, _schema, _client, _df in L.active]
    return reports.project_detail_cards(L.active_forms, L.quota, L.ach, L.daily, L.dups, L.board, L.summary,
                                        L.regional, form_ids=ids)


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    L = _layer(spark, root)
    return reports.status_mix(L.active_forms, L.daily)


#: Tables whose rows a report page's slicers choose from.
SLICERS = {"projects": "dim_project", "states": "dim_state", "enumerators": "dim_enumerator"}


def _measured(spark: SparkSession, root: str, table: str, pack: Callable[..., DataFrame], by: Sequence[str],
              where: str | None, slicers: dict[str, str]) -> DataFrame:
    """A measure pack over the rows of ``table`` that meet ``where`` (a condition on its columns)
    and the slicers: conditions on the columns of the ``projects``, ``states`` or ``enumerators``
    table, for example ``projects="sync_status = 'failed'"``."""
    L = _layer(spark, root)
    chosen = {name: getattr(L, SLICERS[name]).where(condition).withColumnRenamed("enumerator_key", "enumerator_id")
              for name, condition in slicers.items()}
    return pack(reports.sliced(getattr(L, table), where, **chosen), by)


def quota_measures(spark: SparkSession, root: str, by: Sequence[str] = ("project_name",),
                   where: str | None = None, **slicers: str) -> DataFrame:
    """Quota sums, rates and states behind."""
    return _measured(spark, root, "fact_state_quota", reports.quota_measures, by, where, slicers)


def quota_gap_rank(spark: SparkSession, root: str, by: Sequence[str] = ("project_name",),
                   where: str | None = None, **slicers: str) -> DataFrame:
    """The selected states ranked by what is missing to their quota."""
    return _measured(spark, root, "fact_state_quota", reports.quota_gap_rank, by, where, slicers)


def project_measures(spark: SparkSession, root: str, by: Sequence[str] = (),
                     where: str | None = None, **slicers: str) -> DataFrame:
    """Loaded and active projects, their flags and mean flagged share."""
    return _measured(spark, root, "dim_project", reports.project_measures, by, where, slicers)


def daily_measures(spark: SparkSession, root: str, by: Sequence[str] = ("project_name", "submission_date"),
                   where: str | None = None, **slicers: str) -> DataFrame:
    """Submissions, approvals and rejections."""
    return _measured(spark, root, "fact_project_daily", reports.daily_measures, by, where, slicers)


def duplicate_measures(spark: SparkSession, root: str, by: Sequence[str] = ("project_name",),
                       where: str | None = None, **slicers: str) -> DataFrame:
    """Duplicate submissions and the respondents and enumerators they concern."""
    return _measured(spark, root, "fact_duplicates", reports.duplicate_measures, by, where, slicers)


def enumerator_measures(spark: SparkSession, root: str, by: Sequence[str] = ("project_name",),
                        where: str | None = None, **slicers: str) -> DataFrame:
    """Enumerators, their mean score and flag rate, and how many need review."""
    return _measured(spark, root, "fact_enumerator", reports.enumerator_measures, by, where, slicers)


def regional_measures(spark: SparkSession, root: str, by: Sequence[str] = ("project_name",),
                      where: str | None = None, **slicers: str) -> DataFrame:
    """States with submissions, their mean approval and how many need review."""
    return _measured(spark, root, "fact_regional", reports.regional_measures, by, where, slicers)


def sync_measures(spark: SparkSession, root: str, by: Sequence[str] = (),
                  where: str | None = None, **slicers: str) -> DataFrame:
    """Late and failed syncs and the mean time since the last good one."""
    return _measured(spark, root, "fact_sync", reports.sync_measures, by, where, slicers)


def risk_measures(spark: SparkSession, root: str, by: Sequence[str] = (),
                  where: str | None = None, **slicers: str) -> DataFrame:
    """Highest risk score, its label and the projects at risk."""
    return _measured(spark, root, "risk", reports.risk_measures, by, where, slicers)


# ------------------------------------------------------------------ whole layer

#: Key columns of the reporting tables (unique and not NULL together); None = no key.
LAYER_KEYS: dict[str, list[str] | None] = {
    "response_facts": ["submission_uuid"],
    "daily_response_stats": None,
    "brand_tracker_daily": None,
    "project_daily_counts": ["form_id", "client_schema", "submission_date"],
    "achievements_by_state": ["form_id", "client_schema", "state_name", "interviewer_id"],
    "duplicate_respondents": ["form_id", "client_schema", "state_name", "respondent_key"],
    "regional_performance": ["form_id", "client_schema", "region_name"],
    "quota_attainment": None,
    "enumerator_scores": ["form_id", "enumerator_id"],
    "enumerator_leaderboard": ["form_id", "enumerator_id"],
    "flag_summary_rolling": ["client_schema", "form_id", "flag_type", "severity", "flag_date"],
    "sync_health": ["pipeline_name"],
    "executive_overview": ["form_id"],
    "dim_project": ["project_name"],
    "dim_state": ["state_key"],
    "dim_enumerator": ["project_name", "enumerator_key"],
    "fact_state_quota": None,
    "fact_project_daily": ["project_name", "submission_date"],
    "fact_qc_summary": ["project_name", "flag_type", "severity", "flag_date"],
    "fact_enumerator_scorecard": ["project_name", "enumerator_id"],
    "fact_duplicates_masked": None,
    "fact_regional_bands": ["project_name", "state_name"],
    "fact_sync_status": ["project_name"],
    "project_risk_summary": ["project_name"],
    "kpi_snapshot": None,
}


def input_findings(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """What every data assertion finds in the stored tables."""
    from fieldstack.plans import checks
    return {check.__name__: check(spark, wh.root) for check in (
        checks.row_rule_checks, checks.group_rule_checks, checks.recency_check, checks.reference_check,
        checks.table_diff, checks.frequency_diff, checks.row_count_compare, checks.sequence_check,
        checks.range_overlap_check, checks.growth_alerts)} | {
        "column_checks": checks.column_checks(spark, wh.root).where("failures > 0"),
        "constraint_split": checks.constraint_split(spark, wh.root)}


def rebuild_reporting_layer(spark: SparkSession, root: str, out: str | None = None,
                            warehouse: Warehouse | None = None, scores: DataFrame | None = None) -> DataFrame:
    """Rebuild every mart and star-schema table in dependency order, then assert
    each table's key (not NULL, unique) and run the data assertions over the stored
    tables. Returns one row per table and test; assertions over several tables name none.

    Each table is written (to ``out``, or to a fresh folder under the session's
    checkpoint root) as soon as it is built and read back, so later tables build on
    the stored copy: lineage is cut at every table and each result is computed once.
    ``scores``: the enumerators' scores, where a run has just stored them.
    """
    out = out or scratch_dir(spark, "reporting-layer")

    def sink(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    layer = ReportingLayer(spark, root, sink=sink, warehouse=warehouse, scores=scores)
    tables = layer.response_tables() | layer.tables()
    parts = []
    for name, df in tables.items():
        keys = LAYER_KEYS.get(name)
        if not keys:
            parts.append(df.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit("rows").alias("test"),
                F.lit(0).cast("bigint").alias("failures")))
            continue
        # One grouped count per key; row count, NULL keys and repeated keys all follow from it.
        any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        g = df.groupBy(*keys).agg(F.count("*").alias("_c")).withColumn("_null", any_null)
        agg = g.agg(F.sum("_c").cast("bigint").alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("_null"), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_null"),
                    F.count_if(F.col("_c") > 1).alias("n_dup"))
        tests = F.explode(F.array(F.struct(F.lit("not_null_key").alias("test"), F.col("n_null").alias("failures")),
                                  F.struct(F.lit("unique_key").alias("test"), F.col("n_dup").alias("failures"))))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", tests.alias("t"))
                     .select("table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
                             "t.test", "t.failures"))
    parts += [df.agg(F.count("*").alias("failures")).select(
        F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("bigint").alias("row_count"),
        F.lit(name).alias("test"), "failures") for name, df in input_findings(spark, layer.wh).items()]
    res = union_all(parts)
    return res.withColumn("passed", F.col("failures") == 0)
