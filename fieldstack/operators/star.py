"""Reporting star schema: project, state and enumerator dimensions and the facts the
dashboards filter through them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.functions import mask_reference, pct, project_name, state_key, title_words
from fieldstack.functions.names import collapse_spaces
from fieldstack.functions.resolve import first_nonblank_of
from fieldstack.operators.quality import ENUMERATOR_KEYS

#: State labels that are fillers, not places.
NON_STATES = ("unknown", "no quota loaded", "no quota or submissions yet")
ENUMERATOR_NAME_COLUMNS = ("int_name", "interviewer_name", "enumerator_name")


def band(score: Column, null_label: str) -> Column:
    """Quality band of a 0-100 figure."""
    return (F.when(score.isNull(), null_label).when(score >= 90, "excellent").when(score >= 75, "good")
            .when(score >= 60, "watch").otherwise("needs_review"))


def dim_project(overview: DataFrame) -> DataFrame:
    """Display name, data, sync and dashboard status per active form."""
    rows = F.col("total_submissions") > 0
    failed = F.col("last_run_status") == "failed"
    never = F.col("last_successful_sync").isNull()
    return overview.select(
        project_name(F.col("form_id")).alias("project_name"), "total_submissions",
        F.when(rows, "loaded").otherwise("empty").alias("data_status"),
        F.when(failed & rows, "loaded_last_sync_failed").when(failed, "failed").when(never, "not_synced")
         .when(F.col("is_sla_breached"), "stale")
         .when(F.col("last_run_status").isin("success", "success_no_data"), "healthy")
         .otherwise("attention").alias("sync_status"),
        F.when(rows & failed, "loaded - sync needs attention").when(rows & F.col("is_sla_breached"), "loaded - stale sync")
         .when(rows, "loaded - healthy").when(failed, "no data - sync failed").when(never, "no data - not synced")
         .otherwise("no data").alias("dashboard_status"),
        "last_run_status", "is_sla_breached", "total_qc_flags", "critical_qc_flags", "high_qc_flags",
        "flagged_submission_rate_pct", "schema_version_count")


def dim_state(quota: DataFrame, regional: DataFrame) -> DataFrame:
    """One row per normalised state key with a title-cased label."""
    names = (quota.select(F.col("state_name").alias("s"))
             .union(regional.select(F.col("region_name").alias("s"))).where(F.col("s").isNotNull()).distinct())
    t = collapse_spaces(F.col("s"))
    keyed = names.select(F.lower(t).alias("state_key"), title_words(t).alias("label"))
    return keyed.groupBy("state_key").agg(F.min("label").alias("state_name")).select(
        "state_key", "state_name", (~F.col("state_key").isin(*NON_STATES)).alias("is_real_state"))


def enumerator_names(frames) -> DataFrame | None:
    """Per (project, enumerator key, name): rows, from every active form's table."""
    parts = []
    for form_id, df in frames:
        key = first_nonblank_of(df, ENUMERATOR_KEYS)
        name = first_nonblank_of(df, ENUMERATOR_NAME_COLUMNS)
        parts.append(df.select(F.lit(form_id).alias("form_id"),
                               F.coalesce(key, F.lit("Unknown")).alias("enumerator_key"),
                               F.coalesce(name, F.lit("Unknown")).alias("enumerator_name")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("form_id", "enumerator_key", "enumerator_name").agg(F.count("*").alias("submission_count"))


def dim_enumerator(frames) -> DataFrame | None:
    """Best name per project and key: a known name first, then the most frequent,
    then the smallest in binary order. The count is that name's rows only."""
    counts = enumerator_names(frames)
    if counts is None:
        return None
    w = Window.partitionBy("form_id", "enumerator_key").orderBy(
        (F.col("enumerator_name") == "Unknown").asc(), F.col("submission_count").desc(),
        F.col("enumerator_name").asc())
    best = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(project_name(F.col("form_id")).alias("project_name"), "enumerator_key",
                       "enumerator_name", "submission_count")


def fact_state_quota(quota: DataFrame) -> DataFrame:
    return quota.select(
        project_name(F.col("form_id")).alias("project_name"), state_key(F.col("state_name")).alias("state_key"),
        "state_name", "wave_name", "quota_target", "achieved_submissions", "approved_submissions",
        "rejected_submissions", "pending_or_unknown_submissions", "achievement_rate_pct", "remaining_to_quota",
        "quota_status", "has_quota", "latest_submission_date", "quota_notes")


def fact_project_daily(daily: DataFrame) -> DataFrame:
    return daily.select(project_name(F.col("form_id")).alias("project_name"), "submission_date",
                        "total_submissions", "approved_submissions", "rejected_submissions",
                        "pending_or_unknown_submissions")


def fact_qc_summary(summary: DataFrame) -> DataFrame:
    return summary.select(project_name(F.col("form_id")).alias("project_name"), "flag_date", "flag_type",
                          "severity", "flag_count", "affected_submissions", "rolling_7d_count")


def fact_enumerator(board: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Scorecard with the dimension's display name and a quality band."""
    b = board.withColumn("project_name", project_name(F.col("form_id")))
    if dim is not None:
        d = dim.select("project_name", F.col("enumerator_key").alias("enumerator_id"),
                       F.col("enumerator_name").alias("_name"))
        b = b.join(d, ["project_name", "enumerator_id"], "left")
    else:
        b = b.withColumn("_name", F.lit(None).cast("string"))
    name = F.when(F.col("_name").isNull() | (F.col("_name") == "Unknown"), "Unknown Enumerator").otherwise(F.col("_name"))
    return b.select("project_name", "enumerator_id", name.alias("enumerator_name"), "total_submissions",
                    "total_flags", "critical_flags", "high_flags", "medium_flags", "quality_score",
                    "rank_in_form", "flag_rate", band(F.col("quality_score"), "unscored").alias("quality_band"))


def fact_duplicates(dups: DataFrame) -> DataFrame:
    """Duplicate respondents with a partly masked key and a severity."""
    n = F.col("duplicate_count")
    return dups.select(
        project_name(F.col("form_id")).alias("project_name"), state_key(F.col("state_name")).alias("state_key"),
        "state_name", "enumerator_names", "enumerator_count",
        mask_reference(F.col("respondent_key")).alias("respondent_reference"), "submission_count",
        "duplicate_count",
        F.when(n >= 5, "critical").when(n >= 3, "high").otherwise("medium").alias("duplicate_severity"))


def fact_regional(regional: DataFrame) -> DataFrame:
    return regional.select(
        project_name(F.col("form_id")).alias("project_name"), state_key(F.col("region_name")).alias("state_key"),
        F.col("region_name").alias("state_name"), "total_submissions", "approved_submissions",
        "rejected_submissions", "approval_rate_pct", "rank_by_volume",
        band(F.col("approval_rate_pct"), "unknown").alias("approval_band"))


def fact_pipeline(health: DataFrame) -> DataFrame:
    """Sync fact; a never-synced form reads as stale here (it is breached)."""
    s = F.col("last_run_status")
    status = (F.when(s == "failed", "failed").when(F.col("is_sla_breached"), "stale")
              .when(s.isin("success", "success_no_data"), "healthy")
              .when(F.col("last_successful_sync").isNull(), "not_synced").otherwise("attention"))
    return health.select(project_name(F.col("pipeline_name")).alias("project_name"), "last_run_status",
                         "last_successful_sync", "last_attempted_at", "minutes_since_last_success",
                         "max_lag_minutes", "is_sla_breached", status.alias("sync_status"))


def project_risk(dim: DataFrame, quota_fact: DataFrame, dup_fact: DataFrame, enum_fact: DataFrame,
                 regional_fact: DataFrame, sync_fact: DataFrame) -> DataFrame:
    """Per project roll-ups and an operational risk score capped at 100."""
    review = ("watch", "needs_review")
    q = quota_fact.groupBy("project_name").agg(
        F.count_if(F.col("has_quota") & (F.col("achieved_submissions") < F.col("quota_target"))).alias("states_behind_quota"))
    d = dup_fact.groupBy("project_name").agg(
        F.sum("duplicate_count").cast("bigint").alias("duplicate_count"),
        F.countDistinct("respondent_reference").alias("duplicated_respondents"))
    e = enum_fact.groupBy("project_name").agg(
        F.count_if(F.col("quality_band").isin(*review)).alias("enumerators_needing_review"))
    r = regional_fact.groupBy("project_name").agg(
        F.count_if(F.col("approval_band").isin(*review)).alias("states_needing_review"))
    s = sync_fact.select("project_name", F.col("is_sla_breached").alias("_breached"))
    j = (dim.join(q, "project_name", "left").join(d, "project_name", "left").join(e, "project_name", "left")
         .join(r, "project_name", "left").join(s, "project_name", "left"))
    z = F.lit(0).cast("bigint")
    behind = F.coalesce("states_behind_quota", z)
    dupn = F.coalesce("duplicate_count", z)
    enr = F.coalesce("enumerators_needing_review", z)
    breached = F.coalesce("_breached", F.lit(False))
    score = (F.when(breached, 25).otherwise(0)
             + F.when(F.col("sync_status").isin("failed", "loaded_last_sync_failed"), 20)
               .when(F.col("sync_status") == "stale", 10).otherwise(0)
             + F.when(F.col("critical_qc_flags") > 0, 20).when(F.col("high_qc_flags") > 0, 10).otherwise(0)
             + F.when(behind > 0, 15).otherwise(0)
             + F.when(dupn > 0, 10).otherwise(0)
             + F.when(enr > 0, 10).otherwise(0))
    score = F.least(score, F.lit(100)).cast("int")
    out = j.select("project_name", behind.alias("states_behind_quota"), dupn.alias("duplicate_count"),
                   F.coalesce("duplicated_respondents", z).alias("duplicated_respondents"),
                   enr.alias("enumerators_needing_review"),
                   F.coalesce("states_needing_review", z).alias("states_needing_review"),
                   breached.alias("is_sla_breached"), score.alias("operational_risk_score"))
    sc = F.col("operational_risk_score")
    return out.withColumn("operational_risk_band", F.when(sc >= 70, "critical").when(sc >= 40, "high")
                          .when(sc > 0, "watch").otherwise("healthy"))


def kpi_snapshot(quota_fact: DataFrame, dim: DataFrame, risk: DataFrame, as_of: Column) -> DataFrame:
    """One portfolio row of quota, project, flag and risk figures.

    The three inputs are stacked as tagged narrow rows and reduced by one global
    aggregate (no join between them)."""
    def tag(df, source, cols):
        return df.select(F.lit(source).alias("_src"), *[F.col(c).cast("long").alias(c) for c in cols])
    qcols = ["quota_target", "achieved_submissions", "approved_submissions", "rejected_submissions",
             "pending_or_unknown_submissions", "remaining_to_quota"]
    q = quota_fact.select(*qcols, (F.col("has_quota") & (F.col("achieved_submissions") < F.col("quota_target")))
                          .cast("int").alias("behind"))
    p = dim.select("total_submissions", "total_qc_flags", "critical_qc_flags", "high_qc_flags")
    r = risk.select("duplicate_count", "enumerators_needing_review", "states_needing_review",
                    "operational_risk_score",
                    F.col("operational_risk_band").isin("critical", "high").cast("int").alias("high_risk"))
    stacked = (tag(q, "q", q.columns).unionByName(tag(p, "p", p.columns), allowMissingColumns=True)
               .unionByName(tag(r, "r", r.columns), allowMissingColumns=True))

    def s(c, src):
        return F.coalesce(F.sum(F.when(F.col("_src") == src, F.col(c))), F.lit(0)).cast("int")
    agg = stacked.agg(
        s("quota_target", "q").alias("total_quota"), s("achieved_submissions", "q").alias("achieved_submissions"),
        s("approved_submissions", "q").alias("approved_submissions"),
        s("rejected_submissions", "q").alias("rejected_submissions"),
        s("pending_or_unknown_submissions", "q").alias("pending_or_unknown_submissions"),
        s("remaining_to_quota", "q").alias("remaining_to_quota"), s("behind", "q").alias("states_behind_quota"),
        F.count_if(F.col("_src") == "p").cast("int").alias("active_projects"),
        F.count_if((F.col("_src") == "p") & (F.col("total_submissions") > 0)).cast("int").alias("loaded_projects"),
        s("total_qc_flags", "p").alias("total_qc_flags"), s("critical_qc_flags", "p").alias("critical_qc_flags"),
        s("high_qc_flags", "p").alias("high_qc_flags"), s("duplicate_count", "r").alias("duplicate_count"),
        s("enumerators_needing_review", "r").alias("enumerators_needing_review"),
        s("states_needing_review", "r").alias("states_needing_review"),
        F.coalesce(F.max(F.when(F.col("_src") == "r", F.col("operational_risk_score"))), F.lit(0)).cast("int")
        .alias("max_project_risk_score"),
        s("high_risk", "r").alias("high_risk_projects"))
    return agg.select(
        as_of.alias("snapshot_at"), "total_quota", "achieved_submissions", "approved_submissions",
        "rejected_submissions", "pending_or_unknown_submissions",
        pct(F.col("achieved_submissions"), F.col("total_quota")).alias("achievement_rate_pct"),
        "remaining_to_quota", "states_behind_quota", "active_projects", "loaded_projects", "total_qc_flags",
        "critical_qc_flags", "high_qc_flags", "duplicate_count", "enumerators_needing_review",
        "states_needing_review", "max_project_risk_score", "high_risk_projects")
