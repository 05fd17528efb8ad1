"""Reporting marts: daily statistics, achievements, duplicates, quotas, scorecards,
flag summaries, pipeline health and the executive overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.functions import pct, ratio_round

#: Respondent keys that stand for "no answer" and are never counted as duplicates.
PLACEHOLDER_KEYS = ("0", "00", "0000000000", "00000000000", "08000000000",
                    "none", "no", "nil", "na", "n/a", "unknown")


def _minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


# ------------------------------------------------------------------ response facts

def daily_response_stats(facts: DataFrame) -> DataFrame:
    """Per submission day: totals, approvals, rejections, rejection % and mean minutes."""
    rows = facts.where(F.col("submitted_at").isNotNull())
    agg = rows.groupBy(F.to_date("submitted_at").alias("submission_date")).agg(
        F.count("*").alias("total_submissions"),
        F.count_if(F.col("is_approved")).alias("approved_submissions"),
        F.count_if(F.lower("review_status") == "rejected").alias("rejected_submissions"),
        F.avg("duration_minutes").alias("avg_duration"))
    return agg.select(
        "submission_date", "total_submissions", "approved_submissions", "rejected_submissions",
        pct(F.col("rejected_submissions"), F.col("total_submissions")).alias("rejection_rate_pct"),
        F.round(F.col("avg_duration").cast("decimal(30,12)"), 2).cast("decimal(12,2)").alias("avg_duration_minutes"))


def brand_tracker(facts: DataFrame, form_id: str, client_schema: str,
                  awareness: str | None = None, preference: str | None = None) -> DataFrame:
    """Daily brand-tracker rows; brand scores stay NULL unless score columns are named."""
    rows = facts.where(F.col("submitted_at").isNotNull())
    aw = F.avg(F.col(awareness).cast("double")) if awareness else F.lit(None).cast("double")
    pr = F.avg(F.col(preference).cast("double")) if preference else F.lit(None).cast("double")
    agg = rows.groupBy(F.to_date("submitted_at").alias("report_date")).agg(
        F.count("*").alias("total_responses"),
        F.count_if(F.col("is_approved")).alias("approved_responses"),
        aw.alias("avg_awareness_score"), pr.alias("avg_preference_score"))
    return agg.select(
        "report_date", F.lit(form_id).alias("form_id"), F.lit(client_schema).alias("client_schema"),
        "total_responses", "approved_responses",
        pct(F.col("approved_responses"), F.col("total_responses")).alias("approval_rate_pct"),
        "avg_awareness_score", "avg_preference_score")


# ------------------------------------------------------------------ conformed submissions

#: What the count marts tell submissions apart by.
ALIKE = ("form_id", "client_schema", "submission_date", "review_status", "state_name", "interviewer_id",
         "state_missing", "interviewer_missing")


def tally(subs: DataFrame, *more: str) -> DataFrame:
    """How many submissions (``n``) are alike in all that the count marts ask for. The marts come
    out the same from tallies of parts of the submissions as from the submissions."""
    return subs.groupBy(*more, *ALIKE).agg(F.count("*").alias("n"))


def _counted(condition: Column | None = None) -> Column:
    """Submissions that meet the condition, in tallied rows."""
    n = F.col("n") if condition is None else F.when(condition, F.col("n")).otherwise(0)
    return F.sum(n).cast("bigint")


def _status_counts() -> list[Column]:
    s = F.col("review_status")
    return [_counted().alias("total_submissions"),
            _counted(s == "approved").alias("approved_submissions"),
            _counted(s == "rejected").alias("rejected_submissions"),
            _counted(~s.isin("approved", "rejected") | s.isNull()).alias("pending_or_unknown_submissions")]


def _tallied(subs: DataFrame) -> DataFrame:
    return subs if "n" in subs.columns else subs.withColumn("n", F.lit(1))


def project_daily(subs: DataFrame) -> DataFrame:
    """Per form and submission day: total, approved, rejected, pending-or-unknown. Takes
    conformed submissions or tallies of them."""
    return (_tallied(subs).where(F.col("submission_date").isNotNull())
            .groupBy("form_id", "client_schema", "submission_date").agg(*_status_counts()))


def achievements(subs: DataFrame) -> DataFrame:
    """Per form, state and interviewer: status counts, missing markers and date range. Takes
    conformed submissions or tallies of them."""
    return _tallied(subs).groupBy("form_id", "client_schema", "state_name", "interviewer_id").agg(
        *_status_counts(),
        _counted(F.col("state_missing")).alias("missing_state_count"),
        _counted(F.col("interviewer_missing")).alias("missing_interviewer_count"),
        F.min("submission_date").alias("first_submission_date"),
        F.max("submission_date").alias("latest_submission_date"))


def duplicate_respondents(subs: DataFrame, placeholders=PLACEHOLDER_KEYS) -> DataFrame:
    """Respondent keys seen more than once per form and state, with the interviewers.

    Interviewer names are de-duplicated per group before collection, so the collected
    set is bounded by distinct interviewers, not by rows.
    """
    rows = subs.where(F.col("respondent_key").isNotNull() & ~F.col("respondent_key").isin(*placeholders))
    keys = ["form_id", "client_schema", "state_name", "respondent_key"]
    per_int = rows.groupBy(*keys, "interviewer_id").agg(F.count("*").alias("n"))
    agg = per_int.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("submission_count"),
        F.count("interviewer_id").alias("enumerator_count"),
        F.array_join(F.array_sort(F.collect_list("interviewer_id")), "; ").alias("enumerator_names"))
    agg = agg.where(F.col("submission_count") > 1)
    return agg.select(*keys, "submission_count", (F.col("submission_count") - 1).alias("duplicate_count"),
                      "enumerator_count", "enumerator_names")


def regional_performance(ach: DataFrame) -> DataFrame:
    """Per form and state: totals, approval % and rank by volume (ties leave gaps)."""
    agg = ach.groupBy("form_id", "client_schema", "state_name").agg(
        F.sum("total_submissions").cast("bigint").alias("total_submissions"),
        F.sum("approved_submissions").cast("bigint").alias("approved_submissions"),
        F.sum("rejected_submissions").cast("bigint").alias("rejected_submissions"))
    w = Window.partitionBy("client_schema", "form_id").orderBy(F.col("total_submissions").desc())
    return agg.select(
        F.col("state_name").alias("region_name"), "client_schema", "form_id", "total_submissions",
        "approved_submissions", "rejected_submissions",
        pct(F.col("approved_submissions"), F.col("total_submissions")).alias("approval_rate_pct"),
        F.lit(None).cast("double").alias("avg_duration_minutes"),
        F.rank().over(w).alias("rank_by_volume"))


def quota_attainment(ach: DataFrame, quotas: DataFrame) -> DataFrame:
    """Active quotas per wave against achieved submissions per state (full outer join
    on form, schema and trimmed lower-case state), with rate, remaining and status."""
    q = (quotas.where(F.col("active"))
         .groupBy("form_id", "client_schema", "state_name", "wave_name")
         .agg(F.sum("quota_target").cast("int").alias("quota_target"),
              F.array_join(F.array_sort(F.collect_list(F.when(F.trim("notes") != "", F.col("notes")))), "; ")
              .alias("quota_notes"),
              F.max("updated_at").alias("quota_updated_at")))
    q = q.withColumn("quota_notes", F.when(F.col("quota_notes") != "", F.col("quota_notes")))
    a = ach.groupBy("form_id", "client_schema", "state_name").agg(
        F.sum("total_submissions").alias("achieved_submissions"),
        F.sum("approved_submissions").alias("approved_submissions"),
        F.sum("rejected_submissions").alias("rejected_submissions"),
        F.sum("pending_or_unknown_submissions").alias("pending_or_unknown_submissions"),
        F.min("first_submission_date").alias("first_submission_date"),
        F.max("latest_submission_date").alias("latest_submission_date"))
    qa, aa = q.alias("q"), a.alias("a")
    cond = ((F.col("q.form_id") == F.col("a.form_id")) & (F.col("q.client_schema") == F.col("a.client_schema"))
            & (F.lower(F.trim(F.col("q.state_name"))) == F.lower(F.trim(F.col("a.state_name")))))
    j = qa.join(aa, cond, "full")
    quota = F.col("q.quota_target")
    achieved = F.coalesce(F.col("a.achieved_submissions"), F.lit(0)).cast("int")
    out = j.select(
        F.coalesce("q.form_id", "a.form_id").alias("form_id"),
        F.coalesce("q.client_schema", "a.client_schema").alias("client_schema"),
        F.coalesce("q.state_name", "a.state_name").alias("state_name"),
        F.coalesce(F.col("q.wave_name"), F.lit("default")).alias("wave_name"),
        quota.alias("quota_target"),
        achieved.alias("achieved_submissions"),
        F.coalesce(F.col("a.approved_submissions"), F.lit(0)).cast("int").alias("approved_submissions"),
        F.coalesce(F.col("a.rejected_submissions"), F.lit(0)).cast("int").alias("rejected_submissions"),
        F.coalesce(F.col("a.pending_or_unknown_submissions"), F.lit(0)).cast("int").alias("pending_or_unknown_submissions"),
        pct(achieved, quota).alias("achievement_rate_pct"),
        F.when(quota.isNotNull(), F.greatest(quota - achieved, F.lit(0))).cast("int").alias("remaining_to_quota"),
        F.when(quota.isNull(), "no_quota").when(achieved == 0, "not_started").when(achieved >= quota, "met")
         .when(achieved.cast("decimal(20,0)") / quota.cast("decimal(20,0)") >= F.lit(0.8), "on_track")
         .otherwise("behind").alias("quota_status"),
        quota.isNotNull().alias("has_quota"),
        F.col("a.state_name").isNotNull().alias("has_achievement"),
        F.col("a.first_submission_date").alias("first_submission_date"),
        F.col("a.latest_submission_date").alias("latest_submission_date"),
        F.col("q.quota_notes").alias("quota_notes"))
    return out


# ------------------------------------------------------------------ scorecards and flags

def score_ranks(scores: DataFrame, groups: list[str], score: str, name: str) -> DataFrame:
    """``scores`` with each row's rank by descending score within its group (ties leave gaps,
    NULLs last). Ranks follow from how many rows each distinct score has, so no task sorts all
    rows of a group."""
    before = Window.partitionBy(*groups).orderBy(F.col(score).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scores.groupBy(*groups, score).agg(F.count("*").alias("_rows")).select(
        *[F.col(c).alias(f"_{c}") for c in (*groups, score)], (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).cast("int").alias(name))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*groups, score)]
    return scores.join(ranks, same).drop(*[f"_{c}" for c in (*groups, score)])


def enumerator_leaderboard(scores: DataFrame) -> DataFrame:
    """Rank within form by score (NULLs last, ties leave gaps) and flags per submission."""
    return score_ranks(scores, ["form_id", "client_schema"], "quality_score", "rank_in_form").select(
        "enumerator_id", "form_id", "client_schema", "total_submissions", "total_flags", "critical_flags",
        "high_flags", "medium_flags", "quality_score", "rank_in_form",
        ratio_round(F.col("total_flags"), F.col("total_submissions"), 4, out_type="decimal(12,4)").alias("flag_rate"))


def flag_summary(log: DataFrame) -> DataFrame:
    """Daily flags per form, type and severity, with a total over the current and six
    earlier rows of the (schema, form, type) series."""
    agg = log.groupBy("client_schema", "form_id", "flag_type", "severity",
                      F.to_date("flagged_at").alias("flag_date")).agg(
        F.count("*").alias("flag_count"), F.countDistinct("submission_uuid").alias("affected_submissions"))
    w = (Window.partitionBy("client_schema", "form_id", "flag_type")
         .orderBy(F.col("flag_date").asc_nulls_last(), F.col("severity").asc())
         .rowsBetween(-6, 0))
    return agg.select("flag_date", "client_schema", "form_id", "flag_type", "severity", "flag_count",
                      "affected_submissions", F.sum("flag_count").over(w).cast("bigint").alias("rolling_7d_count"))


# ------------------------------------------------------------------ pipeline health

def sync_state(runs: DataFrame) -> DataFrame:
    """Fold a run log into per-pipeline state: cursor, key, last status, last attempt.

    ``max_by`` over (run_at, run_id) picks the latest run and the latest success in one
    grouped aggregate, combined map-side.
    """
    order = F.struct("run_at", "run_id")
    ok = F.col("status") == "success"
    return runs.groupBy("pipeline_name").agg(
        F.max_by(F.when(ok, F.col("run_at")), F.when(ok, order)).alias("last_successful_sync"),
        F.max_by(F.when(ok, F.col("last_submission_key")), F.when(ok, order)).alias("last_submission_key"),
        F.max_by("status", order).alias("last_run_status"),
        F.max_by("run_at", order).alias("updated_at"))


def pipeline_health(forms: DataFrame, state: DataFrame, as_of: Column, max_lag: int = 1440) -> DataFrame:
    """Per active form: minutes since the effective success and the SLA verdict."""
    j = forms.join(state, forms["form_id"] == state["pipeline_name"], "left")
    effective = F.when(F.col("last_run_status") == "success_no_data", F.col("updated_at")) \
        .otherwise(F.col("last_successful_sync"))
    minutes = _minutes_between(as_of, effective)
    return j.select(
        F.col("form_id").alias("pipeline_name"), F.lit("data_team").alias("owner"), "client", "client_schema",
        "etl_deployment", "qc_deployment", "last_run_status", "last_successful_sync",
        F.col("updated_at").alias("last_attempted_at"),
        F.round(minutes.cast("decimal(30,6)"), 0).cast("bigint").alias("minutes_since_last_success"),
        F.lit(max_lag).cast("int").alias("max_lag_minutes"),
        (effective.isNull() | (minutes > max_lag)).alias("is_sla_breached"))


def executive_overview(forms: DataFrame, counts: DataFrame, state: DataFrame, sla: DataFrame,
                       log: DataFrame, versions: DataFrame, as_of: Column, default_lag: int = 1440) -> DataFrame:
    """One portfolio row per active form: rows, sync and SLA state, flags, versions, status.

    ``forms``: form_id, client_schema; ``counts``: form_id, total_submissions.
    """
    flags = log.groupBy("form_id", "client_schema").agg(
        F.count("*").alias("total_qc_flags"),
        F.count_if(F.col("severity") == "critical").alias("critical_qc_flags"),
        F.count_if(F.col("severity") == "high").alias("high_qc_flags"),
        F.count_if(F.col("flagged_at") >= as_of - F.expr("INTERVAL 7 DAYS")).alias("qc_flags_last_7d"),
        F.countDistinct("submission_uuid").alias("flagged_submissions"))
    vers = versions.groupBy("form_id").agg(F.max("detected_at").alias("schema_last_seen_at"),
                                           F.countDistinct("version_hash").alias("schema_version_count"))
    j = (forms.join(counts, "form_id", "left")
         .join(state, forms["form_id"] == state["pipeline_name"], "left")
         .join(sla.select(F.col("pipeline_name").alias("sla_name"), F.col("max_lag_minutes").alias("sla_lag")),
               F.col("form_id") == F.col("sla_name"), "left")
         .join(flags, ["form_id", "client_schema"], "left")
         .join(vers, "form_id", "left"))
    effective = F.when(F.col("last_run_status") == "success_no_data", F.col("updated_at")) \
        .otherwise(F.col("last_successful_sync"))
    minutes = _minutes_between(as_of, effective)
    lag = F.coalesce(F.col("sla_lag"), F.lit(default_lag)).cast("int")
    breached = effective.isNull() | (minutes > lag)
    total = F.coalesce(F.col("total_submissions"), F.lit(0)).cast("bigint")
    ok_status = F.col("last_run_status").isin("success", "success_no_data")
    status = (F.when(ok_status & ~breached & (total == 0), "healthy_empty")
              .when(ok_status & ~breached, "healthy")
              .when(F.col("last_run_status") == "failed", "failed")
              .when(F.col("last_successful_sync").isNull(), "not_synced")
              .otherwise("attention"))
    zero = F.lit(0).cast("bigint")
    return j.select(
        "form_id", "client_schema", total.alias("total_submissions"), "last_run_status", "last_successful_sync",
        F.round(minutes.cast("decimal(30,6)"), 0).cast("bigint").alias("minutes_since_last_success"),
        lag.alias("max_lag_minutes"), breached.alias("is_sla_breached"),
        F.coalesce("total_qc_flags", zero).alias("total_qc_flags"),
        F.coalesce("critical_qc_flags", zero).alias("critical_qc_flags"),
        F.coalesce("high_qc_flags", zero).alias("high_qc_flags"),
        F.coalesce("qc_flags_last_7d", zero).alias("qc_flags_last_7d"),
        F.coalesce("flagged_submissions", zero).alias("flagged_submissions"),
        pct(F.coalesce("flagged_submissions", zero), total).alias("flagged_submission_rate_pct"),
        "schema_last_seen_at",
        F.coalesce("schema_version_count", zero).alias("schema_version_count"),
        status.alias("executive_status"))
