"""Dashboard cards and measure packs computed from the marts and star schema.

Measures take the fact tables and group by the dashboard's dimension, standing in
for a BI filter context. Empty counts are 0 rather than BLANK.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.functions import pct
from fieldstack.operators.common import union_all

REVIEW_BANDS = ("watch", "needs_review")


def _zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# ------------------------------------------------------------------ portfolio cards

def portfolio_kpis(overview: DataFrame, quota: DataFrame) -> DataFrame:
    """The eight portfolio headline figures as one row (both inputs stacked and
    reduced by one global aggregate)."""
    o = overview.select(F.lit("o").alias("_src"), F.col("total_submissions").cast("long").alias("total_submissions"),
                        (~F.col("executive_status").isin("healthy", "healthy_empty")).cast("int").alias("attention"),
                        F.col("total_qc_flags").cast("long").alias("total_qc_flags"))
    q = quota.select(F.lit("q").alias("_src"), F.col("has_quota"),
                     F.col("quota_target").cast("long").alias("quota_target"),
                     F.col("achieved_submissions").cast("long").alias("achieved"))
    stacked = o.unionByName(q, allowMissingColumns=True)
    is_o, is_q = F.col("_src") == "o", F.col("_src") == "q"
    hq = is_q & F.col("has_quota")
    agg = stacked.agg(
        F.coalesce(F.sum(F.when(is_o, F.col("total_submissions"))), F.lit(0)).cast("bigint").alias("total_submissions"),
        F.count_if(is_o & (F.col("total_submissions") > 0)).alias("projects_with_data"),
        F.count_if(is_o & (F.col("attention") == 1)).alias("projects_needing_attention"),
        F.coalesce(F.sum(F.when(is_o, F.col("total_qc_flags"))), F.lit(0)).cast("bigint").alias("total_qc_flags"),
        F.coalesce(F.sum(F.when(hq, F.col("quota_target"))), F.lit(0)).cast("bigint").alias("total_quota"),
        F.coalesce(F.sum(F.when(is_q, F.col("achieved"))), F.lit(0)).cast("bigint").alias("quota_achieved"),
        F.sum(F.when(hq, F.col("achieved"))).alias("_ach_q"), F.sum(F.when(hq, F.col("quota_target"))).alias("_quota_q"),
        F.count_if(hq & (F.col("achieved") < F.col("quota_target"))).alias("states_behind_quota"))
    return agg.select("total_submissions", "projects_with_data", "projects_needing_attention", "total_qc_flags",
                      "total_quota", "quota_achieved", pct(F.col("_ach_q"), F.col("_quota_q")).alias("achievement_rate_pct"),
                      "states_behind_quota")


SEVERITIES = ("critical", "high", "medium", "low")


def _card(df: DataFrame, card: str, form: Column, dimension: Column, metrics: dict[str, Column]) -> DataFrame:
    """Long card rows (card, form_id, dimension, metric, value)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"))
                                for k, v in metrics.items()]))
    return df.select(F.lit(card).alias("card"), form.cast("string").alias("form_id"),
                     dimension.cast("string").alias("dimension"), pairs.alias("m")).select(
        "card", "form_id", "dimension", "m.metric", "m.value")


def portfolio_breakdowns(overview: DataFrame, quota: DataFrame, health: DataFrame) -> DataFrame:
    """Breakdown cards as long rows: volume by project, quota against achieved,
    project status table, state quota detail and sync health."""
    by_form_quota = quota.where(F.col("has_quota")).groupBy("form_id").agg(
        F.sum("quota_target").alias("quota"), F.sum("achieved_submissions").alias("achieved"))
    parts = [
        _card(overview, "submissions_by_project", F.col("form_id"), F.lit(None),
              {"total_submissions": F.col("total_submissions")}),
        _card(by_form_quota, "quota_vs_achieved", F.col("form_id"), F.lit(None),
              {"quota_target": F.col("quota"), "achieved_submissions": F.col("achieved")}),
        _card(overview, "project_status", F.col("form_id"), F.col("executive_status"),
              {"total_submissions": F.col("total_submissions"), "total_qc_flags": F.col("total_qc_flags"),
               "flagged_submission_rate_pct": F.col("flagged_submission_rate_pct"),
               "minutes_since_last_success": F.col("minutes_since_last_success")}),
        _card(quota, "state_quota_detail", F.col("form_id"),
              F.concat_ws(" / ", F.col("state_name"), F.col("wave_name"), F.col("quota_status")),
              {"quota_target": F.col("quota_target"), "achieved_submissions": F.col("achieved_submissions"),
               "achievement_rate_pct": F.col("achievement_rate_pct"), "remaining_to_quota": F.col("remaining_to_quota")}),
        _card(health, "sync_health", F.col("pipeline_name"), F.col("last_run_status"),
              {"minutes_since_last_success": F.col("minutes_since_last_success"),
               "is_sla_breached": F.col("is_sla_breached").cast("int")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_trends(summary: DataFrame, daily: DataFrame, as_of: Column) -> DataFrame:
    """Recent flags by form and severity (from 7 days before ``as_of``) and daily
    submission volume across all active forms, as long card rows."""
    recent = (summary.where(F.col("flag_date") >= F.to_date(as_of - F.expr("INTERVAL 7 DAYS")))
              .groupBy("form_id", "severity").agg(F.sum("flag_count").alias("flags")))
    volume = daily.groupBy("submission_date").agg(F.sum("total_submissions").alias("submissions"))
    a = recent.select(F.lit("recent_flags").alias("card"), "form_id", F.col("severity").alias("dimension"),
                      F.lit(None).cast("date").alias("day"), F.col("flags").cast("bigint").alias("value"))
    b = volume.select(F.lit("daily_volume").alias("card"), F.lit(None).cast("string").alias("form_id"),
                      F.lit(None).cast("string").alias("dimension"), F.col("submission_date").alias("day"),
                      F.col("submissions").cast("bigint").alias("value"))
    return a.unionByName(b)


def qc_overview(log: DataFrame, summary: DataFrame) -> DataFrame:
    """QC overview cards as long rows: flags in all and by severity, over the whole log, by
    project, day and type, with the different submissions flagged and the highest rolling count."""
    def flags(*by):
        return log.groupBy(*by).agg(
            F.count("*").alias("flags"), F.count_distinct("form_id", "client_schema", "submission_uuid").alias("flagged_submissions"),
            *[F.count_if(F.col("severity") == s).alias(f"{s}_flags") for s in SEVERITIES])
    measures = {c: F.col(c) for c in ("flags", "flagged_submissions", *(f"{s}_flags" for s in SEVERITIES))}
    day = F.to_date("flagged_at").alias("flag_date")
    rolling = summary.groupBy("form_id", "flag_type").agg(F.max("rolling_7d_count").alias("r"))
    return union_all([
        _card(flags(), "totals", F.lit(None), F.lit(None), measures),
        _card(flags("form_id"), "by_project", F.col("form_id"), F.lit(None), measures),
        _card(flags(day), "by_day", F.lit(None), F.col("flag_date"), measures),
        _card(flags("form_id", "flag_type"), "by_type", F.col("form_id"), F.col("flag_type"), measures),
        _card(rolling, "by_type", F.col("form_id"), F.col("flag_type"), {"highest_rolling_7d": F.col("r")})])


# ------------------------------------------------------------------ field team

def field_team_summary(board: DataFrame) -> DataFrame:
    """Per form and overall (form_id NULL): enumerators, volume, flags, mean score and
    mean flag rate. ``rollup`` keeps distinct enumerators exact across forms."""
    agg = board.rollup("form_id").agg(
        F.countDistinct("enumerator_id").alias("enumerators"),
        _zero("total_submissions").alias("total_submissions"), _zero("total_flags").alias("total_flags"),
        F.avg(F.col("quality_score").cast("decimal(20,6)")).alias("_s"),
        F.avg(F.col("flag_rate").cast("decimal(20,8)")).alias("_r"),
        F.grouping("form_id").alias("_g"))
    return agg.select(F.when(F.col("_g") == 0, F.col("form_id")).alias("form_id"), "enumerators",
                      "total_submissions", "total_flags",
                      F.round("_s", 2).cast("decimal(10,2)").alias("avg_quality_score"),
                      F.round("_r", 4).cast("decimal(12,4)").alias("avg_flag_rate"))


def _positioned(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """Top ``k`` rows by ``order`` (per-partition top-k, then one small merge) with a
    1-based position."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *cols)


def top_enumerators(board: DataFrame, k: int = 25) -> DataFrame:
    order = [F.col("quality_score").desc_nulls_last(), F.col("total_submissions").desc(),
             F.col("form_id").asc(), F.col("enumerator_id").asc()]
    return _positioned(board, order, k, ["form_id", "enumerator_id", "total_submissions", "total_flags",
                                         "flag_rate", "quality_score", "rank_in_form"])


def review_queue(board: DataFrame, k: int = 50) -> DataFrame:
    order = [F.col("critical_flags").desc(), F.col("high_flags").desc(), F.col("flag_rate").desc_nulls_last(),
             F.col("form_id").asc(), F.col("enumerator_id").asc()]
    return _positioned(board.where(F.col("total_flags") > 0), order, k,
                       ["form_id", "enumerator_id", "total_submissions", "total_flags", "critical_flags",
                        "high_flags", "flag_rate", "quality_score", "rank_in_form"])


def score_histogram(board: DataFrame) -> DataFrame:
    """Five equal buckets over 0-100 per form; NULL counts as 0; 100 goes to bucket 6."""
    s = F.coalesce(F.col("quality_score"), F.lit(0))
    bucket = F.when(s >= 100, 6).otherwise(F.floor(s / 20) + 1).cast("int")
    return board.groupBy("form_id", bucket.alias("score_bucket")).agg(F.count("*").alias("enumerators"))


# ------------------------------------------------------------------ project cards

def project_kpis(overview: DataFrame, dups: DataFrame, quota: DataFrame) -> DataFrame:
    """Headline cards per active project, all projects at once."""
    d = dups.groupBy("form_id").agg(F.sum("duplicate_count").alias("_dups"))
    q = quota.where(F.col("has_quota")).groupBy("form_id").agg(
        F.sum("quota_target").alias("_quota"), F.sum("achieved_submissions").alias("_ach"),
        F.sum("remaining_to_quota").alias("_rem"),
        F.count_if(F.col("achieved_submissions") < F.col("quota_target")).alias("_behind"))
    j = overview.join(d, "form_id", "left").join(q, "form_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "form_id", "total_submissions", "executive_status", "total_qc_flags",
        F.coalesce(F.col("_dups").cast("bigint"), z).alias("duplicate_respondents"),
        F.coalesce(F.col("_quota").cast("bigint"), z).alias("quota_target"),
        pct(F.col("_ach"), F.col("_quota")).alias("achievement_rate_pct"),
        F.coalesce(F.col("_rem").cast("bigint"), z).alias("remaining_to_quota"),
        F.coalesce(F.col("_behind"), z).alias("states_behind_quota"), "is_sla_breached")


def project_detail_cards(forms: DataFrame, quota: DataFrame, ach: DataFrame, daily: DataFrame,
                         dups: DataFrame, board: DataFrame, summary: DataFrame, regional: DataFrame,
                         form_ids: list[str] | None = None) -> DataFrame:
    """Per-project detail cards as long rows (card, form_id, dimension, metric, value);
    a project with no rows for a card gets one filler row (dimension 'none', value 0).
    ``form_ids`` (the active forms, known from the registry) restricts the cards by a
    filter instead of a join."""
    cards = {
        "quota_by_state": _card(quota, "quota_by_state", F.col("form_id"), F.col("state_name"),
                                {"quota_target": F.col("quota_target"), "achieved_submissions": F.col("achieved_submissions")}),
        "quota_detail": _card(quota, "quota_detail", F.col("form_id"), F.concat_ws(" / ", "state_name", "wave_name"),
                              {c: F.col(c) for c in ("quota_target", "achieved_submissions", "approved_submissions",
                                                     "achievement_rate_pct", "remaining_to_quota")}),
        "state_performance": _card(regional, "state_performance", F.col("form_id"), F.col("region_name"),
                                   {c: F.col(c) for c in ("total_submissions", "approved_submissions",
                                                          "rejected_submissions", "approval_rate_pct", "rank_by_volume")}),
        "achievement_by_state": _card(ach.groupBy("form_id", "state_name").agg(F.sum("total_submissions").alias("n")),
                                      "achievement_by_state", F.col("form_id"), F.col("state_name"),
                                      {"submissions": F.col("n")}),
        "by_interviewer": _card(ach.groupBy("form_id", "interviewer_id").agg(F.sum("total_submissions").alias("n"),
                                                                            F.sum("approved_submissions").alias("a")),
                                "by_interviewer", F.col("form_id"), F.col("interviewer_id"),
                                {"submissions": F.col("n"), "approved": F.col("a")}),
        "daily_volume": _card(daily, "daily_volume", F.col("form_id"), F.col("submission_date"),
                              {"submissions": F.col("total_submissions")}),
        "duplicates": _card(dups, "duplicates", F.col("form_id"), F.col("respondent_key"),
                            {"submission_count": F.col("submission_count"), "duplicate_count": F.col("duplicate_count")}),
        "enumerator_scores": _card(board, "enumerator_scores", F.col("form_id"), F.col("enumerator_id"),
                                   {"quality_score": F.col("quality_score"), "total_flags": F.col("total_flags")}),
        "flags": _card(summary.groupBy("form_id", "flag_type").agg(F.sum("flag_count").alias("n")), "flags",
                       F.col("form_id"), F.col("flag_type"), {"flags": F.col("n")}),
    }
    out = None
    for name, df in cards.items():
        df = (df.where(F.col("form_id").isin(*form_ids)) if form_ids is not None
              else df.join(forms.select("form_id"), "form_id", "left_semi"))
        filler = (forms.select("form_id").join(df.select("form_id").distinct(), "form_id", "left_anti")
                  .select(F.lit(name).alias("card"), "form_id", F.lit("none").alias("dimension"),
                          F.lit("filler").alias("metric"), F.lit(0.0).alias("value")))
        part = df.unionByName(filler)
        out = part if out is None else out.unionByName(part)
    return out


def status_mix(forms: DataFrame, daily: DataFrame) -> DataFrame:
    """Three zero-filled status rows per active form."""
    sums = daily.groupBy("form_id").agg(_zero("approved_submissions").alias("approved"),
                                        _zero("rejected_submissions").alias("rejected"),
                                        _zero("pending_or_unknown_submissions").alias("pending"))
    j = forms.select("form_id").join(sums, "form_id", "left")
    z = F.lit(0).cast("bigint")
    rows = F.explode(F.array(
        F.struct(F.lit("approved").alias("status"), F.coalesce("approved", z).alias("submissions")),
        F.struct(F.lit("rejected").alias("status"), F.coalesce("rejected", z).alias("submissions")),
        F.struct(F.lit("pending/unknown").alias("status"), F.coalesce("pending", z).alias("submissions"))))
    return j.select("form_id", rows.alias("r")).select("form_id", "r.status", "r.submissions")


# ------------------------------------------------------------------ measure packs

#: Columns that tie the facts to the project, state and enumerator tables.
SLICER_KEYS = {"projects": ["project_name"], "states": ["state_key"], "enumerators": ["project_name", "enumerator_id"]}


def sliced(fact: DataFrame, where: str | Column | None = None, **chosen: DataFrame) -> DataFrame:
    """Rows of ``fact`` that a report page's slicers leave: those meeting ``where`` and
    belonging to a row of each table in ``chosen`` (``projects``, ``states``, ``enumerators``).

    A slicer that shares no key with the fact leaves it whole, as on a report page.
    """
    for slicer, rows in chosen.items():
        keys = SLICER_KEYS[slicer]
        if set(keys) <= set(fact.columns):
            fact = fact.join(rows.select(*keys).distinct(), keys, "left_semi")
    return fact if where is None else fact.where(where)


_STATUS_SORT = {"behind": 1, "not_started": 2, "on_track": 3, "met": 4, "no_quota": 5}


def quota_measures(fact: DataFrame, by: Sequence[str] = ("project_name",)) -> DataFrame:
    """Quota measure pack per group of ``by``; one row for everything where that is empty."""
    agg = fact.groupBy(*by).agg(
        _zero("quota_target").alias("total_quota"), _zero("achieved_submissions").alias("achieved"),
        _zero("approved_submissions").alias("approved"), _zero("rejected_submissions").alias("rejected"),
        _zero("pending_or_unknown_submissions").alias("pending_or_unknown"),
        _zero("remaining_to_quota").alias("remaining_to_quota"),
        F.count_if(F.col("has_quota") & (F.col("achieved_submissions") < F.col("quota_target"))).alias("states_behind"),
        F.countDistinct("quota_status").alias("_n_status"), F.min("quota_status").alias("_status"))
    rate = F.when(F.col("total_quota") != 0, F.col("achieved") / F.col("total_quota"))
    status_sort = F.lit(9)
    for status, n in reversed(list(_STATUS_SORT.items())):
        status_sort = F.when((F.col("_n_status") == 1) & (F.col("_status") == status), F.lit(n)).otherwise(status_sort)
    exact_rate = F.when(F.col("total_quota") != 0,
                        F.col("achieved").cast("decimal(28,0)") * 100 / F.col("total_quota").cast("decimal(28,0)"))
    shown = F.format_string("%.1f%%", F.round(exact_rate, 1).cast("double"))
    label = F.concat(F.coalesce(F.when(exact_rate.isNotNull(), shown), F.lit("")), F.lit(" of quota achieved"))
    return agg.select(
        *by, "total_quota", "achieved", "approved", "rejected", "pending_or_unknown",
        "remaining_to_quota", rate.cast("double").alias("achievement_rate"),
        F.when(F.col("achieved") != 0, F.col("approved") / F.col("achieved")).cast("double").alias("approval_rate"),
        "states_behind", status_sort.cast("int").alias("quota_status_sort"), label.alias("completion_label"))


def quota_gap_rank(fact: DataFrame, by: Sequence[str] = ("project_name",)) -> DataFrame:
    """Dense rank of the states in ``fact`` by summed remaining quota, largest first, within each
    group of ``by``. States that slicers remove take no rank."""
    g = fact.groupBy(*by, "state_name").agg(_zero("remaining_to_quota").alias("gap"))
    w = Window.partitionBy(*by).orderBy(F.col("gap").desc())
    return g.select(*by, "state_name", "gap", F.dense_rank().over(w).alias("gap_rank"))


def project_measures(dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return dim.groupBy(*by).agg(
        F.count_if(F.col("total_submissions") > 0).alias("loaded_projects"), F.count("*").alias("active_projects"),
        _zero("total_qc_flags").alias("total_qc_flags"), _zero("critical_qc_flags").alias("critical_qc_flags"),
        _zero("high_qc_flags").alias("high_qc_flags"),
        F.avg(F.col("flagged_submission_rate_pct").cast("double")).alias("flagged_rate_pct"))


def daily_measures(fact: DataFrame, by: Sequence[str] = ("project_name", "submission_date")) -> DataFrame:
    return fact.groupBy(*by).agg(
        _zero("total_submissions").alias("daily_submissions"), _zero("approved_submissions").alias("daily_approved"),
        _zero("rejected_submissions").alias("daily_rejected"))


def duplicate_measures(fact: DataFrame, by: Sequence[str] = ("project_name",)) -> DataFrame:
    return fact.groupBy(*by).agg(
        _zero("duplicate_count").alias("duplicate_count"),
        F.countDistinct("respondent_reference").alias("duplicated_respondents"),
        F.count_if(F.col("duplicate_severity") == "critical").alias("critical_rows"),
        F.countDistinct("enumerator_names").alias("enumerators_with_duplicates"))


def enumerator_measures(fact: DataFrame, by: Sequence[str] = ("project_name",)) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.countDistinct("enumerator_name").alias("enumerator_count"),
        F.avg(F.col("quality_score").cast("double")).alias("avg_quality_score"),
        F.count_if(F.col("quality_band").isin(*REVIEW_BANDS)).alias("needing_review"),
        F.avg(F.col("flag_rate").cast("double")).alias("avg_flag_rate"))


def regional_measures(fact: DataFrame, by: Sequence[str] = ("project_name",)) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.countDistinct("state_name").alias("states_with_submissions"),
        (F.avg(F.col("approval_rate_pct").cast("double")) / 100).alias("avg_approval_rate"),
        F.count_if(F.col("approval_band").isin(*REVIEW_BANDS)).alias("states_needing_review"))


def sync_measures(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.count_if(F.col("is_sla_breached")).alias("breaches"),
        F.count_if(F.col("sync_status") == "failed").alias("failures"),
        F.avg(F.col("minutes_since_last_success").cast("double")).alias("avg_minutes_since_sync"))


def risk_measures(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg = risk.groupBy(*by).agg(
        F.max("operational_risk_score").cast("int").alias("max_risk_score"),
        F.count_if(F.col("operational_risk_band").isin("critical", "high")).alias("high_risk_projects"),
        F.count_if(F.col("operational_risk_band") != "healthy").alias("projects_needing_attention"))
    m = F.col("max_risk_score")
    return agg.withColumn("risk_label", F.when(m >= 70, "Critical").when(m >= 40, "High").when(m > 0, "Watch")
                          .otherwise("Healthy"))
