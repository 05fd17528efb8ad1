"""The reporting layer as lazily built, shared frames.

Marts depend on one another (conformed submissions -> achievements -> regional
performance -> ...). ``ReportingLayer`` builds each node once per job so a plan that
needs several of them shares the same sub-plans, which Spark then scans once thanks
to exchange reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators import conform, marts, quality, star
from fieldstack.operators.common import bounded_broadcast, union_all
from fieldstack.sources.tables import Warehouse

#: Service levels given to every active pipeline by the registry sync.
SLA_EXPECTED_MINUTES = 1440
SLA_MAX_LAG_MINUTES = 1800
SLA_OWNER = "data_team"
#: Fixed freshness limit of the pipeline-health mart.
HEALTH_MAX_LAG_MINUTES = 1440


def tally_table(table: str) -> str:
    """Where loads keep the tallies of a form table."""
    return f"{table}_tallies"


def sla_table(registry: DataFrame) -> DataFrame:
    """SLA rows for the active registered forms (inactive forms have none)."""
    return registry.where(F.col("active")).select(
        F.col("form_id").alias("pipeline_name"),
        F.lit(SLA_EXPECTED_MINUTES).cast("int").alias("expected_interval_minutes"),
        F.lit(SLA_MAX_LAG_MINUTES).cast("int").alias("max_lag_minutes"),
        F.lit(SLA_OWNER).alias("owner"))


class ReportingLayer:
    def __init__(self, spark: SparkSession, root: str, log: DataFrame | None = None, sink=None,
                 warehouse: Warehouse | None = None, scores: DataFrame | None = None):
        """``sink(name, df) -> df``, when given, stores each node as it is built (for
        example writes it and reads it back) so later nodes build on the stored copy.
        ``scores``: the enumerators' scores, where they are known for these tables and this log."""
        self.wh = warehouse or Warehouse(spark, root)
        self.spark = spark
        self._log = log
        self._sink = sink
        self._scores = scores

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self._sink(name, df) if self._sink is not None else df

    # -------------------------------------------------------------- inputs
    @cached_property
    def as_of(self):
        return self.wh.as_of_col()

    @cached_property
    def registry(self) -> DataFrame:
        return self.wh.table("registered_forms")

    @cached_property
    def active(self) -> list:
        return self.wh.active_forms()

    @cached_property
    def active_forms(self) -> DataFrame:
        """Active registry rows (small control table, size-checked before broadcast)."""
        return bounded_broadcast(self.registry.where(F.col("active")).select(
            "form_id", "client_schema", "client", "etl_deployment", "qc_deployment"))

    @cached_property
    def log(self) -> DataFrame:
        return self._log if self._log is not None else self.wh.table("flag_log")

    @cached_property
    def fielded(self) -> list:
        """(FormSpec, table) of the stored form tables (QC and scoring inputs)."""
        return self.wh.form_frames()

    # -------------------------------------------------------------- conformed
    @cached_property
    def subs(self) -> DataFrame:
        frames = [(fid, schema, df) for fid, schema, _client, df in self.active]
        out = conform.union_forms(frames, self.wh.table("gps_boxes"))
        if out is None:
            out = self.spark.createDataFrame([], "form_id string, client_schema string, submission_uuid string, "
                                                 "submission_date date, review_status string, state_name string, "
                                                 "interviewer_id string, state_missing boolean, "
                                                 "interviewer_missing boolean, respondent_key string")
        return self._keep("union_active_forms", out)

    @cached_property
    def tallies(self) -> DataFrame:
        """Counts of like submissions: those that loads keep up to date, else counted here."""
        kept = {fid: self.wh.overlay.read(tally_table(self.wh.form(fid).table))
                for fid, _schema, _client, df in self.active if df is not None and self.wh.overlay}
        kept = {fid: table for fid, table in kept.items() if table is not None}
        if not kept:
            return self.subs
        return union_all([*kept.values(), marts.tally(self.subs.where(~F.col("form_id").isin(*kept)))])

    @cached_property
    def daily(self) -> DataFrame:
        return self._keep("project_daily_counts", marts.project_daily(self.tallies))

    @cached_property
    def ach(self) -> DataFrame:
        return self._keep("achievements_by_state", marts.achievements(self.tallies))

    @cached_property
    def dups(self) -> DataFrame:
        return self._keep("duplicate_respondents", marts.duplicate_respondents(self.subs))

    @cached_property
    def regional(self) -> DataFrame:
        return self._keep("regional_performance", marts.regional_performance(self.ach))

    @cached_property
    def quota(self) -> DataFrame:
        quota = marts.quota_attainment(self.ach, self.wh.table("state_quotas"))
        return self._keep("quota_attainment", quota)

    # -------------------------------------------------------------- scores and flags
    @cached_property
    def scores(self) -> DataFrame:
        scores = self._scores.drop("computed_at") if self._scores is not None else quality.score_enumerators(self.fielded, self.log)
        return self._keep("enumerator_scores", scores)

    @cached_property
    def board(self) -> DataFrame:
        return self._keep("enumerator_leaderboard", marts.enumerator_leaderboard(self.scores))

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep("flag_summary_rolling", marts.flag_summary(self.log))

    # -------------------------------------------------------------- pipeline
    @cached_property
    def state(self) -> DataFrame:
        return self._keep("sync_state", marts.sync_state(self.wh.table("sync_runs")))

    @cached_property
    def health(self) -> DataFrame:
        health = marts.pipeline_health(self.active_forms, self.state, self.as_of, HEALTH_MAX_LAG_MINUTES)
        return self._keep("sync_health", health)

    @cached_property
    def sla(self) -> DataFrame:
        return sla_table(self.registry)

    @cached_property
    def counts(self) -> DataFrame:
        parts = [df.select(F.lit(fid).alias("form_id")).groupBy("form_id").agg(F.count("*").alias("total_submissions"))
                 for fid, _s, _c, df in self.active if df is not None]
        out = union_all(parts)
        return out if out is not None else self.spark.createDataFrame([], "form_id string, total_submissions bigint")

    @cached_property
    def overview(self) -> DataFrame:
        forms = self.active_forms.select("form_id", "client_schema")
        overview = marts.executive_overview(forms, self.counts, self.state, self.sla, self.log,
                                            self.wh.table("form_versions"), self.as_of)
        return self._keep("executive_overview", overview)

    # -------------------------------------------------------------- star schema
    @cached_property
    def dim_project(self) -> DataFrame:
        return self._keep("dim_project", star.dim_project(self.overview))

    @cached_property
    def dim_state(self) -> DataFrame:
        return self._keep("dim_state", star.dim_state(self.quota, self.regional))

    @cached_property
    def dim_enumerator(self) -> DataFrame:
        frames = [(fid, df) for fid, _s, _c, df in self.active if df is not None]
        out = star.dim_enumerator(frames)
        if out is None:
            out = self.spark.createDataFrame(
                [], "project_name string, enumerator_key string, enumerator_name string, submission_count bigint")
        return self._keep("dim_enumerator", out)

    @cached_property
    def fact_state_quota(self) -> DataFrame:
        return self._keep("fact_state_quota", star.fact_state_quota(self.quota))

    @cached_property
    def fact_project_daily(self) -> DataFrame:
        return self._keep("fact_project_daily", star.fact_project_daily(self.daily))

    @cached_property
    def fact_qc_summary(self) -> DataFrame:
        return self._keep("fact_qc_summary", star.fact_qc_summary(self.summary))

    @cached_property
    def fact_enumerator(self) -> DataFrame:
        fact = star.fact_enumerator(self.board, self.dim_enumerator)
        return self._keep("fact_enumerator_scorecard", fact)

    @cached_property
    def fact_duplicates(self) -> DataFrame:
        return self._keep("fact_duplicates_masked", star.fact_duplicates(self.dups))

    @cached_property
    def fact_regional(self) -> DataFrame:
        return self._keep("fact_regional_bands", star.fact_regional(self.regional))

    @cached_property
    def fact_sync(self) -> DataFrame:
        return self._keep("fact_sync_status", star.fact_pipeline(self.health))

    @cached_property
    def risk(self) -> DataFrame:
        risk = star.project_risk(self.dim_project, self.fact_state_quota, self.fact_duplicates,
                                 self.fact_enumerator, self.fact_regional, self.fact_sync)
        return self._keep("project_risk_summary", risk)

    @cached_property
    def kpi(self) -> DataFrame:
        kpi = star.kpi_snapshot(self.fact_state_quota, self.dim_project, self.risk, self.as_of)
        return self._keep("kpi_snapshot", kpi)

    def response_tables(self) -> dict[str, DataFrame]:
        """Facts, daily statistics and brand tracker of the network appraisal form."""
        spec = self.wh.form("network_appraisal")
        stored = self.wh.maybe(spec.table)
        if stored is None:
            return {}
        facts = self._keep("response_facts", conform.response_facts(stored))
        return {"response_facts": facts,
                "daily_response_stats": self._keep("daily_response_stats", marts.daily_response_stats(facts)),
                "brand_tracker_daily": self._keep("brand_tracker_daily",
                                                  marts.brand_tracker(facts, spec.form_id, spec.client_schema))}

    def tables(self) -> dict[str, DataFrame]:
        """Every mart and star-schema table of the layer, by name, in dependency order."""
        return {
            "project_daily_counts": self.daily, "achievements_by_state": self.ach,
            "duplicate_respondents": self.dups, "regional_performance": self.regional,
            "quota_attainment": self.quota, "enumerator_scores": self.scores,
            "enumerator_leaderboard": self.board, "flag_summary_rolling": self.summary,
            "sync_health": self.health, "executive_overview": self.overview,
            "dim_project": self.dim_project, "dim_state": self.dim_state, "dim_enumerator": self.dim_enumerator,
            "fact_state_quota": self.fact_state_quota, "fact_project_daily": self.fact_project_daily,
            "fact_qc_summary": self.fact_qc_summary, "fact_enumerator_scorecard": self.fact_enumerator,
            "fact_duplicates_masked": self.fact_duplicates, "fact_regional_bands": self.fact_regional,
            "fact_sync_status": self.fact_sync, "project_risk_summary": self.risk, "kpi_snapshot": self.kpi,
        }
