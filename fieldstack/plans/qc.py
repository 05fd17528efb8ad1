"""Quality-control jobs over the stored form tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators import marts, quality
from fieldstack.operators.assertions import row_differences
from fieldstack.operators.common import union_all
from fieldstack.plans.loading import check_forms
from fieldstack.session import scratch_dir, stored
from fieldstack.sources.commits import CommittedTables
from fieldstack.sources.tables import Warehouse

_FINDING_DDL = ("submission_uuid string, client_schema string, form_id string, flag_type string, "
                "severity string")


def _or_empty(spark, df, ddl):
    return df if df is not None else spark.createDataFrame([], ddl)


def duplicate_phone_flags(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of different submissions sharing a phone on the same day (critical)."""
    wh = Warehouse(spark, root)
    return _or_empty(spark, quality.duplicate_phones(wh.form_frames()),
                     _FINDING_DDL + ", matched_uuid string, phone string, submission_date date")


def speeder_flags(spark: SparkSession, root: str) -> DataFrame:
    """Interviews faster than the form's 10th-percentile duration (high)."""
    wh = Warehouse(spark, root)
    return _or_empty(spark, quality.speeders(wh.form_frames()),
                     _FINDING_DDL + ", duration_seconds double, p10_threshold double")


def out_of_region_flags(spark: SparkSession, root: str) -> DataFrame:
    """Located submissions outside their declared region's box (high)."""
    wh = Warehouse(spark, root)
    df = quality.out_of_region(wh.form_frames(), wh.table("gps_boxes"))
    df = df.select("submission_uuid", "client_schema", "form_id", "flag_type", "severity", "region",
                   "latitude", "longitude") if df is not None else None
    return _or_empty(spark, df, _FINDING_DDL + ", region string, latitude double, longitude double")


def wrong_location_flags(spark: SparkSession, root: str) -> DataFrame:
    """Submissions farther from the respondent's expected spot than tolerated (critical)."""
    wh = Warehouse(spark, root)
    df = quality.wrong_location(wh.form_frames(), wh.table("sample_frame"))
    df = df.select("submission_uuid", "client_schema", "form_id", "flag_type", "severity", "respondent_id",
                   "distance_metres", "tolerance_metres") if df is not None else None
    return _or_empty(spark, df, _FINDING_DDL + ", respondent_id string, distance_metres double, tolerance_metres int")


def clustered_enumerator_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every submission of enumerators whose located interviews sit within ~50 m (critical)."""
    wh = Warehouse(spark, root)
    df = quality.clustered_enumerators(wh.form_frames())
    df = df.select("submission_uuid", "client_schema", "form_id", "flag_type", "severity", "enumerator_id",
                   "submission_count", "spread_lat_m", "spread_lon_m") if df is not None else None
    return _or_empty(spark, df, _FINDING_DDL + ", enumerator_id string, submission_count bigint, "
                                               "spread_lat_m double, spread_lon_m double")


def outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Numeric answers beyond three sample standard deviations of their form (medium)."""
    wh = Warehouse(spark, root)
    return _or_empty(spark, quality.outliers(wh.form_frames()),
                     _FINDING_DDL + ", field string, value double, z_score double")


def rejection_flags(spark: SparkSession, root: str) -> DataFrame:
    """Submissions whose stored status is exactly 'rejected' (high)."""
    wh = Warehouse(spark, root)
    df = quality.rejections(wh.form_frames())
    df = df.drop("source") if df is not None else None
    return _or_empty(spark, df, _FINDING_DDL + ", review_status string")


def findings(wh: Warehouse) -> DataFrame:
    """This run's findings from every check whose columns exist."""
    found = quality.all_findings(wh.form_frames(), wh.maybe("gps_boxes"), wh.maybe("sample_frame"))
    if found is None:
        found = wh.spark.createDataFrame([], _FINDING_DDL + ", field string, detail string")
    return found


def qc_run(wh: Warehouse, log: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a run would change, without storing it: new findings, the longer log, the scores."""
    log = log if log is not None else wh.table("flag_log")
    fresh = quality.new_findings(findings(wh), log)
    new_log = quality.append_to_log(log, fresh, wh.as_of_col())
    return fresh, new_log, quality.score_enumerators(wh.form_frames(), new_log)


def run_form_qc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full QC run: every applicable check, append only new findings, rescore.

    The longer log and the scores (stamped ``computed_at``) are stored under ``out``, by
    default a fresh folder under the session's checkpoint folder. The returned rows are the
    appended findings; a second run with the same ``out`` has none.
    """
    fresh = check_forms(spark, root, out or scratch_dir(spark, "quality-control"))
    return fresh.select("submission_uuid", "client_schema", "form_id", "flag_type", "severity", "field")


def append_new_flags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flag log's size by form and type after appending this run's new findings to the log
    under ``out`` (by default a fresh folder under the session's checkpoint folder)."""
    tables = CommittedTables(spark, out or scratch_dir(spark, "flag-log"))
    wh = Warehouse(spark, root, overlay=tables)
    log = wh.table("flag_log")
    fresh = stored(quality.flag_rows(quality.new_findings(findings(wh), log), wh.as_of_col()), "new-flags")
    tables.append("flag_log", fresh)
    tables.commit()
    a = log.groupBy("form_id", "flag_type").agg(F.count("*").alias("existing"))
    b = fresh.groupBy("form_id", "flag_type").agg(F.count("*").alias("appended"))
    j = a.join(b, ["form_id", "flag_type"], "full")
    z = F.lit(0).cast("bigint")
    return j.select("form_id", "flag_type", F.coalesce("existing", z).alias("existing"),
                    F.coalesce("appended", z).alias("appended"),
                    (F.coalesce("existing", z) + F.coalesce("appended", z)).alias("total"))


def flag_log_differences(spark: SparkSession, root: str) -> DataFrame:
    """Where the flag log and today's answers disagree: ``logged_only`` flags that no check finds
    any more, as after a correction, and ``found_only`` ones that aren't logged yet."""
    wh = Warehouse(spark, root)
    columns = ["submission_uuid", "client_schema", "form_id", "flag_type", "severity"]
    logged, found = (df.select(*columns).distinct() for df in (wh.table("flag_log"), findings(wh)))
    sides = F.when(F.col("side") == "a_only", "logged_only").otherwise("found_only")
    return row_differences(logged, stored(found, "findings")).select(*columns, sides.alias("side"))


def enumerator_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per form and enumerator: submissions, logged flags by severity and a 0-100 score, stored
    with their time under ``out`` (by default a fresh folder under the checkpoint folder)."""
    tables = CommittedTables(spark, out or scratch_dir(spark, "enumerator-scores"))
    wh = Warehouse(spark, root, overlay=tables)
    scores = quality.score_enumerators(wh.form_frames(), wh.table("flag_log"))
    df = tables.replace("enumerator_scores", scores.withColumn("computed_at", wh.as_of_col()), "enumerator_id", size=1)
    tables.commit()
    return df.select("enumerator_id", "form_id", "client_schema", "total_submissions", "total_flags",
                     "critical_flags", "high_flags", "medium_flags", "quality_score")


def enumerator_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Enumerators ranked within each form by score, with flags per submission."""
    return marts.enumerator_leaderboard(enumerator_scores(spark, root))


def enumerator_review_slice(spark: SparkSession, root: str, threshold: int = 60) -> DataFrame:
    """Which enumerators need review, from speed, outlier and rejection findings alone.

    Findings are counted per submission first, then summed per enumerator, so no
    enumerator's rows are gathered in one task.
    """
    wh = Warehouse(spark, root)
    forms = wh.form_frames()
    found = union_all([
        quality.as_findings("speed_violation", quality.speeders(forms)),
        quality.as_findings("statistical_outlier", quality.outliers(forms)),
        quality.as_findings("surveycto_rejected", quality.rejections(forms)),
    ])
    keys = ["form_id", "client_schema", "submission_uuid"]
    per_sub = found.groupBy(*keys).agg(F.count_if(F.col("severity") == "high").alias("h"),
                                       F.count_if(F.col("severity") == "medium").alias("m"))
    subs = quality.enumerator_keys(forms)
    agg = subs.join(per_sub, keys, "left").groupBy("form_id", "enumerator_id").agg(
        F.count("*").alias("total_submissions"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("high_flags"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("medium_flags"))
    score = quality.quality_score(F.lit(0), F.col("high_flags"), F.col("medium_flags"))
    ranked = marts.score_ranks(agg.withColumn("quality_score", score), ["form_id"], "quality_score", "score_rank")
    return ranked.where(F.col("quality_score") < threshold).select(
        "form_id", "enumerator_id", "total_submissions", "high_flags", "medium_flags", "quality_score",
        "score_rank")
