"""One alert per outage of a sync pipeline, from its run log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators.common import with_highest_before
from fieldstack.session import scratch_dir
from fieldstack.sources.files import path_exists
from fieldstack.streaming.ingest_streams import run_stream, stream_of


def outages(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs per pipeline, in order of time and run id.

    Runs are grouped by the last run before them that did not fail: such a group is one
    series of failures and the run that ended it.
    """
    at = F.struct("run_at", "run_id")
    failed = F.col("status") == "failed"
    runs = with_highest_before(runs.select("pipeline_name", "run_at", "run_id", "status"), ["pipeline_name"],
                               F.to_date("run_at"), ["run_at", "run_id"], F.when(~failed, at), "last_good")
    series = runs.groupBy("pipeline_name", "last_good").agg(
        F.min(F.when(failed, at)).alias("first"), F.max(F.when(failed, F.col("run_at"))).alias("last_failed_at"),
        F.count_if(failed).alias("failures"), F.min(F.when(~failed, F.col("run_at"))).alias("recovered_at"))
    return series.where("failures > 0").select(
        "pipeline_name", F.col("first.run_id").alias("first_run_id"), F.col("first.run_at").alias("first_failed_at"),
        "last_failed_at", "failures", "recovered_at")


def unsent(found: DataFrame, sent: DataFrame) -> DataFrame:
    """Outages without an alert. Late runs can move an outage's start, so an alert belongs to
    the outage that its own start lies in."""
    s = sent.select(F.col("pipeline_name").alias("_pipeline"), F.col("first_failed_at").alias("_at"))
    return found.join(s, (F.col("pipeline_name") == F.col("_pipeline"))
                      & F.col("_at").between(F.col("first_failed_at"), F.col("last_failed_at")), "left_anti")


def stream_sync_outages(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None,
                        stop_after: int | None = None) -> DataFrame:
    """Follow the sync run log and report every outage.

    ``work`` keeps the checkpoint, the runs seen and the alerts sent (``alerts``: when and how
    often). With the same ``work`` a restart goes on where the stream stopped and sends no alert
    again. Outages are found over all runs seen, so late runs lengthen, join or split them.
    """
    work = work or scratch_dir(spark, "sync-outages")

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/runs/batch={number}")

    stream = stream_of(spark, root, "sync_runs", max_files)
    run_stream(stream, keep, f"{work}/checkpoint", stop_after=stop_after)
    runs = spark.read.schema(stream.schema).parquet(f"{work}/runs") if path_exists(spark, f"{work}/runs") \
        else spark.createDataFrame([], stream.schema)
    found = outages(runs)
    alerts = f"{work}/alerts"
    new = unsent(found, spark.read.parquet(alerts)) if path_exists(spark, f"{alerts}/_SUCCESS") else found
    new.select("pipeline_name", "first_run_id", "first_failed_at", F.current_timestamp().alias("last_sent_at"),
               F.lit(1).alias("times_sent")).write.mode("append").parquet(alerts)
    return found.select("pipeline_name", "first_run_id", "first_failed_at", "last_failed_at", "failures", "recovered_at")
