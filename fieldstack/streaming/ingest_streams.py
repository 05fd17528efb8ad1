"""Streaming ingestion of captured webhook requests and dropped files.

Both streams read a table as a file stream and handle each micro-batch in
``foreachBatch``. Requests are loaded as a batch job would load them, and a request that is
loaded already changes nothing. What uploads write goes to a folder named by the batch and
is overwritten when the batch runs again, so each file counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.plans.ingestion import archive_key, upload_rows, webhook_secret
from fieldstack.plans.loading import full_sync_run, load_requests, summary_since
from fieldstack.session import scratch_dir
from fieldstack.sources import uploads
from fieldstack.sources.files import path_exists
from fieldstack.sources.tables import Warehouse


def stream_of(spark: SparkSession, root: str, table: str, max_files: int | None):
    wh = Warehouse(spark, root)
    path = wh.path(table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A table on a cluster filesystem is a folder of files; a local single-file table
    # is streamed through a name filter on its folder.
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_stream(query_stream, fn, checkpoint: str, available_now: bool = True, stop_after: int | None = None):
    """Run a foreachBatch stream to completion (or for ``stop_after`` batches)."""
    seen = {"n": 0}

    def handler(df, epoch_id):
        fn(df, epoch_id)
        seen["n"] += 1

    w = query_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    q = w.start()
    if stop_after is None:
        q.awaitTermination()
    else:
        while q.isActive and seen["n"] < stop_after:
            q.awaitTermination(0.2)
        q.stop()
    return q


def _read_batches(spark, path: str, ddl: str) -> DataFrame:
    """Every staged batch under ``path`` (an empty frame before the first batch)."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], ddl)


def stream_webhook_requests(spark: SparkSession, root: str, work: str | None = None, out: str | None = None,
                            max_files: int | None = None, stop_after: int | None = None,
                            secret: str | None = None, refresh: bool = False) -> DataFrame:
    """Load captured requests as they arrive; return per form what the loads changed together.

    Every micro-batch is one load into ``out``, which leaves out requests that it holds
    already: a batch that runs again after a stop changes nothing twice. ``work`` holds the
    checkpoint; both are fresh folders under the session's checkpoint folder by default. With
    ``refresh``, the checks and reports are brought up to date after the stream.
    """
    work = work or scratch_dir(spark, "webhook-stream")
    out = out or f"{work}/warehouse"
    secret = webhook_secret(spark, secret)

    def load(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            load_requests(spark, root, batch, out, secret)

    run_stream(stream_of(spark, root, "payload_requests", max_files), load, f"{work}/checkpoint", stop_after=stop_after)
    if refresh:
        full_sync_run(spark, root, out, secret)
    return summary_since(spark, root, out)


# ------------------------------------------------------------------ uploads

UPLOAD_RESULT_DDL = "file_id bigint, file_name string, table_name string, status string, row_count bigint"


def upload_batch_handler(spark: SparkSession, work: str):
    def handle(batch: DataFrame, epoch_id: int):
        parsed = uploads.parse_files(uploads.incoming(batch)).persist()
        ok = F.col("error").isNull()
        tag = f"batch={epoch_id}"
        rows = upload_rows(parsed)
        rows.select("table_name", "_file_row_id", "cells").write.mode("overwrite").partitionBy("table_name") \
            .parquet(f"{work}/upload_rows/{tag}")
        parsed.select(
            "file_id", F.lit("file_ingest").alias("action"), "file_name",
            F.when(ok, archive_key(F.col("file_id"), F.col("file_name"))).alias("archive_key"),
            F.when(ok, F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
            F.when(ok, "success").otherwise("failed").alias("status"), "error",
            F.when(ok, F.col("table_name")).alias("table_name")).write.mode("overwrite").parquet(
            f"{work}/audit_log/{tag}")
        batch.select("file_id", "file_name", "content", "received_at").write.mode("overwrite").parquet(
            f"{work}/raw_uploads/{tag}")
        parsed.unpersist()

    return handle


def stream_uploaded_files(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Stream dropped files: archive, append rows to their tables, audit each file.

    Returns one row per counted file from the audit records (keyed by file_id, so
    replayed batches count once).
    """
    work = work or scratch_dir(spark, "upload-stream")
    stream = stream_of(spark, root, "upload_files", max_files)
    run_stream(stream, upload_batch_handler(spark, work), f"{work}/checkpoint", stop_after=stop_after)
    audit = _read_batches(spark, f"{work}/audit_log", UPLOAD_RESULT_DDL + ", action string, archive_key string, "
                                                                         "error string")
    one = audit.groupBy("file_id").agg(F.max_by(F.struct("file_name", "table_name", "status", "row_count"),
                                                "file_id").alias("a"))
    return one.select("file_id", "a.file_name", "a.table_name", "a.status", "a.row_count")
