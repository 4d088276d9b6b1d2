"""Streaming request volume per hourly window and model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.streaming.common import (
    StreamFolders,
    closed_windows,
    read_batches,
    run_available,
    stream_folders,
    table_stream,
    write_batch_once,
)

WINDOW = "1 hour"
VOLUME = "window_start timestamp, window_end timestamp, model_version string, n_rows bigint, last_ts timestamp"


def request_volume(log: DataFrame, window: str = WINDOW) -> DataFrame:
    """Rows per event-time window and model version, and the largest event time among them."""
    return (
        log.groupBy(F.window("ts", window).alias("w"), "model_version")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("ts").alias("last_ts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version", "n_rows", "last_ts")
    )


def run_request_volume(stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Store each micro-batch's counts and return the closed windows' sums; resumable from the checkpoint."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: write_batch_once(request_volume(df), folders.output, batch_id))
    run_available(writer, folders.checkpoint)
    return closed_windows(read_batches(stream.sparkSession, folders.output, VOLUME), ["model_version"], "n_rows")


def stream_request_volume(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Closed hourly windows of request volume per model version, late rows included.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    return run_request_volume(table_stream(spark, tables_dir, "request_log"), stream_folders(spark, "request_volume", folder))
