"""Streaming hourly feature histograms and replay-safe histogram upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drift as drift_ops
from attrition.operators.traffic import sample_by_key, utc_day
from attrition.plans.common import DRIFT_SETTINGS, load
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
HISTOGRAMS = "window_start timestamp, window_end timestamp, feature string, bin int, n bigint, last_ts timestamp"


def store_new_requests(batch: DataFrame, batch_id: int, features: list[dict], folders: StreamFolders) -> DataFrame:
    """Store a micro-batch's requests that no earlier batch has, and return them as stored.

    One row per request and feature, with the earliest time of logging in the
    batch. A retry has the event time of its first copy, so only the stored
    requests of the event days in the batch are read to find it, however late
    it comes.
    """
    spark, seen = batch.sparkSession, folders.table("requests")
    values = drift_ops.first_request_feature_values(batch, features).withColumn("day", utc_day(F.col("ts")))
    days = [r.day for r in values.select("day").distinct().collect()]
    known = read_batches(spark, seen, values.schema, before=batch_id).where(F.col("day").isin(days)).alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("feature", "request_id", "ts", "value")]
    write_batch_once(values.alias("new").join(known, same, "left_anti"), seen, batch_id, ("day",))
    return read_batches(spark, seen, values.schema, before=batch_id + 1).where(F.col("batch_id") == batch_id)


def count_batch(batch: DataFrame, batch_id: int, features: list[dict], folders: StreamFolders) -> None:
    """Store a micro-batch's new requests and their histogram."""
    written = store_new_requests(batch, batch_id, features, folders)
    last = batch.agg(F.max("ts")).first()[0]
    counts = drift_ops.window_histograms(written, WINDOW)
    write_batch_once(counts.withColumn("last_ts", F.lit(last).cast("timestamp")), folders.table("histograms"), batch_id)


def stored_histograms(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The histograms of all closed windows."""
    return closed_windows(read_batches(spark, folders.table("histograms"), HISTOGRAMS), ["feature", "bin"], "n")


def run_histograms(stream: DataFrame, features: list[dict], folders: StreamFolders, rate: float = 1.0, seed: int = 42) -> DataFrame:
    """Histograms of a request stream, sampled by id at ``rate``; resumable from the checkpoint."""
    sampled = sample_by_key(stream, "request_id", rate, seed)
    writer = sampled.writeStream.foreachBatch(lambda df, batch_id: count_batch(df, batch_id, features, folders))
    run_available(writer, folders.checkpoint)
    return stored_histograms(stream.sparkSession, folders)


def stream_window_histograms(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly histograms of the monitored features for all closed windows, late rows included.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    stream = table_stream(spark, tables_dir, "request_log")
    features = drift_ops.monitored_features(load(spark, tables_dir, DRIFT_SETTINGS), stream.columns)
    return run_histograms(stream, features, stream_folders(spark, "stream_histograms", folder))


def upsert_histograms(histograms: DataFrame, table: str) -> None:
    """Replace the stored rows of the batch's windows with ``histograms``.

    The table is partitioned by the UTC day of the window start and written
    with dynamic partition overwrite, so only the days present in the batch
    are replaced: replaying a batch leaves the table unchanged, and batches
    of whole days may arrive in any order.
    """
    keyed = histograms.withColumn("window_day", utc_day(F.col("window_start")))
    # Dynamic overwrite as a write option, so the session's setting is left alone.
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day").parquet(table)


def read_histograms(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("window_start", "window_end", "feature", "bin", "n")
