"""The continuous hourly drift monitor.

Each micro-batch adds its histogram to the histogram table under its batch id
(once; replays are skipped), then compares all closed windows and writes the
alert table for that batch. The latest alert snapshot is the monitor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drift as drift_ops
from attrition.operators.traffic import sample_by_key
from attrition.plans.common import DRIFT_SETTINGS, load
from attrition.streaming.common import StreamFolders, finished_batches, read_batches, run_available, stream_folders, table_stream, write_batch_once
from attrition.streaming.histograms import count_batch, stored_histograms

ALERTS = "window_start timestamp, feature string, distance double, threshold double, n_rows bigint"


def monitor_batch(batch: DataFrame, batch_id: int, settings: DataFrame, folders: StreamFolders, min_rows: int) -> None:
    """Count a micro-batch of the request log and write the alerts that now hold."""
    count_batch(batch, batch_id, drift_ops.monitored_features(settings, batch.columns), folders)
    stored = stored_histograms(batch.sparkSession, folders)
    alerts = drift_ops.drift_alerts(drift_ops.drift_over_windows(stored), settings, min_rows)
    write_batch_once(alerts, folders.table("alerts"), batch_id)


def latest_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    alerts = read_batches(spark, folders.table("alerts"), ALERTS)
    last = max(finished_batches(spark, folders.table("alerts")), default=-1)
    return alerts.filter(F.col("batch_id") == last).drop("batch_id")


def run_monitor(stream: DataFrame, settings: DataFrame, folders: StreamFolders, min_rows: int = 0,
                rate: float = 1.0, seed: int = 42) -> DataFrame:
    """Sample, window, compare and alert; returns the latest alert snapshot."""
    sampled = sample_by_key(stream, "request_id", rate, seed)
    writer = sampled.writeStream.foreachBatch(
        lambda df, batch_id: monitor_batch(df, batch_id, settings, folders, min_rows)
    )
    run_available(writer, folders.checkpoint)
    return latest_alerts(stream.sparkSession, folders)


def drift_monitor_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly drift alerts over closed windows of the request stream.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    return run_monitor(
        table_stream(spark, tables_dir, "request_log"),
        load(spark, tables_dir, DRIFT_SETTINGS),
        stream_folders(spark, "drift_monitor", folder),
    )
