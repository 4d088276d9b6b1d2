"""The recurring drift monitor: one run per interval over the requests logged since the run before.

The log is read as a stream in the order of logging. Each request counts in the
run that covers its first copy, however old its event time is. A run is
finished once the log has gone past its time; it is then added to the run table
once, with its alerts in a table of their own, and never changes again. How the
log is cut into batches, stops and restarts make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attrition.operators import drift as drift_ops
from attrition.plans.common import DRIFT_SETTINGS, REQUEST_LOG, load
from attrition.streaming.common import StreamFolders, read_batches, run_available, stream_folders, table_stream, write_batch_once
from attrition.streaming.histograms import store_new_requests

MICROS_PER_HOUR = 3_600_000_000
COUNTS = "run_at timestamp, feature string, bin int, n bigint"
CLOCK = "logged_at timestamp"
RUNS = "run_at timestamp, feature string, n_rows bigint, n_history bigint, distance double, alert boolean"


def covering_run(logged_at: F.Column, interval: int = 1, offset: int = 0) -> F.Column:
    """The time of the run that covers a row: the first one after it was logged.

    Runs take place every ``interval`` hours, counted from ``offset`` hours past
    the epoch's midnight (UTC).
    """
    at, step = F.unix_micros(logged_at), F.lit(interval * MICROS_PER_HOUR)
    return F.timestamp_micros(at - F.pmod(at - F.lit(offset * MICROS_PER_HOUR), step) + step)


def monitor_interval(batch: DataFrame, batch_id: int, settings: DataFrame, folders: StreamFolders, interval: int,
                     offset: int) -> None:
    """Count a micro-batch of the log by run, then add the runs that it finished to the run table."""
    spark = batch.sparkSession
    new = store_new_requests(batch, batch_id, drift_ops.monitored_features(settings, batch.columns), folders)
    run_at = covering_run(F.col("logged_at"), interval, offset).alias("run_at")
    counts = new.groupBy(run_at, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    write_batch_once(counts, folders.table("counts"), batch_id)
    write_batch_once(batch.agg(F.max("logged_at").alias("logged_at")), folders.table("clock"), batch_id)

    now = read_batches(spark, folders.table("clock"), CLOCK, before=batch_id + 1).agg(F.max("logged_at")).scalar()
    done = read_batches(spark, folders.table("runs"), RUNS, before=batch_id).agg(F.max("run_at")).scalar()
    stored = read_batches(spark, folders.table("counts"), COUNTS, before=batch_id + 1).where(F.col("run_at") <= now)
    runs = compare_runs(stored, settings).where(done.isNull() | (F.col("run_at") > done))
    write_batch_once(runs, folders.table("runs"), batch_id)
    written = read_batches(spark, folders.table("runs"), RUNS, before=batch_id + 1)
    alerts = written.where((F.col("batch_id") == batch_id) & F.col("alert")).drop("batch_id")
    write_batch_once(alerts, folders.table("alerts"), batch_id)


def compare_runs(counts: DataFrame, settings: DataFrame) -> DataFrame:
    """Each run's histogram against that of all earlier runs; the first run of a feature has no distance."""
    hist = counts.groupBy(F.col("run_at").alias("window_start"), "feature", "bin").agg(F.sum("n").alias("n"))
    thresholds = settings.select("feature", "threshold").dropDuplicates(["feature"])
    return drift_ops.drift_over_windows(hist, first=True).join(thresholds, "feature").select(
        F.col("window_start").alias("run_at"), "feature", "n_rows", "n_history", "distance",
        F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)).alias("alert"),
    )


def scheduled_monitor(stream: DataFrame, settings: DataFrame, folders: StreamFolders, interval: int = 1,
                      offset: int = 0) -> DataStreamWriter:
    """The monitor as a stream writer.

    Start it with a ``processingTime`` trigger to keep it running, or with
    ``run_available`` to finish what is due and stop; either resumes after the
    last finished batch of the checkpoint.
    """
    return stream.writeStream.foreachBatch(
        lambda df, batch_id: monitor_interval(df, batch_id, settings, folders, interval, offset)
    )


def scheduled_drift_monitor(spark: SparkSession, tables_dir: str, folder: str | None = None, interval: int = 1) -> DataFrame:
    """Every finished run of the recurring monitor over the request log.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    folders = stream_folders(spark, "scheduled_monitor", folder)
    stream = table_stream(spark, tables_dir, REQUEST_LOG)
    run_available(scheduled_monitor(stream, load(spark, tables_dir, DRIFT_SETTINGS), folders, interval), folders.checkpoint)
    return read_batches(spark, folders.table("runs"), RUNS).drop("batch_id")
