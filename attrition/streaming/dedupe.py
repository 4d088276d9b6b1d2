"""Streaming removal of retried request copies.

Each micro-batch keeps the earliest logged copy of every request id it
holds, then drops ids already written by earlier batches (a semi-join of the
stored ids against the batch's ids, followed by an anti-join). Adaptive
execution broadcasts the batch's ids when they are small and shuffles both
sides otherwise; a first batch over a large backlog is not small. With the log read in ``logged_at`` order, the copy kept is the
first logged one overall.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from attrition.operators.traffic import first_logged_copies
from attrition.streaming.common import (
    StreamFolders,
    finished_batches,
    read_batches,
    run_available,
    stream_folders,
    table_stream,
    write_batch_once,
)


def dedupe_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    spark = batch.sparkSession
    if batch_id in finished_batches(spark, table):
        return
    columns = batch.columns
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = first_logged_copies(batch).select(*columns)
        ids = batch.select("request_id").distinct()
        stored = read_batches(spark, table, batch.schema, before=batch_id)
        seen = stored.join(ids, "request_id", "left_semi").select("request_id").distinct()
        write_batch_once(first.join(seen, "request_id", "left_anti").select(*columns), table, batch_id)
    finally:
        batch.unpersist()


def run_dedupe(stream: DataFrame, folders: StreamFolders) -> DataFrame:
    table = folders.output
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: dedupe_batch(df, batch_id, table))
    run_available(writer, folders.checkpoint)
    return read_batches(stream.sparkSession, table, stream.schema).drop("batch_id")


REPORT_COLUMNS = ["request_id", "ts", "logged_at", "model_version", "client", "customerID", "tenure", "MonthlyCharges"]


def dedupe_request_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The first logged copy of every request, from the log as a stream.

    The deduplicated log keeps every column; the result shows the request's
    identity, timing, caller and the monitored features.
    """
    deduped = run_dedupe(table_stream(spark, tables_dir, "request_log"), stream_folders(spark, "dedupe_stream", folder))
    return deduped.select(*REPORT_COLUMNS)
