"""Continuous scoring of incoming requests with the published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators.model import load_model, score
from attrition.plans.scoring import published_model_folder
from attrition.streaming.common import StreamFolders, stream_folders, run_available, table_stream

LOG_COLUMNS = ["request_id", "ts", "logged_at", "model_version", "customerID"]


def run_scoring(stream: DataFrame, model_folder: str, folders: StreamFolders) -> DataFrame:
    """Score every request row and append it to the scored log (stateless, no shuffle)."""
    pipeline, _ = load_model(stream.sparkSession, model_folder)
    scored = score(pipeline, stream, LOG_COLUMNS)
    run_available(scored.writeStream.outputMode("append").format("parquet"), folders.checkpoint, folders.output)
    return stream.sparkSession.read.parquet(folders.output)


def score_request_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every logged request scored with the published model, written to the scored log."""
    model = published_model_folder(spark, tables_dir)
    return run_scoring(table_stream(spark, tables_dir, "request_log"), model, stream_folders(spark, "score_stream", folder))
