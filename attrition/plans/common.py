"""Helpers shared by the jobs: table loading and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.session import ensure_utc, run_folder
from attrition.sources.tables import read_table

ACCOUNTS = "accounts"
DRIFTED = "accounts_drifted"
REQUEST_LOG = "request_log"
DRIFT_SETTINGS = "drift_settings"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading the written copy back cuts the lineage, so later steps neither
    recompute the plan nor depend on executors that held its shuffle files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
