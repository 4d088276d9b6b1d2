"""Parquet tables kept as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Files whose offsets are sent to every task; at a few hundred bytes each, some 30 MB.
BROADCAST_FILES = 100_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_file_position(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in its input, over all files in path order.

    Uses Parquet's ``_metadata.row_index``; per-file row counts (one row per file)
    give each file's offset, so no task ever sees more than its own split.
    The offsets table has one row per file. It is broadcast for up to
    ``BROADCAST_FILES`` files, so the rows themselves are not shuffled. ``df``
    must come straight from a Parquet scan.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row_index"),
    )
    files = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    order = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        "__file", F.coalesce(F.sum("__rows").over(order), F.lit(0)).alias("__offset")
    )
    if len(df.inputFiles()) <= BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (
        located.join(offsets, "__file")
        .withColumn(name, F.col("__offset") + F.col("__row_index") + F.lit(1))
        .drop("__file", "__row_index", "__offset")
    )
