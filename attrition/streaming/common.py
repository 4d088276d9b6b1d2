"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from attrition.session import ensure_utc, run_folder
from attrition.sources.tables import table_path


@dataclass(frozen=True)
class StreamFolders:
    """Output table and checkpoint of one streaming job."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_folders(spark: SparkSession, job: str, folder: str | None = None) -> StreamFolders:
    """The given folder, from which a stream resumes, or a new one."""
    return StreamFolders(folder or run_folder(spark, job))


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream, with the schema of its current files.

    A table stored as a single file is streamed from its folder through a
    file-name filter; a table stored as a folder streams that folder, picking
    up files as they are added.
    """
    ensure_utc(spark)
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def run_available(writer: DataStreamWriter, checkpoint: str, output: str | None = None) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(output) if output else writer.start()
    query.awaitTermination()


def write_batch_once(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows below ``table``; a batch that was written whole is skipped.

    Every attempt has a folder of its own. What a stopped attempt left behind
    stays there unread, so a replay after a crash can always write.
    """
    if batch_id not in finished_batches(df.sparkSession, table):
        df.write.partitionBy(*partition_by).parquet(f"{table}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")


def finished_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The first finished attempt's folder of each batch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath().getParent().toString() for f in fs.globStatus(pattern) or []]
    return {int(f.split("batch_id=")[-1].split("/")[0]): f for f in sorted(folders, reverse=True)}


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str, before: float = float("inf")) -> DataFrame:
    """The rows of all finished batches below a batch id, with their ``batch_id``.

    ``schema`` is that of the rows; a batch without rows may have left no file
    that says it, and there may be no batch yet.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    full = T.StructType([*fields, T.StructField("batch_id", T.LongType())])
    folders = [folder for batch, folder in finished_batches(spark, table).items() if batch < before]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*folders).select(*full.names)


def closed_windows(counts: DataFrame, keys: list[str], count: str, lateness: str = "1 hour") -> DataFrame:
    """Add up the batches' partial counts and keep the windows that have closed.

    ``counts`` has ``window_start, window_end`` and ``last_ts``, the largest
    event time that its batch had seen. A window is closed when it ends at
    least ``lateness`` before the largest of them. Rows of closed windows
    count, too, whenever they arrive.
    """
    last = counts.agg(F.max("last_ts").alias("last"))  # one row
    closed = counts.join(F.broadcast(last), F.col("window_end") <= F.col("last") - F.expr(f"INTERVAL {lateness}"))
    return closed.groupBy("window_start", "window_end", *keys).agg(F.sum(count).alias(count))
