"""Session settings and the shared working folder used by jobs.

Jobs write their tables, models and streaming checkpoints below the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, object store or a shared mount).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "attrition"


def build_session(master: str | None = None, app_name: str = "attrition", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs expect.

    Event-time windows are computed in UTC and adaptive execution is on, so
    shuffle partition counts and skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and hour boundaries are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``.

    The setting is required; a checkpoint folder set on the session itself also counts.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_name(prefix: str) -> str:
    """A sortable, unique run name such as ``training-20260312T101500-1a2b3c4d``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_name: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/{APP_FOLDER}/{job}/{run_name or new_run_name(job)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def content_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the path, size and modification time of every file of the inputs (globs allowed).

    Used to recognise an earlier run over the same inputs (step caching).
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in fs.globStatus(hpath):
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                f = files.next()
                parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
