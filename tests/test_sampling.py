"""Repeatable request sampling, decided per request id, equal on a batch and a stream."""

import math

from pyspark.sql import functions as F

from attrition.operators.traffic import sample_by_key
from attrition.plans.common import load
from attrition.streaming.common import StreamFolders, run_available, table_stream
from tests.support import tables


def test_share_and_copies(spark):
    log = load(spark, tables("sf0.01"), "request_log")
    n_ids = log.select("request_id").distinct().count()
    kept = sample_by_key(log, rate=0.3, seed=42)
    kept_ids = kept.select("request_id").distinct().count()
    assert abs(kept_ids / n_ids - 0.3) <= 4 * math.sqrt(0.3 * 0.7 / n_ids)
    # All copies of a kept id are kept.
    copies = log.join(kept.select("request_id").distinct(), "request_id", "left_semi").count()
    assert copies == kept.count()
    assert sample_by_key(log, rate=0.0).count() == 0
    assert sample_by_key(log, rate=1.0).count() == log.count()


def test_stream_keeps_the_same_rows(spark, tmp_path):
    folder = tables("sf0.01")
    folders = StreamFolders(str(tmp_path / "sample"))
    stream = sample_by_key(table_stream(spark, folder, "request_log"), rate=0.3, seed=42)
    run_available(stream.writeStream.format("parquet"), folders.checkpoint, folders.output)
    streamed = spark.read.parquet(folders.output).select("request_id", "logged_at")
    batch = sample_by_key(load(spark, folder, "request_log"), rate=0.3, seed=42).select("request_id", "logged_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.agg(F.count("*")).first()[0] > 0
