"""How many distinct customers were scored over the last days, from one small summary per day.

A day's summary is its number of rows and a HyperLogLog sketch of its customers,
16 KB however many there are. Sketches of several days are merged, so a customer
with requests on several of them counts once, and no period needs the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.traffic import utc_day
from attrition.plans.common import REQUEST_LOG
from attrition.streaming.common import StreamFolders, read_batches, run_available, stream_folders, table_stream, write_batch_once

# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
SUMMARIES = "day date, n_rows bigint, customers binary"
PERIODS = (7, 30)


def summarise_days(log: DataFrame, column: str = "customerID") -> DataFrame:
    """``day, n_rows, customers`` per UTC day of the rows' event time."""
    return log.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(column, SKETCH_BITS).alias("customers")
    )


def distinct_over_days(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Rows and distinct customers of the ``n_days`` days that end with each day.

    ``summaries`` can hold several rows for a day, as each load of new rows adds
    its own.
    """
    days = summaries.select("day").distinct()
    steps = F.array(*[
        F.struct(F.lit(n).cast("int").alias("n_days"), F.lit(back).alias("back")) for n in periods for back in range(n)
    ])
    spread = summaries.select("n_rows", "customers", "day", F.inline(steps)).select(
        F.date_add("day", F.col("back")).alias("day"), "n_days", "n_rows", "customers"
    )
    return spread.join(days, "day", "left_semi").groupBy("day", "n_days").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"),
    )


def add_new_rows(stream: DataFrame, folders: StreamFolders) -> DataFrame:
    """Summarise the rows that the stream has not delivered before; returns all stored summaries."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: write_batch_once(summarise_days(df), folders.table("summaries"), batch_id)
    )
    run_available(writer, folders.checkpoint)
    return read_batches(stream.sparkSession, folders.table("summaries"), SUMMARIES).drop("batch_id")


def distinct_customers_over_days(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 periods: Sequence[int] = PERIODS) -> DataFrame:
    """Estimated distinct customers of the last 7 and 30 days, for every day with requests.

    A call with the ``folder`` of an earlier one only reads what was logged since.
    """
    stream = table_stream(spark, tables_dir, REQUEST_LOG)
    return distinct_over_days(add_new_rows(stream, stream_folders(spark, "audience", folder)), periods)
