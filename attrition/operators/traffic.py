"""Reports over the scoring request log.

The log holds retried copies (same request id and content, later
``logged_at``), rows arriving hours late, a probe account sending a large
share of all requests and rare junk text. Every report here is one or two
aggregations with partial (map-side) aggregation, so a hot customer or
client collapses inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.hashing import unit_interval
from attrition.functions.names import quote_id
from attrition.functions.parsing import is_blank

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def first_logged_copies(log: DataFrame, request_id: str = "request_id", logged_at: str = "logged_at") -> DataFrame:
    """One row per request id: its earliest logged copy, ``n_copies`` and ``first_logged_at``.

    The smallest struct led by ``logged_at`` picks the first copy with a
    partial aggregate, so retries collapse before the shuffle and a request
    id with many copies never gathers its rows in one place.
    """
    rest = [c for c in log.columns if c not in (request_id, logged_at)]
    first = F.min(F.struct(F.col(quote_id(logged_at)), *[F.col(quote_id(c)) for c in rest])).alias("__first")
    return (
        log.groupBy(quote_id(request_id))
        .agg(F.count(F.lit(1)).alias("n_copies"), first)
        .select(
            quote_id(request_id),
            "n_copies",
            F.col(f"__first.{quote_id(logged_at)}").alias("first_logged_at"),
            *[F.col(f"__first.{quote_id(c)}").alias(c) for c in log.columns if c != request_id],
        )
    )


def distinct_requests(log: DataFrame, logged_at: str = "logged_at") -> DataFrame:
    """The log without repeats: rows equal in every column but the time of logging are one request."""
    return log.drop(logged_at).distinct()


def latest_by_customer(log: DataFrame, columns: Sequence[str], key: str = "customerID", ts: str = "ts") -> DataFrame:
    """``key`` and ``columns`` of each customer's newest request; ties go to the largest values.

    The largest struct led by ``ts`` is found in each task before the shuffle,
    so a customer with very many requests sends one row per task.
    """
    newest = F.max(F.struct(F.col(quote_id(ts)), *[F.col(quote_id(c)) for c in columns if c != ts])).alias("__newest")
    named = log.where(F.col(quote_id(key)).isNotNull()).groupBy(quote_id(key)).agg(newest)
    return named.select(quote_id(key), *[F.col(f"__newest.{quote_id(c)}").alias(c) for c in columns])


def volume_by_hour(log: DataFrame) -> DataFrame:
    """Distinct requests, rows and distinct customers per UTC hour, model version and client."""
    return log.groupBy(utc_hour(F.col("ts")).alias("hour_start"), "model_version", "client").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customerID").alias("n_customers"),
    )


def late_arrivals(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Rows, rows logged more than ``lateness_seconds`` after the event, and the largest delay, per UTC day."""
    delay = (F.unix_micros(F.col("logged_at")) - F.unix_micros(F.col("ts"))).cast("double") / F.lit(1e6)
    return log.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(float(lateness_seconds))).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(quote_id(c))
    if isinstance(dtype, T.StringType):
        return col.isNull() | is_blank(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_rates_by_day(log: DataFrame, features: Sequence[str]) -> DataFrame:
    """Share of missing values (NULL, NaN, blank text) per UTC day and feature.

    One aggregate per day with a conditional count per feature, then a
    small unpivot of the per-day result.
    """
    per_day = log.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(_missing(log, c)).alias(f"m{i}") for i, c in enumerate(features)]
    )
    cells = [F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("n_missing")) for i, c in enumerate(features)]
    return per_day.select("day", "n_rows", F.inline(F.array(*cells))).withColumn(
        "missing_rate", F.col("n_missing") / F.col("n_rows")
    ).select("day", "feature", "n_rows", "n_missing", "missing_rate")


def approx_distinct_per_day(log: DataFrame, column: str = "customerID", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` per UTC day (standard error ``rsd``)."""
    return log.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(column, rsd).alias("n_customers"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_quantiles_per_day(log: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each feature per UTC day (rank error at most n / accuracy)."""
    cells = [F.struct(F.lit(c).alias("feature"), F.col(quote_id(c)).cast("double").alias("value")) for c in features]
    values = log.select(utc_day(F.col("ts")).alias("day"), F.inline(F.array(*cells))).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("day", "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "day", "feature", "n", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")
    )


def top_requesters(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct request ids, with their share of all requests."""
    pairs = log.filter(F.col("customerID").isNotNull()).select("customerID", "request_id").distinct()
    per_customer = pairs.groupBy("customerID").agg(F.count(F.lit(1)).alias("n_requests"))
    total = log.agg(F.count_distinct("request_id")).scalar()
    top = per_customer.orderBy(F.col("n_requests").desc(), F.col("customerID").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        # Over the k rows of the top list only.
        F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("customerID"))).cast("int"),
    )
    return ranked.select("rank", "customerID", "n_requests", (F.col("n_requests") / total.cast("double")).alias("share"))


def sample_by_key(df: DataFrame, key: str = "request_id", rate: float = 1.0, seed: int = 42) -> DataFrame:
    """Keep rows whose key hashes below ``rate``; all copies of a key go together.

    The decision depends only on the key and the seed, so batch and stream
    runs keep the same rows.
    """
    if rate >= 1.0:
        return df
    if rate <= 0.0:
        return df.filter(F.lit(False))
    return df.filter(unit_interval(F.col(quote_id(key)), seed) < F.lit(float(rate)))
