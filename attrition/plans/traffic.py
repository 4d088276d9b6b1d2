"""Reports over the scoring request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import traffic as ops
from attrition.plans.common import REQUEST_LOG, job_folder, load, write_table

# Feature columns sent with each scoring request, in log order.
REQUEST_FEATURES = [
    "SeniorCitizen", "Partner", "Dependents", "PhoneService", "InternetService", "StreamingTV", "Contract",
    "PaperlessBilling", "PaymentMethod", "Region", "tenure", "MonthlyCharges", "TotalCharges",
]

MONITORED = ["MonthlyCharges", "tenure"]

DEFAULT_SAMPLE_RATE = 1.0
SAMPLE_SEED = 42


def dedupe_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id, its first logged copy; writes the deduplicated log."""
    first = ops.first_logged_copies(load(spark, tables_dir, REQUEST_LOG))
    written = write_table(first, f"{job_folder(spark, 'dedupe_request_log')}/deduplicated")
    return written.select(
        "request_id", "n_copies", "first_logged_at", "ts", "model_version", "client", "customerID", "tenure",
        "MonthlyCharges",
    )


def request_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests, log rows and distinct customers per event hour, model version and client."""
    return ops.volume_by_hour(load(spark, tables_dir, REQUEST_LOG))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, rows logged more than an hour late and the largest delay."""
    return ops.late_arrivals(load(spark, tables_dir, REQUEST_LOG))


def request_null_rates_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per feature and event day."""
    return ops.null_rates_by_day(load(spark, tables_dir, REQUEST_LOG), REQUEST_FEATURES)


def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per event day (HyperLogLog++, 1% standard error)."""
    return ops.approx_distinct_per_day(load(spark, tables_dir, REQUEST_LOG))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the monitored features per event day."""
    return ops.approx_quantiles_per_day(load(spark, tables_dir, REQUEST_LOG), MONITORED)


def top_requesting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers sending the most distinct requests."""
    return ops.top_requesters(load(spark, tables_dir, REQUEST_LOG), 20)


def sample_requests(spark: SparkSession, tables_dir: str, rate: float = DEFAULT_SAMPLE_RATE,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable share of requests, decided per request id."""
    return ops.sample_by_key(load(spark, tables_dir, REQUEST_LOG), "request_id", rate, seed).select(
        "request_id", "ts", "customerID", "tenure", "MonthlyCharges"
    )


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "dedupe_request_log", "request_volume_by_hour", "late_arrival_report", "request_null_rates_by_day",
    "approx_distinct_customers_per_day", "approx_feature_quantiles", "top_requesting_customers",
    "sample_requests",
)
