"""Drift jobs: between exports, over traffic windows, and against training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drift as ops
from attrition.operators.roles import DEFAULT_ROLES
from attrition.operators.significance import drift_significance
from attrition.operators.traffic import utc_day
from attrition.plans.common import ACCOUNTS, DRIFT_SETTINGS, DRIFTED, REQUEST_LOG, job_folder, load, write_table

HOURLY = "1 hour"
DAILY = "1 day"
EXPORT_THRESHOLD = 0.3
MONITORED = ["MonthlyCharges", "tenure"]


def _settings(spark, tables_dir) -> tuple[DataFrame, list[dict]]:
    settings = load(spark, tables_dir, DRIFT_SETTINGS)
    return settings, ops.monitored_features(settings, load(spark, tables_dir, REQUEST_LOG).columns)


def request_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per monitored feature, retries counted once, binned with the settings' ranges."""
    _, features = _settings(spark, tables_dir)
    return ops.request_feature_values(load(spark, tables_dir, REQUEST_LOG), features)


def traffic_histograms(spark: SparkSession, tables_dir: str, interval: str = HOURLY) -> DataFrame:
    return ops.window_histograms(request_values(spark, tables_dir), interval)


def window_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly histograms of the monitored features in scoring traffic."""
    return traffic_histograms(spark, tables_dir, HOURLY)


def drift_over_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each hourly window from all earlier traffic."""
    return ops.drift_over_windows(traffic_histograms(spark, tables_dir, HOURLY))


def alerts(spark: SparkSession, tables_dir: str, interval: str, min_rows: int = 0) -> DataFrame:
    settings, _ = _settings(spark, tables_dir)
    return ops.drift_alerts(ops.drift_over_windows(traffic_histograms(spark, tables_dir, interval)), settings, min_rows)


def drift_alerts(spark: SparkSession, tables_dir: str, min_rows: int = 0) -> DataFrame:
    """Hourly windows whose drift from earlier traffic is above the feature's threshold."""
    return alerts(spark, tables_dir, HOURLY, min_rows)


def daily_drift_alerts(spark: SparkSession, tables_dir: str, min_rows: int = 0) -> DataFrame:
    """Daily windows whose drift from all earlier days is above the feature's threshold."""
    return alerts(spark, tables_dir, DAILY, min_rows)


def drift_alert_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly drift with the probability that unchanged traffic of the same size looks as drifted."""
    settings, _ = _settings(spark, tables_dir)
    hist = write_table(traffic_histograms(spark, tables_dir, HOURLY), f"{job_folder(spark, 'drift-significance')}/histograms")
    return drift_significance(ops.drift_over_windows(hist), hist, settings)


def _baseline_histogram(spark, tables_dir, features) -> DataFrame:
    acc = load(spark, tables_dir, ACCOUNTS)
    return ops.feature_values(acc, features).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))


def drift_vs_training_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day of traffic against the training export's distribution, per feature."""
    settings, features = _settings(spark, tables_dir)
    days = request_values(spark, tables_dir).groupBy(utc_day(F.col("ts")).alias("day"), "feature", "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    dist = ops.distance_to_baseline(_baseline_histogram(spark, tables_dir, features), days, ["day", "feature"])
    return dist.join(settings.select("feature", "threshold"), "feature").select(
        "day", "feature", "n_rows", "distance", (F.col("distance") > F.col("threshold")).alias("skewed")
    )


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All traffic against the training export, per feature."""
    settings, features = _settings(spark, tables_dir)
    acc = load(spark, tables_dir, ACCOUNTS)
    base = ops.feature_values(acc, features).select("feature", "bin")
    serving = request_values(spark, tables_dir).select("feature", "bin")
    dist = ops.distance_between(base, serving, ["feature"])
    return dist.join(settings.select("feature", "threshold"), "feature").select(
        "feature",
        "n_baseline",
        F.col("n_current").alias("n_serving"),
        "distance",
        (F.col("distance") > F.col("threshold")).alias("skewed"),
    )


def drift_between_exports(spark: SparkSession, tables_dir: str, threshold: float = EXPORT_THRESHOLD) -> DataFrame:
    """Distance of the drifted export from the labelled one, ranges from the labelled export."""
    acc = load(spark, tables_dir, ACCOUNTS)
    cur = load(spark, tables_dir, DRIFTED)
    aggs = []
    for i, f in enumerate(MONITORED):
        x = F.col(f).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    ranges = acc.agg(*aggs).first()
    features = [{"feature": f, "lo": ranges[f"lo{i}"], "hi": ranges[f"hi{i}"]} for i, f in enumerate(MONITORED)]
    dist = ops.distance_between(
        ops.feature_values(acc, features).select("feature", "bin"),
        ops.feature_values(cur, features).select("feature", "bin"),
        ["feature"],
    )
    lo = F.create_map(*[x for f in features for x in (F.lit(f["feature"]), F.lit(f["lo"]))])
    hi = F.create_map(*[x for f in features for x in (F.lit(f["feature"]), F.lit(f["hi"]))])
    return dist.select(
        "feature",
        lo[F.col("feature")].cast("double").alias("lo"),
        hi[F.col("feature")].cast("double").alias("hi"),
        "n_baseline",
        "n_current",
        "distance",
        (F.col("distance") > F.lit(threshold)).alias("alert"),
    )


def categorical_drift_between_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the exports' value distributions for every categorical column."""
    acc = load(spark, tables_dir, ACCOUNTS)
    cur = load(spark, tables_dir, DRIFTED)
    columns = DEFAULT_ROLES.categorical(cur.columns)

    def long(df):
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        return df.select(F.inline(F.array(*cells)))

    dist = ops.distance_between(long(acc), long(cur), ["column_name"], value="value")
    return dist.select("column_name", "n_values", "n_new", "distance")


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "drift_between_exports", "window_histograms", "drift_over_windows", "drift_alerts", "daily_drift_alerts",
    "drift_vs_training_baseline", "training_serving_skew", "categorical_drift_between_exports", "drift_alert_significance",
)
