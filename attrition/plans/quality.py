"""How well the churn model does after training: by customer segment, and on served traffic.

Scoring traffic is joined with what is known by now about the customers. Retries
count once, and only customers of the test split have an outcome here, because
the model has seen the labels of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drift as drift_ops
from attrition.operators import metrics as metric_ops
from attrition.operators.model import load_model, score
from attrition.operators.roles import DEFAULT_ROLES
from attrition.operators.traffic import distinct_requests, utc_day
from attrition.plans.common import REQUEST_LOG, job_folder, load, write_table
from attrition.plans.scoring import published_model_folder
from attrition.plans.training import completed_run


def quality_by_segment(scored: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """Class-1 metrics for every value of every one of ``columns``.

    ``scored`` has ``label`` and ``probability``. All segments are measured in
    the same passes. Values are compared exactly as text; NULL is a value.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    rows = metric_ops.predict_label(scored, "probability", threshold).select(
        "label", "probability", "pred", F.inline(F.array(*cells))
    )
    by = ["column_name", "value"]
    churned, called = F.col("label") == 1, F.col("pred") == 1
    right = F.count_if(churned & called)
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(churned).alias("n_churn"),
        F.avg("probability").alias("mean_probability"),
        metric_ops.ratio(right, F.count_if(called)).alias("precision"),
        metric_ops.ratio(right, F.count_if(churned)).alias("recall"),
    )
    auc = metric_ops.roc_auc(rows, "label", "probability", by).select(
        F.col("column_name").alias("c"), F.col("value").alias("v"), "auc"
    )
    same = (F.col("column_name") == F.col("c")) & F.col("value").eqNullSafe(F.col("v"))
    return counts.join(auc, same).drop("c", "v")


def model_quality_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model's quality on every customer segment of the test split."""
    run = completed_run(spark, tables_dir)
    pipeline, pre = load_model(spark, run.model_path)
    test = spark.read.parquet(f"{run.folder}/assigned").where(F.col("split") == "test")
    scored = score(pipeline, test, ["label", *pre.categorical_columns])
    written = write_table(scored, f"{job_folder(spark, 'quality_by_segment')}/scored")
    return quality_by_segment(written, pre.categorical_columns)


def served_requests(spark: SparkSession, tables_dir: str, model_folder: str, customers: DataFrame | None = None) -> DataFrame:
    """``day, customerID, probability, n``: distinct requests with the served model's probability, counted.

    Requests of one customer with the same features on a day share a row, so a
    customer that sends a tenth of all traffic has few. With ``customers``,
    a table of distinct ids, the requests of all others are counted with a NULL
    probability: scoring is the dearest step, and most traffic has no outcome to compare with.
    """
    pipeline, _ = load_model(spark, model_folder)
    requests = distinct_requests(load(spark, tables_dir, REQUEST_LOG))
    by = [utc_day(F.col("ts")).alias("day"), F.col(DEFAULT_ROLES.id)]
    n = F.count(F.lit(1)).alias("n")
    if customers is None:
        return score(pipeline, requests, ["ts", DEFAULT_ROLES.id]).groupBy(*by, "probability").agg(n)
    wanted = score(pipeline, requests.join(customers, DEFAULT_ROLES.id, "left_semi"), ["ts", DEFAULT_ROLES.id])
    others = requests.groupBy(*by).agg(n).join(customers, DEFAULT_ROLES.id, "left_anti")
    return wanted.groupBy(*by, "probability").agg(n).unionByName(others.withColumn("probability", F.lit(None).cast("double")))


def quality_by_day(requests: DataFrame, outcomes: DataFrame, key: str = "customerID") -> DataFrame:
    """Probabilities of served requests against the outcomes known by now, per day.

    ``requests`` are ``day, key, probability, n``; ``outcomes`` hold the
    ``label`` of each ``key`` once. Requests without an outcome only count in
    ``n_requests``.
    """
    joined = requests.join(outcomes.select(key, "label"), key, "left")
    known = F.when(F.col("label").isNotNull(), F.col("n")).otherwise(0)
    days = joined.groupBy("day").agg(
        F.sum("n").alias("n_requests"),
        F.sum(known).alias("n_labelled"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("n_churn"),
        F.sum(known * F.col("probability")).alias("total"),
    )
    auc = metric_ops.roc_auc(joined.where(F.col("label").isNotNull()), "label", "probability", ["day"], "n")
    labelled = F.when(F.col("n_labelled") > 0, F.col("n_labelled"))
    return days.join(auc.select("day", "auc"), "day", "left").select(
        "day", "n_requests", "n_labelled", "n_churn", (F.col("total") / labelled).alias("mean_probability"),
        (F.col("n_churn") / labelled).alias("churn_rate"), "auc",
    )


def served_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served churn probabilities against known outcomes, per event day."""
    folder = job_folder(spark, "served_quality")
    model = published_model_folder(spark, tables_dir)
    assigned = spark.read.parquet(f"{completed_run(spark, tables_dir).folder}/assigned")
    outcomes = write_table(assigned.where(F.col("split") == "test").select(DEFAULT_ROLES.id, "label"), f"{folder}/outcomes")
    served = served_requests(spark, tables_dir, model, outcomes.select(DEFAULT_ROLES.id))
    return quality_by_day(write_table(served, f"{folder}/requests"), outcomes)


def prediction_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Distance of each day's served probabilities from a stored ``baseline`` histogram (``bin, n``)."""
    bins = requests.withColumn("__bin", drift_ops.probability_bin(F.col("probability")))
    days = bins.groupBy("day", F.col("__bin").alias("bin")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("probability")).alias("total")
    )
    feature = F.lit("probability").alias("feature")
    distance = drift_ops.distance_to_baseline(baseline.select("*", feature), days.select("*", feature), ["day", "feature"])
    means = days.groupBy("day").agg((F.sum("total") / F.sum("n")).alias("mean_probability"))
    return distance.join(means, "day").select(
        "day", F.col("n_rows").alias("n_requests"), baseline.agg(F.sum("n")).scalar().alias("n_baseline"),
        "mean_probability", "distance",
    )


def prediction_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event day's served churn probabilities against those of the test customers, stored with the model."""
    model = published_model_folder(spark, tables_dir)
    served = write_table(served_requests(spark, tables_dir, model), f"{job_folder(spark, 'prediction_drift')}/requests")
    return prediction_drift(served, spark.read.parquet(f"{model}/baseline"))


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = ("model_quality_by_segment", "served_quality_by_day", "prediction_drift_by_day")
