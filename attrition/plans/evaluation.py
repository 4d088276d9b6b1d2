"""Metric jobs over the clean set scored by the fixed stand-in model.

The stand-in score is a fixed formula of contract type, tenure and bill, so
these jobs check the metric and gate logic exactly, independent of any
trained learner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics as metric_ops
from attrition.operators.model import BoostingParams
from attrition.plans.accounts import clean_set
from attrition.plans.training import (
    CONFIGURED_AUC_THRESHOLD,
    DEFAULT_AUC_THRESHOLD,
    record_run,
    run_rows,
)
from attrition.session import new_run_name

STANDIN_RUN = "standin-run"


def standin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_set(spark, tables_dir)
    scored = clean.select("customerID", metric_ops.standin_score(), "label")
    return metric_ops.predict_label(scored).select("customerID", "score", "pred", "label")


def predict_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean customer with the stand-in score and the class it implies at 0.5."""
    return standin_rows(spark, tables_dir)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of the stand-in predictions."""
    return metric_ops.confusion_counts(standin_rows(spark, tables_dir))


def _rates(spark, tables_dir):
    return metric_ops.rates(metric_ops.confusion_counts(standin_rows(spark, tables_dir)))


def accuracy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stand-in predictions equal to the label."""
    return _rates(spark, tables_dir).select("accuracy")


def precision_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of the stand-in predictions for the churn class."""
    return _rates(spark, tables_dir).select("precision")


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of the stand-in predictions for the churn class."""
    return _rates(spark, tables_dir).select("recall")


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of the stand-in predictions for the churn class."""
    return _rates(spark, tables_dir).select("f1")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score."""
    return metric_ops.roc_auc(standin_rows(spark, tables_dir))


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact ROC curve of the stand-in score, one point per distinct score."""
    return metric_ops.roc_curve(standin_rows(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate at the configured (0.70) and default (0.85) thresholds for the stand-in score."""
    rows = standin_rows(spark, tables_dir)
    auc = metric_ops.roc_auc(rows).select("auc")
    f1 = metric_ops.rates(metric_ops.confusion_counts(rows)).select("f1")
    both = auc.select("auc", f1.scalar().alias("f1"))
    thresholds = F.array(F.lit(CONFIGURED_AUC_THRESHOLD), F.lit(DEFAULT_AUC_THRESHOLD))
    return both.select(F.explode(thresholds).alias("auc_threshold"), "auc", "f1").withColumn(
        "approved", metric_ops.quality_gate(F.col("auc"), F.col("auc_threshold"))
    )


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in run as long-format rows, appended to the run table."""
    rows = standin_rows(spark, tables_dir)
    rates = metric_ops.rates(metric_ops.confusion_counts(rows)).first()
    auc = metric_ops.roc_auc(rows).first()["auc"]
    metrics = {
        "accuracy": rates["accuracy"],
        "precision": rates["precision"],
        "recall": rates["recall"],
        "f1_score": rates["f1"],
        "auc": auc,
    }
    return record_run(spark, run_rows(STANDIN_RUN, BoostingParams(), metrics), new_run_name(STANDIN_RUN))


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "predict_label", "confusion_counts", "accuracy_score", "precision_score", "recall_score", "f1_score",
    "roc_auc", "roc_curve_points", "quality_gate", "run_metrics",
)
