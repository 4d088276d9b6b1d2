"""Batch scoring of the drifted export with the published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics as metric_ops
from attrition.operators import roles as role_ops
from attrition.operators.model import churn_probability, in_even_partitions, load_model, save_model, score
from attrition.plans.common import ACCOUNTS, DRIFTED, job_folder, load, write_table
from attrition.plans.training import (
    CONFIGURED_AUC_THRESHOLD,
    new_run,
    published_models,
    run_training_job,
)
from attrition.session import content_fingerprint
from attrition.sources.tables import table_path, with_file_position


def published_model_folder(spark: SparkSession, tables_dir: str) -> str:
    """The latest model published for this labelled export, training one if needed.

    Training runs with the configured gate; if the model fails it, nothing
    is published and scoring stops.
    """
    source = content_fingerprint(spark, table_path(tables_dir, ACCOUNTS))
    models = published_models(spark, source)
    if not models:
        run_training_job(spark, tables_dir, CONFIGURED_AUC_THRESHOLD)
        models = published_models(spark, source)
    if not models:
        raise RuntimeError("no model passed the quality gate; nothing to score with")
    return models[-1]


def drifted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    drifted = load(spark, tables_dir, DRIFTED)
    role_ops.assert_required(role_ops.scoring_requirements(drifted.schema), "scoring")
    return with_file_position(drifted)


def score_drifted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drifted row scored by the published model; written as a table."""
    pipeline, _ = load_model(spark, published_model_folder(spark, tables_dir))
    rows = in_even_partitions(drifted_rows(spark, tables_dir))
    scored = score(pipeline, rows, ["row_number", "customerID"])
    return write_table(scored, f"{job_folder(spark, 'score_drifted')}/scored")


def score_drifted_standin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drifted row scored by the fixed stand-in formula."""
    rows = drifted_rows(spark, tables_dir).select("row_number", "customerID", metric_ops.standin_score())
    return metric_ops.predict_label(rows)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model, reload its saved copy and compare both copies' scores on the drifted rows."""
    run, in_memory = new_run(spark, tables_dir)
    reloaded, _ = load_model(spark, run.model_path)
    rows = drifted_rows(spark, tables_dir)
    first = in_memory.transform(rows).select(*rows.columns, churn_probability(None).alias("__p1"))
    both = reloaded.transform(first).select("__p1", churn_probability(None).alias("__p2"))
    return both.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("__p1") == F.col("__p2")).alias("n_equal"),
        F.coalesce(F.max(F.abs(F.col("__p1") - F.col("__p2"))), F.lit(0.0)).alias("max_abs_diff"),
    )


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "score_drifted_accounts", "score_drifted_standin", "model_roundtrip",
)
