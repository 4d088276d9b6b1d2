"""Jobs on the labelled and drifted customer exports: checks, cleaning, profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.parsing import coerce_number, encode_label
from attrition.operators import cleaning, roles as role_ops
from attrition.operators.roles import DEFAULT_ROLES
from attrition.plans.common import ACCOUNTS, DRIFTED, job_folder, load, write_table


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence and usable type of the columns training and scoring need."""
    acc = load(spark, tables_dir, ACCOUNTS)
    drifted = load(spark, tables_dir, DRIFTED)
    rows = role_ops.training_requirements(acc.schema) + role_ops.scoring_requirements(drifted.schema)
    return role_ops.check_columns(spark, rows)


def clean_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean training set of the labelled export (lazy, one shuffle)."""
    return cleaning.clean_accounts(load(spark, tables_dir, ACCOUNTS))


def clean_and_quarantine(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean set and the quarantine of left-out rows below ``folder``.

    Both come from one classification of the distinct rows, which is kept
    for the two writes.
    """
    classified = cleaning.classify_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = write_table(cleaning.finish_clean(cleaning.kept_rows(classified)), f"{folder}/clean")
        quarantine = write_table(cleaning.left_out_rows(classified), f"{folder}/quarantine")
    finally:
        classified.unpersist()
    return clean, quarantine


def clean_training_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the labelled export, writing the clean set and the quarantine."""
    clean, _ = clean_and_quarantine(load(spark, tables_dir, ACCOUNTS), job_folder(spark, "clean_accounts"))
    return clean


def quarantine_invalid_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows left out of the clean set, with reason and copy count."""
    return cleaning.left_out_rows(cleaning.classify_rows(load(spark, tables_dir, ACCOUNTS))).select(
        "customerID", "Churn", "reason", "n_copies"
    )


def coerce_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its billed total parsed as a number (0.0 when not plain)."""
    acc = load(spark, tables_dir, ACCOUNTS)
    return acc.select("customerID", "TotalCharges", coerce_number(F.col("TotalCharges")).alias("total_charges"))


def encode_churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its integer churn label (NULL for unexpected text)."""
    acc = load(spark, tables_dir, ACCOUNTS)
    return acc.select("customerID", "Churn", encode_label(F.col("Churn")).alias("label"))


def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and positions of every column of the labelled export."""
    return role_ops.column_roles(spark, load(spark, tables_dir, ACCOUNTS), DEFAULT_ROLES)


def accounts_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, NaNs and distinct values per column of both exports."""
    return cleaning.column_profile(load(spark, tables_dir, ACCOUNTS), ACCOUNTS).unionByName(
        cleaning.column_profile(load(spark, tables_dir, DRIFTED), DRIFTED)
    )


def duplicate_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring more than once: exact repeats versus conflicting re-exports."""
    return cleaning.duplicate_ids(load(spark, tables_dir, ACCOUNTS))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each class in the clean set."""
    counts = clean_set(spark, tables_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class: a window over the whole (tiny) aggregate is cheap.
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def churn_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of the clean set per value of every categorical column."""
    clean = clean_set(spark, tables_dir)
    columns = DEFAULT_ROLES.categorical([c for c in clean.columns if c not in ("total_charges", "label")])
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value"))
        for c in columns
    ]
    long = clean.select("label", F.inline(F.array(*cells)))
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_churn")
    ).withColumn("churn_rate", F.col("n_churn") / F.col("n_rows"))


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "check_required_columns", "clean_training_accounts", "quarantine_invalid_accounts",
    "coerce_total_charges", "encode_churn_label", "select_feature_columns", "accounts_quality_profile",
    "duplicate_customer_report", "label_balance", "churn_rate_by_category",
)
