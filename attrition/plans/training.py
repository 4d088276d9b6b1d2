"""Train, evaluate, gate and publish the churn model.

One training run prepares the splits (clean, quarantine, stratified split,
train-only fit, transform, write), trains boosted trees, measures them on
the test split and records the run. Runs are cached by input fingerprint
and parameters: a later job over the same export reuses the completed run
instead of retraining, as a pipeline with step caching would.

Folders below the shared folder:

* ``training/<fingerprint>/<run_name>/`` -- splits, quarantine, preprocessor,
  candidate model, its scores of the test split, feature importance, calibration and the run report (written last, marking completion).
* ``published/<input fingerprint>/<run_name>/`` -- models that passed the gate, each with its baseline of test scores.
* ``runs/<run_name>/`` -- the run table, one folder per run.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import __version__
from attrition.operators import drift as drift_ops
from attrition.operators import metrics as metric_ops
from attrition.operators import roles as role_ops
from attrition.operators.model import (
    BoostingParams,
    churn_probability,
    feature_importance as feature_shares,
    load_model,
    save_model,
    scoring_pipeline,
    train_gbt as fit_trees,
    tree_summary,
)
from attrition.operators.preprocess import Preprocessor
from attrition.operators.roles import DEFAULT_ROLES
from attrition.plans.accounts import clean_and_quarantine
from attrition.plans.common import ACCOUNTS, job_folder, load, write_table
from attrition.plans.features import TEST_SIZE, SEED, split_clean_set, transform_splits
from attrition.session import APP_FOLDER, content_fingerprint, list_folders, new_run_name, path_exists, shared_folder
from attrition.sources.tables import table_path

CONFIGURED_AUC_THRESHOLD = 0.70
DEFAULT_AUC_THRESHOLD = 0.85

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("value_num", T.DoubleType(), True),
        T.StructField("value_str", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class TrainingRun:
    """Where a completed training run keeps its outputs."""

    run_name: str
    folder: str
    input_fingerprint: str

    @property
    def train_path(self) -> str:
        return f"{self.folder}/train"

    @property
    def test_path(self) -> str:
        return f"{self.folder}/test"

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    @property
    def scores_path(self) -> str:
        return f"{self.folder}/scores"

    @property
    def report_path(self) -> str:
        return f"{self.folder}/report"


def _root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{APP_FOLDER}"


def _fingerprints(spark, tables_dir, params, test_size, seed) -> tuple[str, str]:
    source = content_fingerprint(spark, table_path(tables_dir, ACCOUNTS))
    key = f"{source}|{sorted(asdict(params).items())}|{test_size}|{seed}|{__version__}"
    return source, hashlib.sha1(key.encode()).hexdigest()[:16]


def run_rows(run_name: str, params: BoostingParams, metrics: dict[str, float]) -> list[tuple]:
    """Long-format run record: four parameters, then the metrics."""
    rows = [(run_name, "param", n, v, s) for n, v, s in params.as_rows()]
    rows += [(run_name, "metric", n, None if v is None else float(v), None) for n, v in metrics.items()]
    return rows


def record_run(spark: SparkSession, rows: list[tuple], folder_name: str | None = None) -> DataFrame:
    """Append a run's rows to the run table (one folder per run)."""
    folder_name = folder_name or rows[0][0]
    return write_table(spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1), f"{_root(spark)}/runs/{folder_name}")


def prepare(raw: DataFrame, folder: str, test_size: float = TEST_SIZE,
            seed: int = SEED) -> tuple[Preprocessor, dict[str, DataFrame]]:
    """Check, clean, quarantine, split, fit on train only, transform and write both splits."""
    spark = raw.sparkSession
    role_ops.assert_required(role_ops.training_requirements(raw.schema), "training")
    clean, _ = clean_and_quarantine(raw, folder)
    assigned = write_table(split_clean_set(clean, folder, test_size, seed), f"{folder}/assigned")
    pre = Preprocessor.fit(assigned.filter(F.col("split") == "train"))
    write_table(pre.state_frame(spark).coalesce(1), f"{folder}/preprocessor")
    pre.manifest_frame(spark).coalesce(1).write.parquet(f"{folder}/manifest")
    return pre, transform_splits(assigned, pre, folder)


def split_report(splits: dict[str, DataFrame], pre: Preprocessor, folder: str) -> DataFrame:
    """One row per split: rows, churners, column count (features and label) and location."""
    parts = [
        splits[s].agg(
            F.lit(s).alias("split"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_churn"),
            F.lit(len(pre.feature_names) + 1).cast("int").alias("n_columns"),
            F.lit(f"{folder}/{s}").alias("location"),
        )
        for s in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


def held_out_scores(run: TrainingRun, spark: SparkSession, pipeline: PipelineModel | None = None) -> DataFrame:
    """Test rows of a run with the candidate model's churn probability.

    The test split is already preprocessed, so only the assembler and the
    trees are applied; the saved model is loaded unless ``pipeline`` is given.
    """
    if pipeline is None:
        pipeline, _ = load_model(spark, run.model_path)
    scorer = PipelineModel(stages=pipeline.stages[1:])
    test = spark.read.parquet(run.test_path)
    return scorer.transform(test).select(DEFAULT_ROLES.id, "label", churn_probability(None).alias("probability"))


def evaluate(scored: DataFrame, threshold: float = 0.5) -> dict[str, float]:
    """Class-1 metrics of scored rows: accuracy, precision, recall, F1 and exact AUC.

    The scored rows are kept for the three passes (counts, score ranges, AUC)
    instead of scoring the test split three times.
    """
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = metric_ops.rates(
            metric_ops.confusion_counts(metric_ops.predict_label(scored, "probability", threshold), "label", "pred")
        ).first()
        auc = metric_ops.roc_auc(scored, "label", "probability").first()["auc"]
    finally:
        scored.unpersist()
    return {
        "accuracy": counts["accuracy"],
        "precision": counts["precision"],
        "recall": counts["recall"],
        "f1_score": counts["f1"],
        "auc": auc,
    }


def calibration_report(scores: DataFrame, folder: str) -> DataFrame:
    """Write how well the probabilities of ten equal groups of customers match their churn rates."""
    order = ["probability", DEFAULT_ROLES.id]
    ranged = scores.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    grouped = metric_ops.in_equal_groups(write_table(ranged, f"{folder}/ranged_scores"), order, 10)
    report = metric_ops.calibration(grouped).withColumnRenamed("group", "decile")
    return write_table(report.coalesce(1), f"{folder}/calibration")


def completed_run(spark: SparkSession, tables_dir: str, params: BoostingParams = BoostingParams(),
                  test_size: float = TEST_SIZE, seed: int = SEED, reuse: bool = True) -> TrainingRun:
    """The latest completed training run over these inputs, training one if there is none."""
    source, key = _fingerprints(spark, tables_dir, params, test_size, seed)
    base = f"{_root(spark)}/training/{key}"
    if reuse:
        for name in reversed(list_folders(spark, base)):
            run = TrainingRun(name, f"{base}/{name}", source)
            if path_exists(spark, f"{run.report_path}/_SUCCESS"):
                return run
    return new_run(spark, tables_dir, params, test_size, seed)[0]


def new_run(spark: SparkSession, tables_dir: str, params: BoostingParams = BoostingParams(), test_size: float = TEST_SIZE,
            seed: int = SEED) -> tuple[TrainingRun, PipelineModel]:
    """Prepare, train, save, evaluate and record; returns the run and its model as trained."""
    source, key = _fingerprints(spark, tables_dir, params, test_size, seed)
    run_name = new_run_name("churn")
    run = TrainingRun(run_name, f"{_root(spark)}/training/{key}/{run_name}", source)
    pre, splits = prepare(load(spark, tables_dir, ACCOUNTS), run.folder, test_size, seed)
    return run, fit_and_measure(spark, run, pre, splits, params)


def run_on_export(raw: DataFrame, source: str, params: BoostingParams = BoostingParams(), test_size: float = TEST_SIZE,
                  seed: int = SEED) -> tuple[TrainingRun, PipelineModel]:
    """A training run on a labelled export read from elsewhere; ``source`` names its content."""
    spark, run_name = raw.sparkSession, new_run_name("churn")
    run = TrainingRun(run_name, f"{_root(spark)}/training/{source}/{run_name}", source)
    pre, splits = prepare(raw, run.folder, test_size, seed)
    return run, fit_and_measure(spark, run, pre, splits, params)


def fit_and_measure(spark: SparkSession, run: TrainingRun, pre: Preprocessor, splits: dict[str, DataFrame],
                    params: BoostingParams) -> PipelineModel:
    """Train on the run's prepared train split, save the model, measure it on the test split and record the run."""
    model = fit_trees(spark.read.parquet(run.train_path), len(pre.feature_names), params)
    pipeline = scoring_pipeline(pre, model)
    save_model(spark, pipeline, pre, run.model_path)
    scores = write_table(held_out_scores(run, spark, pipeline), run.scores_path)
    metrics = evaluate(scores)
    record_run(spark, run_rows(run.run_name, params, metrics))
    feature_shares(spark, run.run_name, pre, model).coalesce(1).write.parquet(f"{run.folder}/importance")
    calibration_report(scores, run.folder)
    split_report(splits, pre, run.folder).coalesce(1).write.parquet(run.report_path)
    return pipeline


def run_metrics_frame(spark: SparkSession, run: TrainingRun) -> DataFrame:
    return spark.read.parquet(f"{_root(spark)}/runs/{run.run_name}")


# ---- jobs ------------------------------------------------------------------


def prepare_training_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, split, fit on train only, transform and write both splits; one row per split."""
    folder = f"{_root(spark)}/prepare/{new_run_name('prepare')}"
    pre, splits = prepare(load(spark, tables_dir, ACCOUNTS), folder)
    return split_report(splits, pre, folder)


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train boosted trees on the train split, measure them on test, and return the run record."""
    run, _ = new_run(spark, tables_dir)
    return run_metrics_frame(spark, run).filter(F.col("name") != "auc")


def evaluate_and_gate(spark: SparkSession, tables_dir: str, auc_threshold: float = DEFAULT_AUC_THRESHOLD) -> DataFrame:
    """AUC and F1 of the saved model on the test split, and whether AUC beats the threshold."""
    run = completed_run(spark, tables_dir)
    # Written, because the exact AUC reads the scores several times.
    scored = write_table(held_out_scores(run, spark), f"{job_folder(spark, 'evaluate')}/scored")
    auc = metric_ops.roc_auc(scored, "label", "probability").select("auc")
    f1 = metric_ops.rates(
        metric_ops.confusion_counts(metric_ops.predict_label(scored, "probability"), "label", "pred")
    ).select("f1")
    return spark.range(1).select(
        F.lit(float(auc_threshold)).alias("auc_threshold"),
        auc.scalar().alias("auc"),
        f1.scalar().alias("f1"),
    ).withColumn("approved", metric_ops.quality_gate(F.col("auc"), F.col("auc_threshold")))


def recorded_metrics(spark: SparkSession, run: TrainingRun) -> dict[str, float]:
    return {r["name"]: r["value_num"] for r in run_metrics_frame(spark, run).filter("kind = 'metric'").collect()}


def publish(spark: SparkSession, pipeline: PipelineModel, pre: Preprocessor, scores: DataFrame, source: str) -> str:
    """Put a model in service for the inputs that ``source`` names; returns its folder.

    The histogram of its ``scores`` on the test customers goes with it, as the
    baseline that later predictions are compared with.
    """
    target = f"{_root(spark)}/published/{source}/{new_run_name('model')}"
    write_table(drift_ops.probability_histogram(scores).coalesce(1), f"{target}/baseline")
    save_model(spark, pipeline, pre, target)
    return target


def publish_run(spark: SparkSession, run: TrainingRun, auc_threshold: float) -> bool:
    """Publish a run's model if its AUC is strictly above the threshold; returns whether it is."""
    auc = recorded_metrics(spark, run).get("auc")
    approved = auc is not None and auc > auc_threshold
    if approved:
        pipeline, pre = load_model(spark, run.model_path)
        publish(spark, pipeline, pre, spark.read.parquet(run.scores_path), run.input_fingerprint)
    return approved


def published_models(spark: SparkSession, source_fingerprint: str) -> list[str]:
    base = f"{_root(spark)}/published/{source_fingerprint}"
    folders = [f"{base}/{name}" for name in list_folders(spark, base)]
    return [f for f in folders if path_exists(spark, f"{f}/preprocessor/_SUCCESS")]  # written last


def run_training_job(spark: SparkSession, tables_dir: str, auc_threshold: float = DEFAULT_AUC_THRESHOLD,
                     params: BoostingParams = BoostingParams(), test_size: float = TEST_SIZE,
                     seed: int = SEED) -> tuple[TrainingRun, dict, bool]:
    """Prepare, train, evaluate and gate; publish the model only when approved."""
    run, _ = new_run(spark, tables_dir, params, test_size, seed)
    return run, recorded_metrics(spark, run), publish_run(spark, run, auc_threshold)


def churn_training_job(spark: SparkSession, tables_dir: str, auc_threshold: float = DEFAULT_AUC_THRESHOLD,
                       params: BoostingParams = BoostingParams(), test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """The whole training job; always trains and returns its report row, publishing only when approved."""
    run, metrics, approved = run_training_job(spark, tables_dir, auc_threshold, params, test_size, seed)
    report = spark.read.parquet(run.report_path)
    counts = report.agg(
        F.sum(F.when(F.col("split") == "train", F.col("n_rows"))).alias("n_train"),
        F.sum(F.when(F.col("split") == "test", F.col("n_rows"))).alias("n_test"),
    )
    return counts.select(
        F.lit(run.run_name).alias("run_name"),
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        F.lit(float(auc_threshold)).alias("auc_threshold"),
        F.lit(metrics.get("auc")).cast("double").alias("auc"),
        F.lit(metrics.get("f1_score")).cast("double").alias("f1"),
        F.lit(approved).alias("approved"),
        F.lit(approved).alias("model_saved"),
    )


def configured_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job with the configured gate (AUC above 0.70)."""
    return churn_training_job(spark, tables_dir, CONFIGURED_AUC_THRESHOLD)


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the trees: node count and weight of each, saved in the run's model folder."""
    _, pipeline = new_run(spark, tables_dir)
    return tree_summary(spark, pipeline.stages[-1])


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature contributes to the trained model, as stored with its run."""
    return spark.read.parquet(f"{completed_run(spark, tables_dir).folder}/importance")


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability against observed churn rate per tenth of the test customers, as stored with the run."""
    return spark.read.parquet(f"{completed_run(spark, tables_dir).folder}/calibration")


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of every test row from the trained model."""
    return held_out_scores(completed_run(spark, tables_dir), spark)


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "prepare_training_splits", "train_churn_model", "evaluate_and_gate", "churn_training_job",
    "configured_training_job", "train_gbt", "predict_proba", "feature_importance", "calibration_by_decile",
)
