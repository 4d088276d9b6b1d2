"""Training, gating, publishing and scoring with the boosted-tree model (sf0.01)."""

import math

import pytest
from pyspark.sql import functions as F

from attrition.operators import model
from attrition.operators.metrics import roc_auc
from attrition.operators.model import BoostingParams, load_model, score
from attrition.plans import scoring, training
from attrition.plans.accounts import clean_set
from attrition.plans.common import load
from attrition.streaming import scoring as stream_scoring
from tests.support import tables

SF = "sf0.01"


# Every call of a training job trains, so tests of the steps around it use a small model.
FEW_TREES = BoostingParams(n_estimators=5)


@pytest.fixture(scope="module")
def folder():
    return tables(SF)


@pytest.fixture(scope="module")
def run(spark, folder):
    return training.completed_run(spark, folder)


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_row_and_gate(spark, folder, run):
    n_clean = clean_set(spark, folder).count()
    for threshold in (training.DEFAULT_AUC_THRESHOLD, training.CONFIGURED_AUC_THRESHOLD):
        row = training.churn_training_job(spark, folder, threshold, FEW_TREES).first()
        assert row["run_name"] != run.run_name
        assert row["n_train"] + row["n_test"] == n_clean
        assert row["n_test"] == math.ceil(0.2 * n_clean)
        assert row["approved"] == (row["auc"] > threshold)
        assert row["model_saved"] == row["approved"]
        assert 0.0 <= row["f1"] <= 1.0
    # The configured bar is met at this scale.
    assert training.evaluate_and_gate(spark, folder, training.CONFIGURED_AUC_THRESHOLD).first()["approved"]


def test_failed_gate_publishes_nothing(spark, folder, run):
    before = training.published_models(spark, run.input_fingerprint)
    _, _, approved = training.run_training_job(spark, folder, 1.0, FEW_TREES)
    assert not approved
    assert training.published_models(spark, run.input_fingerprint) == before


def test_run_record(spark, folder, run):
    rows = {(r["kind"], r["name"]): (r["value_num"], r["value_str"]) for r in
            training.train_churn_model(spark, folder).collect()}
    assert rows[("param", "learning_rate")] == (0.1, None)
    assert rows[("param", "max_depth")] == (5.0, None)
    assert rows[("param", "n_estimators")] == (100.0, None)
    assert rows[("param", "objective")] == (None, "binary:logistic")
    for name in ("accuracy", "precision", "recall", "f1_score"):
        assert 0.0 <= rows[("metric", name)][0] <= 1.0


def test_trees(spark, folder, run):
    trees = training.train_gbt(spark, folder).collect()
    assert [t["tree_index"] for t in trees] == list(range(100))
    assert all(1 <= t["n_nodes"] <= 63 for t in trees)


def test_held_out_auc(spark, folder, run):
    proba = training.predict_proba(spark, folder)
    stats = proba.agg(F.min("probability"), F.max("probability"), F.count("*")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    assert roc_auc(proba, "label", "probability").first()["auc"] > 0.70


def test_scores_of_the_test_split_are_kept_with_the_run(spark, folder):
    done = training.completed_run(spark, folder)
    kept = spark.read.parquet(done.scores_path)
    assert sorted(kept.collect()) == sorted(training.held_out_scores(done, spark).collect())


def test_feature_importance(spark, folder, run):
    rows = sorted(training.feature_importance(spark, folder).collect(), key=lambda r: r["position"])
    assert [r["feature"] for r in rows[:3]] == ["tenure", "MonthlyCharges", "TotalCharges"]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["run_name"] for r in rows} == {training.completed_run(spark, folder).run_name}
    assert math.isclose(sum(r["importance"] for r in rows), 1.0) and min(r["importance"] for r in rows) >= 0
    ranked = sorted(rows, key=lambda r: (-r["importance"], r["position"]))
    assert [r["importance_rank"] for r in ranked] == list(range(1, len(rows) + 1))


def test_calibration_equals_sorted_slices(spark, folder, run):
    scored = sorted((r["probability"], r["customerID"], r["label"]) for r in training.predict_proba(spark, folder).collect())
    report = sorted(training.calibration_by_decile(spark, folder).collect())
    small, larger = divmod(len(scored), 10)
    at = 0
    for i, row in enumerate(report):
        part = scored[at : at + small + (i < larger)]
        at += len(part)
        churned = sum(r[2] for r in part)
        assert (row["decile"], row["n_rows"], row["n_churn"]) == (i + 1, len(part), churned)
        assert (row["min_probability"], row["max_probability"]) == (part[0][0], part[-1][0])
        assert math.isclose(row["mean_probability"], sum(r[0] for r in part) / len(part))
        assert math.isclose(row["churn_rate"], churned / len(part))
    assert at == len(scored)


def test_model_roundtrip_is_exact(spark, folder, run):
    row = scoring.model_roundtrip(spark, folder).first()
    assert row["n_rows"] == load(spark, folder, "accounts_drifted").count()
    assert row["n_equal"] == row["n_rows"] and row["max_abs_diff"] == 0.0


def test_batch_scoring(spark, folder, run):
    scored = scoring.score_drifted_accounts(spark, folder)
    n = load(spark, folder, "accounts_drifted").count()
    stats = scored.agg(F.count("*"), F.countDistinct("row_number"), F.min("row_number"), F.max("row_number"),
                       F.min("probability"), F.max("probability"),
                       F.count_if(F.col("pred") != (F.col("probability") > 0.5).cast("int"))).first()
    assert stats[0] == stats[1] == n and (stats[2], stats[3]) == (1, n)
    assert 0.0 <= stats[4] and stats[5] <= 1.0 and stats[6] == 0


def test_rows_of_one_large_file_are_scored_in_several_tasks(spark, folder, run, monkeypatch):
    assert scoring.score_drifted_accounts(spark, folder).count()  # publishes a model if there is none
    monkeypatch.setattr(model, "PARTITION_ROWS", 100)
    assert len(scoring.score_drifted_accounts(spark, folder).inputFiles()) > 1


def test_scoring_plan_has_no_shuffle_or_python(spark, folder, run):
    pipeline, _ = load_model(spark, run.model_path)
    plan = _executed_plan(score(pipeline, load(spark, folder, "accounts_drifted"), ["customerID"]))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stream_scoring_equals_batch(spark, folder, run, tmp_path):
    model = scoring.published_model_folder(spark, folder)
    folders = stream_scoring.StreamFolders(str(tmp_path / "scored"))
    streamed = stream_scoring.run_scoring(stream_scoring.table_stream(spark, folder, "request_log"), model, folders)
    pipeline, _ = load_model(spark, model)
    batch = score(pipeline, load(spark, folder, "request_log"), stream_scoring.LOG_COLUMNS)
    assert streamed.count() == batch.count() == load(spark, folder, "request_log").count()
    cols = ["request_id", "logged_at", "probability", "pred"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    # A restart with nothing new writes nothing twice.
    again = stream_scoring.run_scoring(stream_scoring.table_stream(spark, folder, "request_log"), model, folders)
    assert again.count() == batch.count()


def test_missing_required_column_stops_training(spark, folder, tmp_path):
    broken = str(tmp_path / "tables")
    load(spark, folder, "accounts").drop("Churn").write.parquet(f"{broken}/accounts.parquet")
    with pytest.raises(ValueError, match="required columns"):
        training.prepare_training_splits(spark, broken)


def test_prepared_splits_report(spark, folder):
    from attrition.plans import features

    report = {r["split"]: r for r in training.prepare_training_splits(spark, folder).collect()}
    counts = features.split_class_counts(spark, folder).collect()
    n_features = features.feature_manifest(spark, folder).count()
    assert set(report) == {"train", "test"}
    for split, row in report.items():
        assert row["n_rows"] == sum(c["n_rows"] for c in counts if c["split"] == split)
        assert row["n_churn"] == sum(c["n_rows"] for c in counts if c["split"] == split and c["label"] == 1)
        written = spark.read.parquet(row["location"])
        assert written.count() == row["n_rows"]
        # Features and the label; the customer id is carried but not counted.
        assert row["n_columns"] == len([c for c in written.columns if c != "customerID"])
    assert report["train"]["n_columns"] == report["test"]["n_columns"]
    # The manifest is fitted on all clean rows; the splits on train rows only.
    assert report["train"]["n_columns"] <= n_features + 1


def test_gate_auc_matches_pairwise_count(spark, folder, run):
    gate = training.evaluate_and_gate(spark, folder, training.CONFIGURED_AUC_THRESHOLD).first()
    rows = training.predict_proba(spark, folder).select("label", "probability").collect()
    pos = [r["probability"] for r in rows if r["label"] == 1]
    neg = [r["probability"] for r in rows if r["label"] == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(gate["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    assert gate["approved"] == (gate["auc"] > training.CONFIGURED_AUC_THRESHOLD)


def test_training_rows_are_dealt_over_even_partitions(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 1)
    assert model.in_even_partitions(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(model, "PARTITION_ROWS", 50)
    sizes = model.in_even_partitions(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 20 and all(r["count"] == 50 for r in sizes)


def test_large_training_sets_have_few_partitions_a_core(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 600_000 * cores, 1, 1)
    assert model.in_even_partitions(rows).rdd.getNumPartitions() == 2 * cores
    assert model.in_even_partitions(spark.range(0, 150_000, 1, 1)).rdd.getNumPartitions() == cores
