"""Each job against its reference SQL, run by DuckDB over the same tables.

Both sides read the sf0.01 tables (and the small odd copy with nulls,
repeats and repeated keys); results must be equal as bags of rows.
"""

import pytest

from attrition.plans import accounts, drift, evaluation, exports, features, scoring, traffic
from attrition.plans import accounts_sql, drift_sql, evaluation_sql, features_sql, traffic_sql
from attrition.streaming import dedupe, histograms, monitor, scheduled, volume
from tests.support import compare, duckdb_views, tables

JOBS = {
    "check_required_columns": (accounts.check_required_columns, accounts_sql.CHECK_REQUIRED_COLUMNS_SQL),
    "select_feature_columns": (accounts.select_feature_columns, accounts_sql.SELECT_FEATURE_COLUMNS_SQL),
    "coerce_total_charges": (accounts.coerce_total_charges, accounts_sql.COERCED_TOTAL_CHARGES_SQL),
    "encode_churn_label": (accounts.encode_churn_label, accounts_sql.ENCODED_CHURN_LABEL_SQL),
    "clean_training_accounts": (accounts.clean_training_accounts, accounts_sql.CLEAN_TRAINING_ACCOUNTS_SQL),
    "quarantine_invalid_accounts": (accounts.quarantine_invalid_accounts, accounts_sql.QUARANTINED_ACCOUNTS_SQL),
    "duplicate_customer_report": (accounts.duplicate_customer_report, accounts_sql.DUPLICATE_CUSTOMERS_SQL),
    "label_balance": (accounts.label_balance, accounts_sql.LABEL_BALANCE_SQL),
    "churn_rate_by_category": (accounts.churn_rate_by_category, accounts_sql.CHURN_RATE_BY_CATEGORY_SQL),
    "accounts_quality_profile": (accounts.accounts_quality_profile, accounts_sql.ACCOUNTS_QUALITY_PROFILE_SQL),
    "customer_changes_between_exports": (exports.customer_changes_between_exports, accounts_sql.CUSTOMER_CHANGES_SQL),
    "stratified_split": (features.stratified_split, features_sql.STRATIFIED_SPLIT_SQL),
    "split_class_counts": (features.split_class_counts, features_sql.SPLIT_CLASS_COUNTS_SQL),
    "fit_scaler": (features.fit_scaler, features_sql.FIT_SCALER_SQL),
    "apply_scaler": (features.apply_scaler, features_sql.APPLY_SCALER_SQL),
    "fit_vocabulary": (features.fit_vocabulary, features_sql.FIT_VOCABULARY_SQL),
    "feature_manifest": (features.feature_manifest, features_sql.FEATURE_MANIFEST_SQL),
    "one_hot_strict": (features.one_hot_strict, features_sql.ONE_HOT_STRICT_SQL),
    "one_hot_lenient": (features.one_hot_lenient, features_sql.ONE_HOT_LENIENT_SQL),
    "unseen_category_counts": (features.unseen_category_counts, features_sql.UNSEEN_CATEGORY_COUNTS_SQL),
    "fit_preprocessor": (features.fit_preprocessor, features_sql.FIT_PREPROCESSOR_SQL),
    "preprocess_splits": (features.preprocess_splits, features_sql.PREPROCESS_SPLITS_SQL),
    "predict_label": (evaluation.predict_label, evaluation_sql.PREDICT_LABEL_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation_sql.CONFUSION_COUNTS_SQL),
    "accuracy_score": (evaluation.accuracy_score, evaluation_sql.ACCURACY_SQL),
    "precision_score": (evaluation.precision_score, evaluation_sql.PRECISION_SQL),
    "recall_score": (evaluation.recall_score, evaluation_sql.RECALL_SQL),
    "f1_score": (evaluation.f1_score, evaluation_sql.F1_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    "roc_curve_points": (evaluation.roc_curve_points, evaluation_sql.ROC_CURVE_POINTS_SQL),
    "quality_gate": (evaluation.quality_gate, evaluation_sql.QUALITY_GATE_SQL),
    "run_metrics": (evaluation.run_metrics, evaluation_sql.RUN_METRICS_SQL),
    "score_drifted_standin": (scoring.score_drifted_standin, evaluation_sql.SCORE_DRIFTED_STANDIN_SQL),
    "dedupe_request_log": (traffic.dedupe_request_log, traffic_sql.DEDUPE_REQUEST_LOG_SQL),
    "request_volume_by_hour": (traffic.request_volume_by_hour, traffic_sql.REQUEST_VOLUME_BY_HOUR_SQL),
    "late_arrival_report": (traffic.late_arrival_report, traffic_sql.LATE_ARRIVAL_REPORT_SQL),
    "request_null_rates_by_day": (traffic.request_null_rates_by_day, traffic_sql.REQUEST_NULL_RATES_BY_DAY_SQL),
    "top_requesting_customers": (traffic.top_requesting_customers, traffic_sql.TOP_REQUESTING_CUSTOMERS_SQL),
    "sample_requests": (traffic.sample_requests, traffic_sql.SAMPLE_REQUESTS_SQL),
    "window_histograms": (drift.window_histograms, drift_sql.WINDOW_HISTOGRAMS_SQL),
    "drift_over_windows": (drift.drift_over_windows, drift_sql.DRIFT_OVER_WINDOWS_SQL),
    "drift_alerts": (drift.drift_alerts, drift_sql.DRIFT_ALERTS_SQL),
    "daily_drift_alerts": (drift.daily_drift_alerts, drift_sql.DAILY_DRIFT_ALERTS_SQL),
    "drift_vs_training_baseline": (drift.drift_vs_training_baseline, drift_sql.DRIFT_VS_TRAINING_BASELINE_SQL),
    "training_serving_skew": (drift.training_serving_skew, drift_sql.TRAINING_SERVING_SKEW_SQL),
    "drift_between_exports": (drift.drift_between_exports, drift_sql.DRIFT_BETWEEN_EXPORTS_SQL),
    "categorical_drift_between_exports": (
        drift.categorical_drift_between_exports, drift_sql.CATEGORICAL_DRIFT_BETWEEN_EXPORTS_SQL),
    "stream_request_volume": (volume.stream_request_volume, traffic_sql.STREAM_REQUEST_VOLUME_SQL),
    "stream_window_histograms": (histograms.stream_window_histograms, drift_sql.STREAM_WINDOW_HISTOGRAMS_SQL),
    "dedupe_request_stream": (dedupe.dedupe_request_stream, traffic_sql.DEDUPE_REQUEST_STREAM_SQL),
    "scheduled_drift_monitor": (scheduled.scheduled_drift_monitor, drift_sql.SCHEDULED_DRIFT_MONITOR_SQL),
    "drift_monitor_stream": (monitor.drift_monitor_stream, drift_sql.DRIFT_MONITOR_STREAM_SQL),
}

SCALES = ["sf0.01", "odd"]

# Physical operators that run Python code next to the JVM.
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = tables(request.param)
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = JOBS[name]
    df = job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in PYTHON_OPERATORS if op in plan]
    actual = df.toPandas()
    expected = con.execute(sql).df()
    problems = compare(actual, expected)
    assert not problems, "\n".join(problems)
