"""Quality by segment and day, drift of predictions, retraining and the choice of settings."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from attrition.operators import drift as drift_ops
from attrition.operators.model import BoostingParams
from attrition.plans import quality, training
from attrition.plans.common import load
from tests.support import tables

FEW = BoostingParams(n_estimators=3)


def _auc(rows):
    """Pairwise count over (label, score) rows; None with one class."""
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def _close(a, b):
    return a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_segments_equal_pairwise_counts(spark):
    rows = [(i % 3 == 0, ((i * 37) % 50) / 50, ["x", "X", None, "x "][i % 4], i % 2) for i in range(400)]
    rows.append((True, 0.5, "alone", 1))
    df = spark.createDataFrame([(int(y), p, a, b) for y, p, a, b in rows], "label int, probability double, plan string, senior int")
    got = {(r["column_name"], r["value"]): r for r in quality.quality_by_segment(df, ["plan", "senior"]).collect()}
    groups = defaultdict(list)
    for y, p, a, b in rows:
        groups["plan", a].append((int(y), p))
        groups["senior", str(b)].append((int(y), p))
    assert set(got) == set(groups)
    for key, members in groups.items():
        r, right = got[key], sum(y == 1 and p > 0.5 for y, p in members)
        called, churned = sum(p > 0.5 for _, p in members), sum(y for y, _ in members)
        assert (r["n_rows"], r["n_churn"]) == (len(members), churned)
        assert _close(r["mean_probability"], sum(p for _, p in members) / len(members))
        assert _close(r["precision"], right / called if called else 0.0)
        assert _close(r["recall"], right / churned if churned else 0.0)
        assert _close(r["auc"], _auc(members))


def test_segments_of_the_test_split_add_up(spark):
    folder = tables("sf0.01")
    totals = quality.model_quality_by_segment(spark, folder).groupBy("column_name").agg(F.sum("n_rows"), F.sum("n_churn"))
    test = training.predict_proba(spark, folder)
    assert {tuple(r)[1:] for r in totals.collect()} == {(test.count(), test.where("label = 1").count())}


DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


def test_served_quality_leaves_out_customers_without_outcome(spark):
    outcomes = {"a": 1, "b": 0, "c": 0}
    served = [(DAYS[i % 2], "abcz"[i % 4] if i % 7 else None, (i * 13 % 20) / 20, 1 + i % 3) for i in range(60)]
    served.append((DAYS[2], "z", 0.5, 2))
    rows = quality.quality_by_day(
        spark.createDataFrame(served, "day date, customerID string, probability double, n long"),
        spark.createDataFrame(list(outcomes.items()), "customerID string, label int"),
    ).collect()
    assert len(rows) == 3
    for r in rows:
        day = [(c, p) for d, c, p, n in served if d == r["day"] for _ in range(n)]
        known = [(outcomes[c], p) for c, p in day if c in outcomes]
        churned = sum(y for y, _ in known)
        assert (r["n_requests"], r["n_labelled"], r["n_churn"]) == (len(day), len(known), churned)
        assert _close(r["churn_rate"], churned / len(known) if known else None)
        assert _close(r["mean_probability"], sum(p for _, p in known) / len(known) if known else None)
        assert _close(r["auc"], _auc(known))


def test_prediction_drift(spark):
    baseline = drift_ops.probability_histogram(spark.createDataFrame([(p,) for p in (0.05, 0.05, 0.95, 1.0)], "probability double"))
    served = [(DAYS[0], 0.01, 3), (DAYS[0], 0.99, 3), (DAYS[1], 0.55, 4)]
    rows = quality.prediction_drift(spark.createDataFrame(served, "day date, probability double, n long"), baseline).collect()
    got = {r["day"]: (r["n_requests"], r["n_baseline"], round(r["mean_probability"], 9), round(r["distance"], 9)) for r in rows}
    assert got == {DAYS[0]: (6, 4, 0.5, 0.0), DAYS[1]: (4, 4, 0.55, 1.0)}


def test_served_jobs_count_each_request_once(spark, tmp_path):
    """The log with every row logged a second time gives the same days."""
    source, again = tables("sf0.01"), str(tmp_path)
    load(spark, source, "accounts").write.parquet(f"{again}/accounts.parquet")
    log = load(spark, source, "request_log")
    model = quality.published_model_folder(spark, source)
    log.union(log.withColumn("logged_at", F.expr("logged_at + INTERVAL 1 DAY"))).write.parquet(f"{again}/request_log.parquet")
    baseline = spark.read.parquet(f"{model}/baseline")
    once, twice = (
        sorted(quality.prediction_drift(quality.served_requests(spark, f, model), baseline).select("day", "n_requests").collect())
        for f in (source, again)
    )
    assert once == twice and len(once) == 30
    assert sum(r["n_requests"] for r in once) == log.drop("logged_at").distinct().count()


def test_requests_without_an_outcome_are_counted_but_not_scored(spark):
    folder = tables("sf0.01")
    model = quality.published_model_folder(spark, folder)
    log = load(spark, folder, "request_log")
    some = log.select("customerID").where("customerID IS NOT NULL AND crc32(customerID) % 5 = 0").distinct()
    chosen = {r["customerID"] for r in some.collect()}
    everyone = quality.served_requests(spark, folder, model).collect()
    expected = defaultdict(int)
    for r in everyone:
        expected[r["day"], r["customerID"], r["probability"] if r["customerID"] in chosen else None] += r["n"]
    got = quality.served_requests(spark, folder, model, some).collect()
    assert chosen and {(r["day"], r["customerID"], r["probability"]): r["n"] for r in got} == expected and len(got) == len(expected)
