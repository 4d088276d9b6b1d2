"""Properties checked against brute-force versions on generated inputs."""

import math
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attrition.functions.divergence import js_divergence
from attrition.operators import metrics
from attrition.operators.drift import drift_over_windows
from attrition.operators.preprocess import Preprocessor
from attrition.operators.split import split_quotas
from attrition.plans.accounts import clean_set
from attrition.plans.features import split_clean_set
from tests.support import tables

FEW = settings(max_examples=12, deadline=None)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@FEW
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=1, max_size=40))
def test_auc_matches_pairwise_count(spark, rows):
    labels = [y for y, _ in rows]
    scores = [s / 6 for _, s in rows]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    got = metrics.roc_auc(df).first()["auc"]
    expected = _brute_auc(labels, scores)
    assert (got is None and expected is None) or math.isclose(got, expected, rel_tol=1e-12)
    # Any strictly increasing change of the score leaves the AUC unchanged.
    moved = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3) + 1)).first()["auc"]
    assert moved == got or math.isclose(moved, got, rel_tol=1e-12)


def _brute_js(p, q):
    p = np.asarray(p, float) / sum(p)
    q = np.asarray(q, float) / sum(q)
    m = (p + q) / 2

    def kl(a):
        safe = np.where(a > 0, a, 1.0)
        return float(np.sum(np.where(a > 0, a * np.log2(safe / np.where(m > 0, m, 1.0)), 0.0)))

    return (kl(p) + kl(q)) / 2


@FEW
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=12).filter(
    lambda b: sum(x for x, _ in b) > 0 and sum(y for _, y in b) > 0))
def test_divergence_symmetric_bounded_and_exact(spark, bins):
    p = [x for x, _ in bins]
    q = [y for _, y in bins]

    def js(a, b):
        rows = [("g", i, x, y, sum(a), sum(b)) for i, (x, y) in enumerate(zip(a, b))]
        df = spark.createDataFrame(rows, "g string, bin int, p long, q long, p_total long, q_total long")
        return js_divergence(df, ["g"]).first()["distance"]

    forward, backward = js(p, q), js(q, p)
    assert 0.0 <= forward <= 1.0
    assert math.isclose(forward, backward, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(forward, _brute_js(p, q), rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(2, 500), min_size=2, max_size=5),
       st.sampled_from([0.1, 0.2, 0.25, 0.3, 0.5]))
def test_split_quotas(counts, test_size):
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    if n_test < len(counts) or n - n_test < len(counts):
        return
    quotas = split_quotas(counts, test_size)
    assert sum(quotas.values()) == n_test
    for k, v in counts.items():
        exact = Fraction(str(test_size)) * v
        assert math.floor(exact) <= quotas[k] <= math.floor(exact) + 1


@FEW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-1, 3), st.integers(1, 5)), min_size=2, max_size=25))
def test_drift_over_windows_matches_dense_grid(spark, cells):
    merged = {}
    for w, b, n in cells:
        merged[(w, b)] = merged.get((w, b), 0) + n
    rows = [(w * 3600, "x", b, n) for (w, b), n in merged.items()]
    hist = spark.createDataFrame(rows, "t long, feature string, bin int, n long").select(
        F.timestamp_seconds("t").alias("window_start"), "feature", "bin", "n")
    got = {r["window_start"].hour: (r["n_rows"], r["n_history"], r["distance"])
           for r in drift_over_windows(hist).collect()}
    windows = sorted({w for w, _ in merged})
    bins = sorted({b for _, b in merged})
    expected = {}
    for i, w in enumerate(windows):
        if i == 0:
            continue
        q = [merged.get((w, b), 0) for b in bins]
        p = [sum(merged.get((v, b), 0) for v in windows[:i]) for b in bins]
        expected[w] = (sum(q), sum(p), _brute_js(p, q))
    assert set(got) == set(expected)
    for w, (n_rows, n_history, distance) in expected.items():
        assert got[w][:2] == (n_rows, n_history)
        assert math.isclose(got[w][2], distance, rel_tol=1e-9, abs_tol=1e-12)


def test_fit_ignores_test_rows(spark, tmp_path):
    assigned = split_clean_set(clean_set(spark, tables("sf0.01")), str(tmp_path)).cache()
    state = Preprocessor.fit(assigned.filter("split = 'train'")).state_rows()
    changed = assigned.withColumn(
        "MonthlyCharges", F.when(F.col("split") == "test", F.lit(1e6)).otherwise(F.col("MonthlyCharges"))
    ).withColumn("Contract", F.when(F.col("split") == "test", F.lit("Never seen")).otherwise(F.col("Contract")))
    assert Preprocessor.fit(changed.filter("split = 'train'")).state_rows() == state
    assigned.unpersist()
