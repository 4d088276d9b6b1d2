"""Exact results on small tables built here, odd values included."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.binning import range_bin
from attrition.functions.divergence import js_divergence
from attrition.functions.parsing import coerce_number, encode_label
from attrition.operators import metrics
from attrition.operators.preprocess import Preprocessor
from attrition.operators.roles import ColumnRoles
from attrition.operators.scaler import apply_scaler, fit_scaler, scaler_state
from attrition.operators.split import last_row_of_each_value, split_quotas, stratified_split
from attrition.operators.vocabulary import collect_vocabulary, fit_vocabulary


def _text(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_coerce_plain_numbers(spark):
    got = [r[0] for r in _text(spark, ["29.85", " 12.5 ", "1e3", "2.3e+03", "-.5", "+7"]).select(
        coerce_number(F.col("t"))).collect()]
    assert got == [29.85, 12.5, 1000.0, 2300.0, -0.5, 7.0]


def test_coerce_fills_everything_else_with_zero(spark):
    odd = [" ", "", "abc", "1,000", "NaN", "1d", "2f", "0x1p3", "1_000", None, "NA", "inf", "1,151.34", "1.2.3"]
    got = [r[0] for r in _text(spark, odd).select(coerce_number(F.col("t"))).collect()]
    assert got == [0.0] * len(odd)


def test_label_is_exact_text(spark):
    got = [r[0] for r in _text(spark, ["Yes", "No", "yes", "No ", "Unknown", None]).select(
        encode_label(F.col("t"))).collect()]
    assert got == [1, 0, None, None, None, None]


def _labelled(spark, counts):
    rows = [(f"k{label}-{i}", label) for label, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "customerID string, label int")


def test_split_largest_remainder(spark):
    out = stratified_split(_labelled(spark, {0: 7, 1: 3}), test_size=0.25)
    test = {r["label"]: r["count"] for r in out.filter("split = 'test'").groupBy("label").count().collect()}
    assert test == {0: 2, 1: 1}
    assert out.count() == 10


def test_split_quota_rules():
    assert split_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}
    # 0.2 * 1489 = 297.8 -> 298 test rows; fractions decide the extra rows.
    q = split_quotas({0: 940, 1: 549}, 0.2)
    assert sum(q.values()) == 298 and q == {0: 188, 1: 110}
    with pytest.raises(ValueError):
        split_quotas({0: 5, 1: 1}, 0.2)
    with pytest.raises(ValueError):
        split_quotas({0: 5, None: 3}, 0.2)
    with pytest.raises(ValueError):
        split_quotas({0: 2, 1: 2}, 0.1)


def test_split_is_independent_of_partitioning(spark):
    df = _labelled(spark, {0: 3000, 1: 1300})
    a = stratified_split(df.repartition(1)).select("customerID", "split")
    b = stratified_split(df.repartition(7, "customerID")).select("customerID", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {(r["split"], r["label"]): r["count"] for r in stratified_split(df).groupBy("split", "label").count().collect()}
    assert counts == {("test", 0): 600, ("test", 1): 260, ("train", 0): 2400, ("train", 1): 1040}


def test_split_rejects_single_row_class(spark):
    with pytest.raises(ValueError):
        stratified_split(_labelled(spark, {0: 9, 1: 1}))


def test_split_holds_a_row_of_each_value_for_training(spark):
    rows = [(f"k{i}", i % 2, "common" if i % 10 else f"rare{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "customerID string, label int, kind string")
    held = last_row_of_each_value(df, ["kind"])
    assert held.count() == 41
    out = stratified_split(df, held=held)
    values = {s: {r["kind"] for r in out.where(F.col("split") == s).collect()} for s in ("train", "test")}
    assert values["test"] <= values["train"] and len(values["train"]) == 41
    assert out.where("split = 'test'").groupBy("label").count().where("count = 40").count() == 2


def test_only_last_rows_of_combinations_are_multiplied_by_columns(spark):
    rows = [(f"k{i}", i % 3, None if i % 5 == 0 else str(i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "customerID string, a int, b string")
    held = last_row_of_each_value(df, ["a", "b"])
    order = F.md5(F.concat(F.lit("42:"), "customerID"))
    last = [df.groupBy(c).agg(F.max_by("customerID", order).alias("k")).select("k") for c in ("a", "b")]
    assert {r[0] for r in held.collect()} == {r[0] for r in last[0].union(last[1]).collect()}
    plan = held._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Generate", 1)[1]


def test_split_tests_held_rows_when_a_class_has_no_others(spark):
    df = _labelled(spark, {0: 10, 1: 10})
    out = stratified_split(df, test_size=0.5, held=df.select("customerID"))
    assert out.where("split = 'test'").count() == 10


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (6.0,)], "x double")
    state = scaler_state(fit_scaler(df, ["x"]))
    mean, scale = state["x"]
    assert mean == 3.0 and math.isclose(scale, 2.236068, rel_tol=1e-6)
    out = [r["x_z"] for r in apply_scaler(spark.createDataFrame([(0.0,), (8.0,)], "x double"), state, {"x": "x"}).collect()]
    assert [round(v, 6) for v in out] == [-1.341641, 2.236068]


def test_scaler_constant_column_and_nan(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (float("nan"),), (None,)], "x double")
    stats = fit_scaler(df, ["x"]).first()
    assert (stats["n"], stats["mean"], stats["scale"]) == (3, 5.0, 1.0)
    out = [r["x_z"] for r in apply_scaler(spark.createDataFrame([(5.0,), (7.0,), (None,)], "x double"),
                                          scaler_state(fit_scaler(df, ["x"])), {"x": "x"}).collect()]
    assert out == [0.0, 2.0, None]


def _encoder(spark, rows, schema, column="x"):
    df = spark.createDataFrame(rows, schema)
    vocab = collect_vocabulary(fit_vocabulary(df, [column]))
    return Preprocessor([], vocab, [column], ColumnRoles(id="id", label="y", numeric=(), text_numeric=None))


def test_one_hot_drop_first(spark):
    enc = _encoder(spark, [("c",), ("a",), ("b",)], "x string")
    assert enc.feature_names == ["x_b", "x_c"]
    wide = enc.transform(spark.createDataFrame([("a",), ("b",), ("c",)], "x string"), strict=True, keep=["x"])
    got = {r["x"]: (r["__feature_0001"], r["__feature_0002"]) for r in wide.collect()}
    assert got == {"a": (0.0, 0.0), "b": (1.0, 0.0), "c": (0.0, 1.0)}


def test_one_hot_unseen_value(spark):
    enc = _encoder(spark, [("c",), ("a",), ("b",)], "x string")
    unseen = spark.createDataFrame([("z",)], "x string")
    with pytest.raises(Exception, match="unseen category"):
        enc.transform(unseen, strict=True).collect()
    with pytest.raises(Exception, match="unseen category"):  # also when no feature is read
        enc.transform(unseen, strict=True).count()
    row = enc.transform(unseen, strict=False).first()
    assert (row[0], row[1]) == (0.0, 0.0)


def test_one_hot_integers_sort_numerically_and_null_last(spark):
    enc = _encoder(spark, [(10,), (2,), (None,)], "x int")
    assert enc.feature_names == ["x_10", "x_nan"]
    wide = enc.transform(spark.createDataFrame([(2,), (10,), (None,)], "x int"), strict=True, keep=["x"])
    got = sorted((r["x"] is None, r["x"], r[1], r[2]) for r in wide.collect())
    assert got == [(False, 2, 0.0, 0.0), (False, 10, 1.0, 0.0), (True, None, 0.0, 1.0)]


def test_one_hot_keeps_text_exact(spark):
    decomposed = "Su\u0308d"
    enc = _encoder(spark, [("Ost",), ("Ost ",), ("Süd",), (decomposed,), ("it's",), ("z${spark.app.name}",)], "x string")
    # Code-point order, no trimming or Unicode normalisation; the first value is dropped.
    assert enc.feature_names == ["x_Ost ", f"x_{decomposed}", "x_Süd", "x_it's", "x_z${spark.app.name}"]
    wide = enc.transform(spark.createDataFrame([("it's",), (decomposed,), ("z${spark.app.name}",)], "x string"), strict=True, keep=["x"])
    got = {r["x"]: tuple(r[1:]) for r in wide.collect()}
    assert got == {
        "it's": (0.0, 0.0, 0.0, 1.0, 0.0), decomposed: (0.0, 1.0, 0.0, 0.0, 0.0), "z${spark.app.name}": (0.0, 0.0, 0.0, 0.0, 1.0)
    }


METRIC_LABELS = [1, 1, 1, 0, 0, 0, 0, 1]
METRIC_SCORES = [0.9, 0.7, 0.5, 0.7, 0.5, 0.2, 0.1, 0.3]


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label int, score double")


def test_metrics_small_case(spark):
    scored = metrics.predict_label(_scored(spark, METRIC_LABELS, METRIC_SCORES))
    r = metrics.rates(metrics.confusion_counts(scored)).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["n"]) == (2, 1, 2, 3, 8)
    assert r["accuracy"] == 0.625
    assert round(r["precision"], 6) == 0.666667 and r["recall"] == 0.5 and round(r["f1"], 6) == 0.571429
    assert metrics.roc_auc(scored).first()["auc"] == 0.75


def test_metrics_without_predicted_positives(spark):
    scored = metrics.predict_label(_scored(spark, [1, 0, 1], [0.1, 0.2, 0.5]))
    r = metrics.rates(metrics.confusion_counts(scored)).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_auc_single_class_is_null_and_never_approved(spark):
    auc = metrics.roc_auc(_scored(spark, [1, 1], [0.2, 0.4])).first()["auc"]
    assert auc is None
    row = spark.range(1).select(metrics.quality_gate(F.lit(None).cast("double"), F.lit(0.7)).alias("ok")).first()
    assert row["ok"] is False


def test_gate_is_strict(spark):
    row = spark.range(1).select(
        metrics.quality_gate(F.lit(0.75), F.lit(0.70)).alias("a"),
        metrics.quality_gate(F.lit(0.75), F.lit(0.75)).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == (True, False)


def test_roc_curve_small_case(spark):
    points = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metrics.roc_curve(
        _scored(spark, METRIC_LABELS, METRIC_SCORES)).collect()}
    assert points[0.1] == (1.0, 1.0)
    assert points[0.9] == (0.25, 0.0)
    assert points[0.7] == (0.5, 0.25)


def _js(spark, p, q):
    rows = [("g", i, a, b, sum(p), sum(q)) for i, (a, b) in enumerate(zip(p, q))]
    bins = spark.createDataFrame(rows, "g string, bin int, p long, q long, p_total long, q_total long")
    return js_divergence(bins, ["g"]).first()["distance"]


def test_divergence_small_cases(spark):
    assert _js(spark, [1, 1], [1, 1]) == 0.0
    assert round(_js(spark, [2, 2], [4, 0]), 6) == 0.311278
    assert _js(spark, [1, 0], [0, 1]) == 1.0
    assert math.isclose(_js(spark, [4, 0], [2, 2]), _js(spark, [2, 2], [4, 0]))


def test_divergence_with_unlisted_history_bins(spark):
    # Bins where only the history has mass may be left out of the input.
    full = _js(spark, [3, 1, 6], [2, 2, 0])
    rows = [("g", 0, 3, 2, 10, 4), ("g", 1, 1, 2, 10, 4)]
    bins = spark.createDataFrame(rows, "g string, bin int, p long, q long, p_total long, q_total long")
    assert math.isclose(js_divergence(bins, ["g"]).first()["distance"], full, rel_tol=1e-12)


def test_range_bins(spark):
    df = spark.createDataFrame(
        [(None,), (float("nan"),), (-1.0,), (0.0,), (19.999,), (20.0,), (199.9,), (200.0,), (200.5,)], "x double"
    )
    got = [r[0] for r in df.select(range_bin(F.col("x"), F.lit(0.0), F.lit(200.0))).collect()]
    assert got == [-1, -1, 0, 1, 1, 2, 10, 10, 11]
    flat = [r[0] for r in df.select(range_bin(F.col("x"), F.lit(5.0), F.lit(5.0))).collect()]
    assert flat[:4] == [-1, -1, 0, 0]


def test_schema_types_survive(spark):
    schema = T.StructType([T.StructField("x", T.StringType())])
    assert spark.createDataFrame([], schema).select(coerce_number(F.col("x")).alias("v")).schema["v"].dataType == T.DoubleType()


def test_colliding_feature_names_are_rejected(spark):
    # Both columns keep a value named x_a_b after their first value is dropped.
    df = spark.createDataFrame([("0", "0", 1), ("a_b", "b", 2)], "x string, x_a string, id int")
    roles = ColumnRoles(id="id", label="y", numeric=(), text_numeric=None)
    with pytest.raises(ValueError, match="both named"):
        Preprocessor.fit(df, roles)
