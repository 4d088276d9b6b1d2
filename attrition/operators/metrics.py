"""Exact binary-classification metrics for class 1.

MLlib's evaluators default to label 0, bin the ROC curve into 1,000 points
and weight F1 over classes, so the metrics here are plain aggregates. The ROC
needs running counts over scores; a window ordered over all scores would run
in one task, so distinct scores are cut into about ``SCORE_BUCKETS`` ranges by
approximate quantiles: running counts are summed per range on a small table
and within each range by a window partitioned by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1000


def predict_label(scored: DataFrame, score: str = "score", threshold: float = 0.5, pred: str = "pred") -> DataFrame:
    """Class 1 when the score is strictly above ``threshold``."""
    return scored.withColumn(pred, (F.col(score) > F.lit(threshold)).cast("int"))


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """One row: ``tp, fp, fn, tn, n``, in one aggregate."""
    y, p = F.col(label), F.col(pred)
    return df.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    ).withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def ratio(num: F.Column, den: F.Column) -> F.Column:
    """``num / den``; 0.0 when undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts; 0.0 when undefined."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        "*",
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def score_counts(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = (),
                 weight: str | None = None) -> DataFrame:
    """Positives and negatives per distinct score (pre-aggregated before the shuffle).

    ``by`` counts each group of these columns on its own; ``weight`` is a
    column saying how many rows a row stands for.
    """
    rows = F.lit(1) if weight is None else F.col(weight)

    def total(value):
        return F.sum(F.when(F.col(label) == value, rows).otherwise(0))

    return df.groupBy(*by, F.col(score).alias("score")).agg(total(1).alias("pos"), total(0).alias("neg"))


def with_counts_below(per_score: DataFrame, cols: Sequence[str] = ("pos", "neg"), by: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_below``: the sum of ``col`` over all strictly lower scores, of the same group with ``by``."""
    cuts = per_score.approxQuantile("score", [i / SCORE_BUCKETS for i in range(1, SCORE_BUCKETS)], 1.0 / (4 * SCORE_BUCKETS))
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="__bucket", handleInvalid="keep").transform(per_score)
    totals = bucketed.groupBy(*by, "__bucket").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__by_{c}") for c in by],
        F.col("__bucket").alias("__range"),
        *[F.coalesce(F.sum(f"__t_{c}").over(earlier), F.lit(0)).alias(f"__o_{c}") for c in cols],
    )
    if not by:
        offsets = F.broadcast(offsets)  # one row per bucket, at most SCORE_BUCKETS + 1
    same = F.col("__bucket") == F.col("__range")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    within = Window.partitionBy(*by, "__bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(offsets, same)
        .select(
            *per_score.columns,
            *[(F.col(f"__o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below") for c in cols],
        )
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = (),
            weight: str | None = None) -> DataFrame:
    """Exact ``auc`` (ties count half), ``n_pos``, ``n_neg``; NULL with one class.

    One row, or one per group of the columns ``by``; all groups are computed
    in the same pass, and a large group is spread over the score ranges. Per
    distinct score, AUC = sum(pos * (neg_below + neg / 2)) / (P * N).
    """
    ranked = with_counts_below(score_counts(df, label, score, by, weight), ("neg",), by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("__area"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    p = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    return agg.select(
        *by,
        F.when((p > 0) & (n > 0), F.col("__area") / (p.cast("double") * n.cast("double"))).alias("auc"),
        p.alias("n_pos"),
        n.alias("n_neg"),
    )


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: ``threshold, tpr, fpr`` for predicting score >= threshold."""
    per_score = score_counts(df, label, score)
    ranked = with_counts_below(per_score, ("pos", "neg"))
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    total_p = F.lit(totals["P"] or 0).cast("double")
    total_n = F.lit(totals["N"] or 0).cast("double")
    return ranked.select(
        F.col("score").alias("threshold"),
        F.when(total_p > 0, (total_p - F.col("pos_below")) / total_p).alias("tpr"),
        F.when(total_n > 0, (total_n - F.col("neg_below")) / total_n).alias("fpr"),
    )


def in_equal_groups(ranged: DataFrame, order: Sequence[str], groups: int, part: str = "part") -> DataFrame:
    """Number the rows' groups from 1: consecutive in ``order``, sizes at most one apart, larger ones first.

    ``ranged`` is a written table whose ``part`` numbers consecutive ranges of
    the order, so that each task ranks one range only.
    """
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))  # one row per range
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    small, larger = divmod(ranged.count(), groups)
    rank = F.col("__before") + F.row_number().over(Window.partitionBy(part).orderBy(*order))
    in_larger = larger * (small + 1)
    group = F.when(F.col("__rank") <= in_larger, F.ceil(F.col("__rank") / (small + 1))).otherwise(
        larger + F.ceil((F.col("__rank") - in_larger) / max(small, 1))
    )
    ranked = ranged.join(sizes, part).withColumn("__rank", rank)
    return ranked.withColumn("group", group.cast("int")).drop("__before", "__rank", part)


def calibration(grouped: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Predicted probability and observed rate of label 1 per ``group``."""
    churners = F.count_if(F.col(label) == 1)
    return grouped.groupBy("group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        churners.alias("n_churn"),
        F.min(score).alias("min_probability"),
        F.max(score).alias("max_probability"),
        F.avg(score).alias("mean_probability"),
        (churners / F.count(F.lit(1))).alias("churn_rate"),
    )


def quality_gate(auc: F.Column, threshold: F.Column) -> F.Column:
    """Approved exactly when AUC is strictly above the threshold; NULL AUC never is."""
    return F.coalesce(auc > threshold, F.lit(False))


# The stand-in model: a fixed formula of the contract type, tenure and bill,
# used to check the metrics and scoring paths without a trained learner.
STANDIN_BASE = 3
STANDIN_MONTHLY_CONTRACT = 25
STANDIN_ONE_YEAR_CONTRACT = 5
STANDIN_SHORT_TENURE = 45
STANDIN_SHORT_TENURE_BELOW = 18
STANDIN_HIGH_BILL = 20
STANDIN_HIGH_BILL_ABOVE = 80


def standin_score(contract="Contract", tenure="tenure", monthly="MonthlyCharges") -> F.Column:
    """The stand-in churn score in [0, 1]; a NULL or NaN makes its condition false."""
    bill = F.col(monthly).cast("double")

    def add(cond, points):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(points)).otherwise(F.lit(0))

    points = (
        F.lit(STANDIN_BASE)
        + add(F.col(contract) == F.lit("Month-to-month"), STANDIN_MONTHLY_CONTRACT)
        + add(F.col(contract) == F.lit("One year"), STANDIN_ONE_YEAR_CONTRACT)
        + add(F.col(tenure) < F.lit(STANDIN_SHORT_TENURE_BELOW), STANDIN_SHORT_TENURE)
        + add(~F.isnan(bill) & (bill > F.lit(STANDIN_HIGH_BILL_ABOVE)), STANDIN_HIGH_BILL)
    )
    return (points.cast("double") / F.lit(100.0)).alias("score")
