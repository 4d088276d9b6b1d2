"""Feature drift: fixed-range histograms and Jensen-Shannon distances.

Scoring traffic is unpivoted to one row per request and monitored feature,
binned over the feature's frozen range and counted per event-time window.
Retried requests (equal request id, event time and value) count once.

The drift of a window is its divergence from all earlier traffic. Instead
of a dense window-by-bin grid, running counts per (feature, bin) over the
sparse histogram give each present bin's history; bins present only in the
history are accounted for by the history total (see ``js_divergence``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.binning import range_bin
from attrition.functions.divergence import js_divergence
from attrition.functions.names import quote_id


def monitored_features(settings: DataFrame, columns: Sequence[str]) -> list[dict]:
    """The settings ``feature, threshold, lo, hi`` of those ``columns`` that have any."""
    return [r.asDict() for r in settings.where(F.col("feature").isin(list(columns))).dropDuplicates(["feature"]).collect()]


def feature_values(df: DataFrame, features: Sequence[dict], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature: ``keep..., feature, value, bin``.

    ``features`` carry ``feature``, ``lo`` and ``hi``; ranges become literals.
    """
    cells = [
        F.struct(
            F.lit(f["feature"]).alias("feature"),
            F.col(quote_id(f["feature"])).cast("double").alias("value"),
            range_bin(F.col(quote_id(f["feature"])), F.lit(float(f["lo"])), F.lit(float(f["hi"]))).alias("bin"),
        )
        for f in features
    ]
    return df.select(*[F.col(quote_id(k)) for k in keep], F.inline(F.array(*cells)))


def request_feature_values(log: DataFrame, features: Sequence[dict], ts: str = "ts",
                           request_id: str = "request_id") -> DataFrame:
    """Per-feature requests: retries with equal id, event time and value count once."""
    values = feature_values(log, features, keep=(request_id, ts))
    return values.dropDuplicates(["feature", request_id, ts, "value"])


def first_request_feature_values(log: DataFrame, features: Sequence[dict], ts: str = "ts", request_id: str = "request_id",
                                 logged_at: str = "logged_at") -> DataFrame:
    """As ``request_feature_values``, with the time at which each request was first logged."""
    values = feature_values(log, features, keep=(request_id, ts, logged_at))
    return values.groupBy("feature", request_id, ts, "value", "bin").agg(F.min(logged_at).alias(logged_at))


def window_histograms(values: DataFrame, interval: str = "1 hour", ts: str = "ts") -> DataFrame:
    """``window_start, window_end, feature, bin, n`` for tumbling, epoch-aligned windows (UTC)."""
    return (
        values.groupBy(F.window(ts, interval).alias("w"), "feature", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "feature",
            F.col("bin").cast("int").alias("bin"),
            "n",
        )
    )


def drift_over_windows(hist: DataFrame, first: bool = False) -> DataFrame:
    """Distance of each window from all earlier windows, per feature.

    One row per feature and window with at least one earlier window:
    ``window_start, feature, n_rows, n_history, distance``. With ``first``,
    each feature's first window is kept too, with a NULL distance.

    The histogram is read once: window sums over it give each bin's history
    (per feature and bin, earlier windows only), the window's own total (per
    feature and window) and the history total (per feature, up to and
    including the window, minus the window itself). These windows run over
    the aggregated histogram, whose size grows with the number of windows and
    bins, not with the traffic.
    """
    earlier_bin = Window.partitionBy("feature", "bin").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    this_window = Window.partitionBy("feature", "window_start")
    up_to_window = Window.partitionBy("feature").orderBy("window_start").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bins = hist.select(
        "window_start",
        "feature",
        "bin",
        F.col("n").alias("q"),
        F.coalesce(F.sum("n").over(earlier_bin), F.lit(0)).alias("p"),
        F.sum("n").over(this_window).alias("q_total"),
        (F.sum("n").over(up_to_window) - F.sum("n").over(this_window)).alias("p_total"),
    )
    if not first:
        bins = bins.filter(F.col("p_total") > 0)
    return js_divergence(bins, ["window_start", "feature"]).select(
        "window_start",
        "feature",
        F.col("q_total").alias("n_rows"),
        F.col("p_total").alias("n_history"),
        "distance",
    )


def drift_alerts(distances: DataFrame, settings: DataFrame, min_rows: int = 0) -> DataFrame:
    """Windows whose distance is strictly above the feature's threshold."""
    out = distances.join(settings.select("feature", "threshold"), "feature").filter(F.col("distance") > F.col("threshold"))
    if min_rows:
        out = out.filter(F.col("n_rows") >= F.lit(min_rows))
    return out.select("window_start", "feature", "distance", "threshold", "n_rows")


def distance_between(baseline: DataFrame, current: DataFrame, keys: Sequence[str], value: str = "bin") -> DataFrame:
    """Divergence per ``keys`` between two tables of ``keys..., value`` rows.

    Tagged union and one aggregate of conditional counts per value (partial
    aggregation runs before the shuffle); group totals are window sums over
    that small aggregate. Returns ``keys..., n_baseline, n_current,
    n_values, n_new, distance``.
    """
    tagged = baseline.select(*keys, value, F.lit(1).alias("__side")).unionByName(
        current.select(*keys, value, F.lit(2).alias("__side"))
    )
    counts = tagged.groupBy(*keys, value).agg(
        F.count_if(F.col("__side") == 1).alias("p"), F.count_if(F.col("__side") == 2).alias("q")
    )
    group = Window.partitionBy(*keys)
    bins = counts.select(
        "*", F.sum("p").over(group).alias("p_total"), F.sum("q").over(group).alias("q_total")
    )
    extra = [
        F.count(F.lit(1)).alias("n_values"),
        F.count_if((F.col("p") == 0) & (F.col("q") > 0)).alias("n_new"),
    ]
    return js_divergence(bins, keys, extra=extra).select(
        *keys,
        F.col("p_total").alias("n_baseline"),
        F.col("q_total").alias("n_current"),
        "n_values",
        "n_new",
        "distance",
    )


def distance_to_baseline(baseline_hist: DataFrame, current_hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Divergence of each ``keys`` group of ``current_hist`` from a fixed baseline histogram.

    ``baseline_hist``: ``feature, bin, n`` (one row per feature and bin);
    ``current_hist``: ``keys..., bin, n`` with ``feature`` among the keys.
    Returns ``keys..., n_rows, distance``.
    """
    base = baseline_hist.select("feature", "bin", F.col("n").alias("p"))
    totals = base.groupBy("feature").agg(F.sum("p").alias("p_total"))
    bins = (
        current_hist.select(*keys, "bin", F.col("n").alias("q"), F.sum("n").over(Window.partitionBy(*keys)).alias("q_total"))
        .join(base, ["feature", "bin"], "left")
        .join(totals, "feature")
        .withColumn("p", F.coalesce(F.col("p"), F.lit(0)))
    )
    return js_divergence(bins, keys).select(*keys, F.col("q_total").alias("n_rows"), "distance")


def probability_bin(probability: F.Column) -> F.Column:
    """One of ten equal bins, numbered from 1; a probability of 1 is in the last."""
    return range_bin(probability, F.lit(0.0), F.lit(1.0))


def probability_histogram(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """``bin, n``: rows per ``probability_bin``."""
    return scored.groupBy(probability_bin(F.col(probability)).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
