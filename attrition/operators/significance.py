"""How likely unchanged traffic would look as drifted as a window does.

A small window differs from its history by chance alone, so a fixed threshold
raises alerts on quiet nights. Here, requests are drawn from the distribution of
all earlier windows, as many as the window has, and their distances are compared
with the window's own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.binning import ABOVE_BIN, MISSING_BIN

#: With so many draws, the standard error of a probability is at most 0.0036.
DRAWS = 20_000
#: Distances that differ by less are equal.
TOLERANCE = 1e-9


def distances(drawn: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence (base 2) of each row of counts from the distribution ``p`` without empty bins."""
    q = drawn / drawn.sum(axis=1, keepdims=True)
    middle = (p + q) / 2
    terms = p * np.log2(p / middle) + q * np.log2(np.where(q > 0, q, 1) / middle)
    return np.clip(terms.sum(axis=1) / 2, 0, 1)


def chance_of_distance(history: np.ndarray, n_rows: int, distance: float, seed: list[int], draws: int = DRAWS) -> float:
    """The share of random histograms of ``n_rows`` values from ``history`` (counts per bin) at least ``distance`` away."""
    counts = history[history > 0].astype(float)
    p = counts / counts.sum()
    drawn = np.random.default_rng(seed).multinomial(n_rows, p, draws)
    return float((distances(drawn, p) >= distance - TOLERANCE).mean())


def earlier_histograms(hist: DataFrame) -> DataFrame:
    """``window_start, feature, history``: counts per bin (an array) of all earlier windows.

    The running sums go over one row per feature and window, whatever the traffic.
    """
    bins = range(MISSING_BIN, ABOVE_BIN + 1)
    wide = hist.groupBy("window_start", "feature").agg(*[F.sum(F.when(F.col("bin") == b, F.col("n")).otherwise(0)).alias(f"b{b}") for b in bins])
    earlier = Window.partitionBy("feature").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    return wide.select("window_start", "feature", F.array(*[F.sum(f"`b{b}`").over(earlier) for b in bins]).alias("history"))


def drift_significance(drifted: DataFrame, hist: DataFrame, settings: DataFrame) -> DataFrame:
    """Each window's distance with its alert and the probability that chance alone gives one as large.

    ``drifted`` is the result of ``drift_over_windows`` for ``hist``. Equal input gives equal probabilities:
    a window's draws depend only on its start and feature.
    """
    rows = (
        drifted.join(earlier_histograms(hist), ["window_start", "feature"])
        .join(settings.select("feature", "threshold").dropDuplicates(["feature"]), "feature", "left")
        .select("window_start", "feature", "n_rows", "distance",
                F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)).alias("alert"), "history",
                F.unix_seconds("window_start").alias("second"))
    )

    @F.pandas_udf("double")
    def p_value(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series([
                chance_of_distance(np.asarray(history), n, distance, [second % 2**63, zlib.crc32(feature.encode())])
                for history, n, distance, second, feature in zip(*columns)
            ], dtype="float64")

    # A row costs milliseconds but few bytes, so the number of tasks must not follow the size.
    spread = rows.repartition(int(drifted.sparkSession.conf.get("spark.sql.shuffle.partitions")), "window_start", "feature")
    return spread.select("window_start", "feature", "n_rows", "distance", "alert",
                         p_value("history", "n_rows", "distance", "second", "feature").alias("p_value"))
