"""Standardisation with the population deviation.

MLlib's ``StandardScaler`` divides by ``n - 1`` and does not centre by
default, so the statistics are fitted here with one aggregate: the mean and
the deviation dividing by ``n`` of every column in a single pass. A constant
column gets scale 1. NULLs (NaN included) are ignored when fitting and stay
NULL when applying.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.names import quote_id
from attrition.functions.parsing import nan_to_null


def fit_scaler(df: DataFrame, features: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """One row per feature: ``feature, n, mean, scale``.

    ``features`` maps a feature name to the column holding its values (or is a
    list of column names).
    """
    mapping = dict(features) if isinstance(features, Mapping) else {c: c for c in features}
    if not mapping:
        return df.sparkSession.createDataFrame([], "feature string, n bigint, mean double, scale double")
    aggs = []
    for i, (_, col) in enumerate(mapping.items()):
        x = nan_to_null(F.col(quote_id(col)).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0), F.lit(1.0))
            .otherwise(F.col(f"s{i}"))
            .alias("scale"),
        )
        for i, name in enumerate(mapping)
    ]
    return one.select(F.inline(F.array(*rows)))


def scaler_state(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted statistics as ``{feature: (mean, scale)}`` (a few rows)."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}


def scaled(x: Column, mean: float | None, scale: float) -> Column:
    """``(x - mean) / scale`` with frozen literals; NULL stays NULL."""
    if mean is None:
        return F.lit(None).cast("double")
    return (nan_to_null(x.cast("double")) - F.lit(float(mean))) / F.lit(float(scale))


def apply_scaler(df: DataFrame, state: Mapping[str, tuple[float, float]], sources: Mapping[str, str],
                 suffix: str = "_z") -> DataFrame:
    """Add ``<feature><suffix>`` columns scaled with frozen statistics."""
    return df.select(
        "*",
        *[scaled(F.col(quote_id(sources[f])), m, s).alias(f"{f}{suffix}") for f, (m, s) in state.items()],
    )
