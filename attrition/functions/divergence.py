"""Jensen-Shannon divergence of two histograms, computed from bin counts.

For distributions p and q with m = (p + q) / 2, the divergence in base 2 is
(KL(p, m) + KL(q, m)) / 2; it lies in [0, 1], is symmetric, and empty bins add
nothing. A bin where only p has mass adds p_i / 2, so callers need only list
the bins where q has mass (plus any others they have) together with both
totals: the mass of the unlisted p bins is 1 minus the listed p mass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def js_divergence(
    bins: DataFrame,
    keys: Sequence[str],
    p: str = "p",
    q: str = "q",
    p_total: str = "p_total",
    q_total: str = "q_total",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` group with ``distance``, ``p_total`` and ``q_total``.

    ``bins`` holds one row per group and bin with the counts ``p`` and ``q``
    and the group totals ``p_total`` and ``q_total`` (constant in a group).
    Every bin where ``q`` is positive must be present. Groups where either
    total is 0 get a NULL distance. ``extra`` aggregates are computed in the
    same pass and returned after the distance.
    """
    pi = F.try_divide(F.col(p).cast("double"), F.col(p_total).cast("double"))
    qi = F.try_divide(F.col(q).cast("double"), F.col(q_total).cast("double"))
    mi = (pi + qi) / F.lit(2.0)
    term = F.coalesce(F.when(pi > 0, pi * F.log2(pi / mi)), F.lit(0.0)) + F.coalesce(
        F.when(qi > 0, qi * F.log2(qi / mi)), F.lit(0.0)
    )
    summed = bins.groupBy(*keys).agg(
        F.sum(term).alias("__terms"),
        F.sum(pi).alias("__p_listed"),
        F.max(p_total).alias("__p_total"),
        F.max(q_total).alias("__q_total"),
        *extra,
    )
    unlisted_p = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("__p_listed"))
    distance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("__terms") + unlisted_p) / F.lit(2.0)))
    return summed.select(
        *keys,
        F.when((F.col("__p_total") > 0) & (F.col("__q_total") > 0), distance).alias("distance"),
        F.col("__p_total").alias("p_total"),
        F.col("__q_total").alias("q_total"),
        *[c for c in summed.columns if c not in keys and not c.startswith("__")],
    )
