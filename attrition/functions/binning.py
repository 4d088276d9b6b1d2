"""Fixed-range histogram bins for drift monitoring.

Bins 1 to 10 split ``[lo, hi]`` evenly (``hi`` itself falls in bin 10); bin 0
holds values below ``lo``, bin 11 values above ``hi`` and bin -1 missing
values (NULL or NaN). A zero-width range puts every in-range value in bin 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BINS = 10
MISSING_BIN = -1
BELOW_BIN = 0
ABOVE_BIN = N_BINS + 1


def range_bin(x: Column, lo: Column, hi: Column) -> Column:
    """Histogram bin of ``x`` for the range ``[lo, hi]``."""
    x = x.cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(MISSING_BIN))
        .when(x < lo, F.lit(BELOW_BIN))
        .when(x > hi, F.lit(ABOVE_BIN))
        .when(hi == lo, F.lit(1))
        .otherwise(
            F.least(
                F.lit(N_BINS),
                (F.floor((x - lo) * F.lit(N_BINS) / (hi - lo)) + F.lit(1)).cast("int"),
            )
        )
        .cast("int")
    )
