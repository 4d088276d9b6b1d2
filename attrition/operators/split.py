"""Exact, repeatable stratified train/test split.

The test split has ``ceil(test_size * n)`` rows, shared among classes by
largest remainder of ``test_size * n_class`` (floors first, leftovers to the
largest fractions, ties to the smaller label). Within a class, rows are
ordered by the MD5 of ``'<seed>:<key>'`` (then the key) and the first
``quota`` rows go to test, so membership depends only on the rows, the seed
and the key -- never on partitioning or row order.

A window partitioned by the label alone would rank each class in one task.
Instead rows are counted per class and hash prefix. Running counts over that
small table show in which prefix the last test row of each class lies, and only
the rows of that prefix are ranked. The result is one cut-off per class, and
each row is assigned by comparing its own hash with it.

Rows can be held back for training (``last_row_of_each_value``), so that an
encoder fitted on the train split knows every category of the test split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.hashing import seeded_md5
from attrition.functions.names import quote_id

MAX_CLASSES = 1000
# Hex digits of the hash by which rows are counted: 65,536 buckets a class.
PREFIX_DIGITS = 4
# Sorts after every hash, so rows held back for training come last.
HELD_MARK = "~"


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class for an exact stratified split (largest remainder)."""
    if any(k is None for k in class_counts):
        raise ValueError("stratified split: the label has missing values")
    small = [k for k, v in class_counts.items() if v < 2]
    if small:
        raise ValueError(f"stratified split: classes {small} have fewer than two rows")
    share = Fraction(str(test_size))
    if not 0 < share < 1:
        raise ValueError("stratified split: test_size must lie strictly between 0 and 1")
    n = sum(class_counts.values())
    n_test = math.ceil(share * n)
    if n_test < len(class_counts) or n - n_test < len(class_counts):
        raise ValueError(
            f"stratified split: {n_test} test rows cannot hold all {len(class_counts)} classes"
        )
    exact = {k: share * v for k, v in class_counts.items()}
    quotas = {k: math.floor(x) for k, x in exact.items()}
    leftover = n_test - sum(quotas.values())
    order = sorted(class_counts, key=lambda k: (-(exact[k] - quotas[k]), k))
    for k in order[:leftover]:
        quotas[k] += 1
    return quotas


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class, checked to be few enough to handle on the driver."""
    counts = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"stratified split: more than {MAX_CLASSES} classes")
    return {r[label]: r["count"] for r in counts}


def _order(key: str, seed: int) -> Column:
    return F.concat(seeded_md5(F.col(quote_id(key)), seed), F.col(quote_id(key)).cast("string"))


def last_row_of_each_value(df: DataFrame, columns: Sequence[str], key: str = "customerID", seed: int = 42) -> DataFrame:
    """The ``key`` of one row for each value of each of ``columns``: the last one in the split's order.

    The last row of each combination of values is found first, so that only
    those rows are multiplied by the number of columns.
    """
    values = [F.col(quote_id(c)).cast("string").alias(f"__value{i}") for i, c in enumerate(columns)]
    rows = df.select(F.struct(_order(key, seed).alias("order"), F.col(quote_id(key)).alias("key")).alias("__row"), *values)
    combined = rows.groupBy(*[f"__value{i}" for i in range(len(columns))]).agg(F.max("__row").alias("__row"))
    cells = [F.struct(F.lit(c).alias("name"), F.col(f"__value{i}").alias("value")) for i, c in enumerate(columns)]
    last = combined.select("__row", F.inline(F.array(*cells))).groupBy("name", "value").agg(F.max("__row")["key"].alias(key))
    return last.select(quote_id(key)).distinct()


def _per_class(label: str, values: dict) -> Column:
    """The value of the row's class; null for classes that have none."""
    out = F.lit(None)
    for k, v in values.items():
        out = F.when(F.col(label) == F.lit(k), F.lit(v)).otherwise(out)
    return out


def _cut_offs(ordered: DataFrame, label: str, quotas: dict) -> dict:
    """Per class, the place in the order of its last test row."""
    running = Window.partitionBy(label).orderBy("__prefix").rowsBetween(Window.unboundedPreceding, 0)
    quota = _per_class(label, quotas)
    tagged = ordered.select(label, "__order", F.substring("__order", 1, PREFIX_DIGITS).alias("__prefix"))
    last = (
        tagged.groupBy(label, "__prefix")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(running) - F.col("n"))
        .where((F.col("before") < quota) & (F.col("before") + F.col("n") >= quota))
        .collect()  # one row per class
    )
    inside = tagged.where(F.col("__prefix") == _per_class(label, {r[label]: r["__prefix"] for r in last}))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__order"))
    rest = _per_class(label, {r[label]: quotas[r[label]] - r["before"] for r in last})
    return {r[label]: r["__order"] for r in inside.withColumn("rank", rank).where(F.col("rank") == rest).collect()}


def stratified_split(
    df: DataFrame,
    label: str = "label",
    key: str = "customerID",
    test_size: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
    held: DataFrame | None = None,
) -> DataFrame:
    """``df`` with a ``split`` column of 'train' or 'test'. ``key`` must be unique.

    Rows whose key is in ``held`` go to test only if their class has no other
    rows left for it. ``df`` is read three times to find the cut-offs, so pass
    a written table rather than a long plan.
    """
    quotas = split_quotas(class_counts(df, label), test_size)
    order = _order(key, seed)
    if held is not None:
        df = df.join(held.select(quote_id(key), F.lit(HELD_MARK).alias("__held")), key, "left")
        order = F.concat(F.coalesce("__held", F.lit("")), order)
    ordered = df.withColumn("__order", order)
    cut = _per_class(label, _cut_offs(ordered, label, quotas))
    test = F.coalesce(F.col("__order") <= cut, F.lit(False))
    return ordered.withColumn(split_col, F.when(test, "test").otherwise("train")).drop("__order", "__held")
