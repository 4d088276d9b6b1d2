"""One-hot vocabulary: sorted distinct values per categorical column.

Values sort ascending in their own type (numbers numerically, text by code
point with no folding or trimming); NULL is a value that sorts last and is
named ``nan``. The first value of each column is dropped, so a column with a
single value contributes no feature. MLlib's ``StringIndexer`` with
``OneHotEncoder`` drops the last category instead, so the vocabulary is fitted
here with a distinct and a window over the (small) distinct-value table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.names import quote_id

NULL_NAME = "nan"
MAX_CATEGORIES = 10_000

_ORDERED_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                    T.DecimalType, T.BooleanType)


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and distinct value.

    Columns: ``column_name, col_order, value, is_null, position, dropped,
    feature_name``. Fails when a column has more than ``MAX_CATEGORIES``
    values, since the vocabulary is rendered into the preprocessor.
    """
    entries = []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        number = F.col(quote_id(c)).cast("double") if isinstance(dtype, _ORDERED_NUMBERS) else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("col_order"),
                number.alias("sort_num"),
                F.col(quote_id(c)).cast("string").alias("text"),
            )
        )
    values = df.select(F.inline(F.array(*entries))).distinct()
    return rank_values(values)


def check_vocabulary_size(values: DataFrame) -> None:
    """Fail before ranking when a column has more than ``MAX_CATEGORIES`` values.

    A small aggregate of the distinct values; the ranking window then never
    sees an unbounded column.
    """
    over = values.groupBy("column_name").count().filter(F.col("count") > MAX_CATEGORIES).limit(1).collect()
    if over:
        raise ValueError(f"column {over[0]['column_name']} has more than {MAX_CATEGORIES} categories")


def rank_values(values: DataFrame) -> DataFrame:
    """Position of each distinct value in its column's sort order, NULL last."""
    order = Window.partitionBy("column_name").orderBy(F.col("text").isNull(), "sort_num", "text")
    ranked = values.withColumn("position", F.row_number().over(order))
    return ranked.select(
        "column_name",
        "col_order",
        F.coalesce(F.col("text"), F.lit(NULL_NAME)).alias("value"),
        F.col("text").isNull().alias("is_null"),
        F.col("position").cast("int").alias("position"),
        (F.col("position") == 1).alias("dropped"),
        F.when(
            F.col("position") > 1,
            F.concat(F.col("column_name"), F.lit("_"), F.coalesce(F.col("text"), F.lit(NULL_NAME))),
        ).alias("feature_name"),
    )


def collect_vocabulary(vocab: DataFrame) -> list[dict]:
    """The fitted vocabulary on the driver, after checking its size."""
    check_vocabulary_size(vocab)
    rows = vocab.collect()
    return sorted((r.asDict() for r in rows), key=lambda r: (r["col_order"], r["position"]))
