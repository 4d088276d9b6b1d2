"""Different spellings of one category, found over several tables and united.

Exports from different systems write 'Month-to-month' and 'month-to-month ' for
the same thing. Left alone, each spelling becomes a feature of its own, and a
change of spelling looks like drift.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.names import quote_id

#: Changed spellings of a column that are sent to every task, in bytes of text.
BROADCAST_BYTES = 16_000_000

#: The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_spelling(value: str) -> str:
    """``value`` composed (NFC), in lower case, with single spaces inside and none around it."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", value).lower()).strip(" ")


def spellings(tables: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Every value as written, with the spelling to use: ``column_name, value, category, n_rows``.

    Values of a column with equal ``plain_spelling`` are one category, named by
    its most frequent spelling in all tables together (ties: the first in
    code-point order). NULLs are left out. Rows are counted before anything
    else, so only distinct values are compared.
    """
    counted = None
    for df in tables:
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(quote_id(c)).alias("value")) for c in columns]
        counts = df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("column_name", "value").count()
        counted = counts if counted is None else counted.unionByName(counts)

    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_spelling)

    summed = counted.groupBy("column_name", "value").agg(F.sum("count").alias("n_rows"))
    best = Window.partitionBy("column_name", "plain").orderBy(F.desc("n_rows"), "value")
    return summed.withColumn("plain", plain("value")).select("column_name", "value", F.first("value").over(best).alias("category"), "n_rows")


def unite(df: DataFrame, found: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with every value of ``columns`` replaced by its category in ``found`` (see ``spellings``).

    Only spellings that change are joined. They are measured first: ``found`` can
    be large for its other values, and a join by a column of few values that
    shuffles the rows would bring most of them to one task.
    """
    changes = found.where("value != category").where(F.col("column_name").isin(list(columns)))
    size = F.sum(F.octet_length("value") + F.octet_length("category")).alias("size")
    sizes = {r["column_name"]: r["size"] for r in changes.groupBy("column_name").agg(size).collect()}  # one row per column
    changed = [c for c in columns if c in sizes]
    out = df
    for i, column in enumerate(changed):
        new = changes.where(F.col("column_name") == column).select(F.col("value").alias(f"__value{i}"), F.col("category").alias(f"__category{i}"))
        if sizes[column] <= BROADCAST_BYTES:
            new = F.broadcast(new)
        out = out.join(new, F.col(quote_id(column)) == F.col(f"__value{i}"), "left")
    united = {c: F.coalesce(F.col(f"__category{i}"), F.col(quote_id(c))) for i, c in enumerate(changed)}
    return out.select(*[united.get(c, F.col(quote_id(c))).alias(c) for c in df.columns])
