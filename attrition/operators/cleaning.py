"""Cleaning of the labelled export: repeats, conflicting re-exports, bad labels.

A customer export can hold exact repeats of a row and re-exports of a
customer with changed values. Exact repeats count once; a customer id with
two or more differing rows is conflicting and all its rows are left out;
rows whose label text is not one of the known values are left out too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.names import quote_id
from attrition.functions.parsing import CHURN_LABELS, coerce_number, encode_label, is_blank, nan_to_null
from attrition.operators.roles import DEFAULT_ROLES, ColumnRoles


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL, NaN to NaN) with ``n_copies``.

    Partial aggregation collapses repeats inside each task before the shuffle.
    """
    return raw.groupBy(*[quote_id(c) for c in raw.columns]).agg(F.count(F.lit(1)).alias("n_copies"))


def _valid_label(raw: DataFrame, roles: ColumnRoles) -> F.Column:
    return F.coalesce(F.col(quote_id(roles.label)).isin(list(CHURN_LABELS)), F.lit(False))


def clean_accounts(raw: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """The clean training set: one valid row per customer id.

    One shuffle keyed by id: the smallest and largest row of each id (as
    structs) are equal exactly when all its rows are identical, so conflicting
    ids are found without listing their rows. Adds ``total_charges`` (the
    parsed text, 0.0 where unparseable) and the integer ``label``; NaN bills
    become NULL; the raw label column is dropped.
    """
    rest = [c for c in raw.columns if c != roles.id]
    row = F.struct(*[F.col(quote_id(c)) for c in rest])
    per_id = raw.groupBy(quote_id(roles.id)).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    single = per_id.filter(F.col("lo").eqNullSafe(F.col("hi"))).select(quote_id(roles.id), "lo.*")
    valid = single.filter(_valid_label(single, roles))
    return finish_clean(valid, roles)


def finish_clean(valid: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Typed columns of a clean row: NaN to NULL, parsed charges, integer label."""
    cols = []
    for c in valid.columns:
        if c == roles.label:
            continue
        if isinstance(valid.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(quote_id(c))).alias(c))
        else:
            cols.append(F.col(quote_id(c)))
    if roles.text_numeric and roles.text_numeric in valid.columns:
        cols.append(coerce_number(F.col(quote_id(roles.text_numeric))).alias(roles.parsed_name))
    if roles.label in valid.columns:
        cols.append(encode_label(F.col(quote_id(roles.label))).alias("label"))
    return valid.select(cols)


def classify_rows(raw: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Distinct raw rows with ``n_copies`` and ``reason`` (NULL for rows kept).

    ``conflicting_id`` when the id has two or more distinct rows, otherwise
    ``bad_label`` when the label text is not a known value.
    """
    rows = distinct_rows(raw)
    per_id = rows.groupBy(F.col(quote_id(roles.id)).alias("__id")).agg(F.count(F.lit(1)).alias("__n_distinct"))
    joined = rows.join(per_id, rows[quote_id(roles.id)].eqNullSafe(per_id["__id"]))
    reason = F.when(F.col("__n_distinct") > 1, F.lit("conflicting_id")).when(
        ~_valid_label(joined, roles), F.lit("bad_label")
    )
    return joined.select(*[rows[quote_id(c)] for c in rows.columns], reason.alias("reason"))


def kept_rows(classified: DataFrame) -> DataFrame:
    """Raw columns of the rows ``classify_rows`` keeps (one per id)."""
    return classified.filter(F.col("reason").isNull()).drop("reason", "n_copies")


def left_out_rows(classified: DataFrame) -> DataFrame:
    """Rows ``classify_rows`` leaves out, with their reason and copy count."""
    return classified.filter(F.col("reason").isNotNull())


def duplicate_ids(raw: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Ids in two or more rows, with their row and distinct-row counts."""
    return (
        distinct_rows(raw)
        .groupBy(quote_id(roles.id))
        .agg(F.sum("n_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_rows") >= 2)
        .select(quote_id(roles.id), "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))
    )


def _value_key(df: DataFrame, c: str) -> F.Column:
    """A text key for distinct counting that keeps values distinct as written."""
    dtype = df.schema[c].dataType
    col = F.col(quote_id(c))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls, blanks, NaNs and distinct values of every column of ``df``.

    Values are unpivoted to ``(column, value)``; a first aggregation reduces
    them to distinct values per column (partially, before the shuffle), a
    second one sums per column. Exact, in two small shuffles.
    """
    entries = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        text = isinstance(dtype, T.StringType)
        floating = isinstance(dtype, (T.DoubleType, T.FloatType))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                _value_key(df, c).alias("value"),
                (is_blank(F.col(quote_id(c))) if text else F.lit(False)).alias("blank"),
                (F.coalesce(F.isnan(F.col(quote_id(c))), F.lit(False)) if floating else F.lit(False)).alias("nan"),
            )
        )
    long = df.select(F.inline(F.array(*entries)))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("blank").alias("n_blank"),
        F.count_if("nan").alias("n_nan"),
    )
    return per_value.groupBy("column_name").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.sum("n_blank").cast("long").alias("n_blank"),
        F.sum("n_nan").cast("long").alias("n_nan"),
        F.count("value").alias("n_distinct"),
    ).select("table_name", "column_name", "n_rows", "n_null", "n_blank", "n_nan", "n_distinct")
