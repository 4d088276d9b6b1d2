"""Parsing and cleaning of exported text values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional padding, sign, fraction and exponent.
# Stricter than a cast: Spark also accepts '1d', '2f' and '0x1p3', which an
# export never means as numbers.
PLAIN_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"

# The exported churn text and the label it stands for; anything else is missing.
CHURN_LABELS = {"Yes": 1, "No": 0}


def parse_plain_number(text: Column) -> Column:
    """The number written in ``text``, or NULL when it is not a plain number."""
    return F.when(
        text.rlike(PLAIN_NUMBER), F.regexp_extract(text, PLAIN_NUMBER, 1).try_cast("double")
    )


def coerce_number(text: Column, fill: float = 0.0) -> Column:
    """Parse ``text`` as a plain number, giving ``fill`` where it is not one."""
    return F.coalesce(parse_plain_number(text), F.lit(float(fill)))


def nan_to_null(value: Column) -> Column:
    """Turn NaN into NULL, so that NaN and missing are one thing downstream."""
    return F.when(~F.isnan(value), value)


def encode_label(text: Column, mapping: Mapping[str, int] = CHURN_LABELS) -> Column:
    """Map exact label text to an integer; other text, case and spacing included, is NULL."""
    expr = None
    for key, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(text == F.lit(key), F.lit(int(code)))
    return expr.cast("int")


def is_blank(text: Column) -> Column:
    """True for text that is empty or only white space."""
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(False))
