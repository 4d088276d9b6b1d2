"""Column roles of a customer export and schema checks that run before any job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns are the id, the label and the numeric features.

    Every other column is categorical, whatever its type, so an integer 0/1
    flag is one-hot encoded rather than scaled.
    """

    id: str = "customerID"
    label: str = "Churn"
    numeric: tuple[str, ...] = ("tenure", "MonthlyCharges", "TotalCharges")
    text_numeric: str | None = "TotalCharges"
    parsed_name: str = "total_charges"

    def categorical(self, columns: list[str]) -> list[str]:
        skip = {self.id, self.label, *self.numeric}
        return [c for c in columns if c not in skip]

    def features(self, columns: list[str]) -> list[str]:
        return list(self.numeric) + self.categorical(columns)

    def numeric_source(self, feature: str) -> str:
        """The clean-set column holding a numeric feature's values."""
        return self.parsed_name if feature == self.text_numeric else feature


DEFAULT_ROLES = ColumnRoles()

_ROLE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature_position", T.IntegerType(), True),
    ]
)


def column_roles(spark: SparkSession, df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """One row per column of ``df``: its role, 1-based position and feature position.

    Features are numbered numerics first, in the roles' order, then the
    categoricals in table order; the id and label have no feature position.
    """
    columns = df.columns
    features = [c for c in roles.numeric if c in columns] + roles.categorical(columns)
    rows = []
    for position, name in enumerate(columns, start=1):
        if name == roles.id:
            role = "id"
        elif name == roles.label:
            role = "label"
        elif name in roles.numeric:
            role = "numeric"
        else:
            role = "categorical"
        fpos = features.index(name) + 1 if name in features else None
        rows.append((name, role, position, fpos))
    return spark.createDataFrame(rows, _ROLE_SCHEMA)


_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("required", T.BooleanType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("type_ok", T.BooleanType(), False),
    ]
)


def _type_ok(dtype: T.DataType | None, numeric_only: bool) -> bool:
    if dtype is None:
        return False
    if isinstance(dtype, _NUMERIC_TYPES):
        return True
    return (not numeric_only) and isinstance(dtype, T.StringType)


def required_column_rows(
    table_name: str,
    schema: T.StructType,
    required: list[str],
    optional: list[str] = (),
    numeric_only: tuple[str, ...] = ("tenure", "MonthlyCharges"),
) -> list[tuple]:
    """Check rows for one table: presence (case-sensitive) and a usable type."""
    types = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name, req in [(c, True) for c in required] + [(c, False) for c in optional]:
        dtype = types.get(name)
        rows.append((table_name, name, req, dtype is not None, _type_ok(dtype, name in numeric_only)))
    return rows


def check_columns(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _CHECK_SCHEMA)


def assert_required(rows: list[tuple], job: str) -> None:
    """Stop ``job`` when a required column is missing or has an unusable type."""
    failed = [f"{r[0]}.{r[1]}" for r in rows if r[2] and not (r[3] and r[4])]
    if failed:
        raise ValueError(f"{job} stopped: required columns missing or unusable: {failed}")


def training_requirements(schema: T.StructType, roles: ColumnRoles = DEFAULT_ROLES, table: str = "accounts"):
    return required_column_rows(table, schema, [roles.id, *roles.numeric, roles.label])


def scoring_requirements(schema: T.StructType, roles: ColumnRoles = DEFAULT_ROLES, table: str = "accounts_drifted"):
    return required_column_rows(table, schema, list(roles.numeric), [roles.id, roles.label])
