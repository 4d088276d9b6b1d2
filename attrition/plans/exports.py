"""Jobs over customer exports as files, and the comparison of two exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.names import quote_id
from attrition.operators.model import BoostingParams, load_model, score
from attrition.operators.roles import DEFAULT_ROLES, ColumnRoles
from attrition.operators.spellings import spellings, unite
from attrition.plans.common import ACCOUNTS, DRIFTED, REQUEST_LOG, job_folder, load, write_table
from attrition.plans.features import SEED, TEST_SIZE
from attrition.plans.training import CONFIGURED_AUC_THRESHOLD, publish_run, run_on_export
from attrition.session import content_fingerprint
from attrition.sources.csv import files_by_header, read_csv_export


def export_schema(columns: list[str], roles: ColumnRoles = DEFAULT_ROLES) -> T.StructType:
    """Types by role, not by content: numeric features are numbers, all else is text.

    An id or a category made only of digits therefore stays as written.
    """
    numbers = [c for c in roles.numeric if c != roles.text_numeric]
    return T.StructType([T.StructField(c, T.DoubleType() if c in numbers else T.StringType(), True) for c in columns])


def read_export(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """A customer export's CSV files, typed by role; each file must have the ``required`` columns."""
    columns = dict.fromkeys(c for header in files_by_header(spark, path) for c in header)
    return read_csv_export(spark, path, export_schema(list(columns)), required)


def train_and_score_files(spark: SparkSession, labelled: str, unlabelled: str,
                          auc_threshold: float = CONFIGURED_AUC_THRESHOLD, params: BoostingParams = BoostingParams(),
                          test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Train, evaluate and gate on one export's CSV files, then score every row of another's.

    ``labelled`` and ``unlabelled`` are files or folders of files. The run is
    recorded, its model published only when its AUC is above the threshold, and
    the scores written as a table: ``customerID, probability, pred``. Scoring
    uses this run's model even if the gate rejects it. Every scored file must
    have all columns that the model reads.
    """
    roles = DEFAULT_ROLES
    raw = read_export(spark, labelled, [roles.id, *roles.numeric, roles.label])
    run, _ = run_on_export(raw, content_fingerprint(spark, labelled), params, test_size, seed)
    publish_run(spark, run, auc_threshold)
    pipeline, pre = load_model(spark, run.model_path)
    rows = read_export(spark, unlabelled, [*roles.numeric, *pre.categorical_columns])
    if roles.id not in rows.columns:
        rows = rows.withColumn(roles.id, F.lit(None).cast("string"))
    return write_table(score(pipeline, rows, [roles.id]), f"{run.folder}/scored")


def customer_changes(before: DataFrame, after: DataFrame, features: list[str], key: str = "customerID") -> DataFrame:
    """Compare two exports customer by customer: ``key, status, changed_columns``.

    ``status`` is the first that applies: 'ambiguous' if either export alone has
    rows of the customer that differ in a feature, 'added' or 'missing' if only
    ``after`` or only ``before`` has the customer, 'changed' if any feature
    differs, else 'unchanged'. Values are compared as given; NULL equals NULL,
    NaN equals NaN, and NULL differs from NaN. Rows without a key are left out.

    One aggregate over both exports together: the smallest and largest row of
    each side say whether its rows agree, so repeats collapse before the
    shuffle and no join is needed.
    """
    row = F.struct(*[F.col(quote_id(c)).alias(f"f{i}") for i, c in enumerate(features)])

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(quote_id(key)).isNotNull()).select(F.col(quote_id(key)), F.lit(name).alias("side"), row.alias("row"))

    def of(name: str) -> F.Column:
        return F.when(F.col("side") == name, F.col("row"))

    per_key = side(before, "before").unionByName(side(after, "after")).groupBy(quote_id(key)).agg(
        F.min(of("before")).alias("b"), F.max(of("before")).alias("b2"),
        F.min(of("after")).alias("a"), F.max(of("after")).alias("a2"),
    )
    changed = F.filter(F.array(*[
        F.when(~F.col(f"b.f{i}").eqNullSafe(F.col(f"a.f{i}")), F.lit(c)) for i, c in enumerate(features)
    ]), lambda c: c.isNotNull())
    status = (
        F.when(~F.col("b").eqNullSafe(F.col("b2")) | ~F.col("a").eqNullSafe(F.col("a2")), "ambiguous")
        .when(F.col("b").isNull(), "added")
        .when(F.col("a").isNull(), "missing")
        .when(F.size("changed") > 0, "changed")
        .otherwise("unchanged")
    )
    none = F.array().cast("array<string>")
    return per_key.withColumn("changed", changed).withColumn("status", status).select(
        quote_id(key), "status", F.when(F.col("status") == "changed", F.col("changed")).otherwise(none).alias("changed_columns")
    )


def customer_changes_between_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is new, who is gone and whose features changed between the labelled and the later export."""
    before, after = load(spark, tables_dir, ACCOUNTS), load(spark, tables_dir, DRIFTED)
    skip = (DEFAULT_ROLES.id, DEFAULT_ROLES.label)
    return customer_changes(before, after, [c for c in before.columns if c not in skip])


def harmonise_tables(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Unite the spellings of each category in all customer data, and write the three tables to ``folder``.

    Covers the categorical columns that hold text. Returns the spellings found (see ``spellings``).
    """
    tables = {name: load(spark, tables_dir, name) for name in (ACCOUNTS, DRIFTED, REQUEST_LOG)}
    types = dict(tables[ACCOUNTS].dtypes)
    columns = [c for c in DEFAULT_ROLES.categorical(tables[ACCOUNTS].columns) if types[c] == "string"]
    found = write_table(spellings(tables.values(), columns), f"{folder}/spellings")
    for name, df in tables.items():
        write_table(unite(df, found, columns), f"{folder}/{name}.parquet")
    return found


def harmonise_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category value as written, with the spelling that replaces it in the tables written."""
    return harmonise_tables(spark, tables_dir, job_folder(spark, "harmonised"))


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = ("customer_changes_between_exports", "harmonise_categories")
