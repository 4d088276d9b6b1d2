"""Jobs that split the clean set and fit or apply the preprocessor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.parsing import coerce_number
from attrition.operators import split as split_ops
from attrition.operators.preprocess import Preprocessor, to_long
from attrition.operators.roles import DEFAULT_ROLES
from attrition.operators.scaler import apply_scaler as scale_columns, fit_scaler as fit_scaler_stats, scaler_state
from attrition.operators.vocabulary import collect_vocabulary, fit_vocabulary as fit_vocab
from attrition.plans.accounts import clean_set
from attrition.plans.common import DRIFTED, REQUEST_LOG, job_folder, load, write_table
from attrition.sources.tables import with_file_position

TEST_SIZE = 0.2
SEED = 42


def _numeric_sources() -> dict[str, str]:
    return {f: DEFAULT_ROLES.numeric_source(f) for f in DEFAULT_ROLES.numeric}


def _categorical(df: DataFrame) -> list[str]:
    return DEFAULT_ROLES.categorical([c for c in df.columns if c not in (DEFAULT_ROLES.parsed_name, "label", "split")])


def split_clean_set(clean: DataFrame, folder: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Split a written clean set; every category keeps a row in train, so both splits encode strictly."""
    held = split_ops.last_row_of_each_value(clean, _categorical(clean), DEFAULT_ROLES.id, seed)
    held = write_table(held, f"{folder}/held_for_training")
    return split_ops.stratified_split(clean, "label", DEFAULT_ROLES.id, test_size, seed, held=held)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, repeatable stratified train/test assignment of the clean set."""
    folder = job_folder(spark, "stratified_split")
    clean = write_table(clean_set(spark, tables_dir), f"{folder}/clean")
    return split_clean_set(clean, folder).select(DEFAULT_ROLES.id, "label", "split")


def class_counts_by_split(assigned: DataFrame) -> DataFrame:
    counts = assigned.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    # Per split, a handful of rows: the window runs over the tiny aggregate.
    per_split = Window.partitionBy("split")
    rate = F.sum(F.when(F.col("label") == 1, F.col("n_rows")).otherwise(0)).over(per_split) / F.sum("n_rows").over(
        per_split
    )
    return counts.withColumn("churn_rate", rate)


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows per churn class, with each split's churn rate."""
    return class_counts_by_split(stratified_split(spark, tables_dir))


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of the numeric features of the clean set."""
    return fit_scaler_stats(clean_set(spark, tables_dir), _numeric_sources())


def apply_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise the drifted export with statistics frozen from the clean set."""
    state = scaler_state(fit_scaler(spark, tables_dir))
    drifted = load(spark, tables_dir, DRIFTED).withColumn(
        DEFAULT_ROLES.parsed_name, coerce_number(F.col(DEFAULT_ROLES.text_numeric))
    )
    return scale_columns(drifted, state, _numeric_sources()).select(
        DEFAULT_ROLES.id, *[f"{f}_z" for f in DEFAULT_ROLES.numeric]
    )


def vocabulary_frame(clean: DataFrame) -> DataFrame:
    return fit_vocab(clean, _categorical(clean))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted one-hot vocabulary of every categorical column of the clean set."""
    return vocabulary_frame(clean_set(spark, tables_dir)).select(
        "column_name", "value", "position", "dropped", "feature_name"
    )


def encoder_for(clean: DataFrame, with_scales: bool = False) -> Preprocessor:
    """A preprocessor fitted on ``clean``; without scales it encodes categories only."""
    if with_scales:
        return Preprocessor.fit(clean)
    columns = _categorical(clean)
    return Preprocessor([], collect_vocabulary(fit_vocab(clean, columns)), columns)


def feature_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and order of the preprocessor's output features, fitted on the clean set."""
    return encoder_for(clean_set(spark, tables_dir), with_scales=True).manifest_frame(spark)


def one_hot_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-first indicators of the clean set in long form; an unseen value fails the job."""
    clean = clean_set(spark, tables_dir)
    enc = encoder_for(clean)
    wide = enc.transform(clean, strict=True, keep=[DEFAULT_ROLES.id])
    return to_long(wide, [DEFAULT_ROLES.id], enc.feature_names)


def one_hot_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drifted export encoded with the training vocabulary; unseen values give zeros."""
    enc = encoder_for(clean_set(spark, tables_dir))
    drifted = with_file_position(load(spark, tables_dir, DRIFTED))
    wide = enc.transform(drifted, strict=False, keep=["row_number"])
    return to_long(wide, ["row_number"], enc.feature_names)


def unseen_values(df: DataFrame, source: str, vocab: DataFrame, columns: list[str]) -> DataFrame:
    """Categorical values of ``df`` missing from ``vocab``, counted per column and value."""
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value"),
            F.col(c).isNull().alias("is_null"),
        )
        for c in columns
    ]
    counts = (
        df.select(F.inline(F.array(*cells)))
        .groupBy("column_name", "value", "is_null")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = vocab.select("column_name", "value", "is_null")
    return counts.join(known, ["column_name", "value", "is_null"], "left_anti").select(
        F.lit(source).alias("source"), "column_name", "value", "n_rows"
    )


def unseen_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the drifted export and the request log that training never saw."""
    clean = clean_set(spark, tables_dir)
    columns = _categorical(clean)
    vocab = write_table(fit_vocab(clean, columns), f"{job_folder(spark, 'unseen_category_counts')}/vocabulary")
    return unseen_values(load(spark, tables_dir, DRIFTED), DRIFTED, vocab, columns).unionByName(
        unseen_values(load(spark, tables_dir, REQUEST_LOG), REQUEST_LOG, vocab, columns)
    )


def assigned_clean_set(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The clean set with its split, written once so later steps read a fixed table."""
    clean = write_table(clean_set(spark, tables_dir), f"{folder}/clean")
    return write_table(split_clean_set(clean, folder), f"{folder}/assigned")


def fit_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler statistics and vocabulary fitted on the train rows only, saved for scoring."""
    folder = job_folder(spark, "fit_preprocessor")
    assigned = assigned_clean_set(spark, tables_dir, folder)
    pre = Preprocessor.fit(assigned.filter(F.col("split") == "train"))
    state = write_table(pre.state_frame(spark).coalesce(1), f"{folder}/preprocessor")
    return state.select("kind", "column_name", "value", "position", "dropped", "mean", "scale")


def transform_splits(assigned: DataFrame, pre: Preprocessor, folder: str) -> dict:
    """Write each split preprocessed with the train-fitted state; returns the written tables.

    The columns are the customer id, the features and the label. A test value
    unseen in train fails the job.
    """
    out = {}
    for split in ("train", "test"):
        wide = pre.transform(assigned.filter(F.col("split") == split), strict=True, keep=[DEFAULT_ROLES.id, "label"])
        out[split] = write_table(wide.select(*[c for c in wide.columns if c != "label"], "label"), f"{folder}/{split}")
    return out


def preprocess_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both splits preprocessed with the train-fitted state, in long form; writes each split."""
    folder = job_folder(spark, "preprocess_splits")
    assigned = assigned_clean_set(spark, tables_dir, folder)
    pre = Preprocessor.fit(assigned.filter(F.col("split") == "train"))
    written = transform_splits(assigned, pre, folder)
    parts = [
        to_long(written[s].withColumn("split", F.lit(s)), [DEFAULT_ROLES.id, "split"], pre.feature_names)
        for s in ("train", "test")
    ]
    return parts[0].unionByName(parts[1])


# The jobs of this module, each a function of (spark, tables_dir).
JOBS = (
    "stratified_split", "split_class_counts", "fit_scaler", "apply_scaler", "fit_vocabulary",
    "feature_manifest", "one_hot_strict", "one_hot_lenient", "unseen_category_counts", "fit_preprocessor",
    "preprocess_splits",
)
