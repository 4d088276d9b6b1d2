"""Gradient-boosted trees with MLlib, packaged with the frozen preprocessor.

A saved model is a ``PipelineModel`` of three stages -- the lenient
preprocessing projection (a ``SQLTransformer``), a ``VectorAssembler`` and
the ``GBTClassificationModel`` -- next to the preprocessor state as Parquet.
Loading it back needs nothing but MLlib, and it scores batch and streaming
DataFrames alike, with no Python UDF and no shuffle.

MLlib boosts with first-order steps (Friedman, 2001) where XGBoost uses
second-order steps with regularised leaves, so trees and probabilities
differ from XGBoost's for the same settings; quality is comparable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators.preprocess import Preprocessor, model_column, quote_id

# Models fitted at the same time; each needs the driver for every level of every tree.
SIDE_BY_SIDE = 4
# Rows in a partition when fitting or scoring, about. Every level of every tree starts two tasks for each
# partition, so small partitions cost more than they save.
PARTITION_ROWS = 300_000


@dataclass(frozen=True)
class BoostingParams:
    """Training settings; the defaults are the configured production run."""

    learning_rate: float = 0.1
    max_depth: int = 5
    n_estimators: int = 100
    seed: int = 42
    max_bins: int = 256
    objective: str = "binary:logistic"

    def as_rows(self) -> list[tuple[str, float | None, str | None]]:
        return [
            ("learning_rate", float(self.learning_rate), None),
            ("max_depth", float(self.max_depth), None),
            ("n_estimators", float(self.n_estimators), None),
            ("objective", None, self.objective),
        ]


def _assembler(n_features: int) -> VectorAssembler:
    return VectorAssembler(inputCols=[model_column(i) for i in range(1, n_features + 1)], outputCol="features")


def train_gbt(train: DataFrame, n_features: int, params: BoostingParams = BoostingParams(),
              label: str = "label") -> GBTClassificationModel:
    """Fit boosted trees with logistic loss on positional feature columns.

    No class weights, tuning or early stopping.
    """
    return train_several(train, n_features, [params], label)[0]


def in_even_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of up to about ``PARTITION_ROWS`` rows, or as it is if it has less than a third of that in all.

    Written tables are small for their rows, so Spark reads millions of
    rows in few partitions, and as few tasks would do the whole fit or
    apply all the trees.
    """
    n = rows.count()
    if n <= PARTITION_ROWS // 3:
        return rows
    return rows.repartition(max(math.ceil(n / PARTITION_ROWS), rows.sparkSession.sparkContext.defaultParallelism))


def train_several(train: DataFrame, n_features: int, settings: Sequence[BoostingParams],
                  label: str = "label") -> list[GBTClassificationModel]:
    """Fit one model for each of the ``settings``, ``SIDE_BY_SIDE`` at a time.

    The assembled training rows are cached once for all fits, since every
    iteration rescans them.
    """
    assembled = _assembler(n_features).transform(in_even_partitions(train)).select("features", F.col(label).cast("double").alias("label"))
    assembled = assembled.persist()
    try:
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            fit = inheritable_thread_target(train.sparkSession)(lambda params: _trees(params).fit(assembled))
            return list(pool.map(fit, settings))
    finally:
        assembled.unpersist()


def _trees(params: BoostingParams) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        lossType="logistic",
        maxIter=params.n_estimators,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        seed=params.seed,
        maxBins=params.max_bins,
        cacheNodeIds=False,
        checkpointInterval=10,
    )


def tree_summary(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """One row per tree: ``tree_index, n_nodes, weight``."""
    rows = [(i, int(t.numNodes), float(w)) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    schema = T.StructType(
        [
            T.StructField("tree_index", T.IntegerType(), False),
            T.StructField("n_nodes", T.IntegerType(), False),
            T.StructField("weight", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, run_name: str, pre: Preprocessor, model: GBTClassificationModel) -> DataFrame:
    """Each feature's share of the trees' error reduction, ranked from 1; ties by position."""
    shares = model.featureImportances.toArray().tolist()
    named = [(position, name, shares[position - 1]) for position, name, _, _ in pre.manifest()]
    ranked = sorted(named, key=lambda f: (-f[2], f[0]))
    return spark.createDataFrame(
        [(run_name, *f, rank) for rank, f in enumerate(ranked, start=1)],
        "run_name string, position int, feature string, importance double, importance_rank int",
    )


def scoring_pipeline(pre: Preprocessor, model: GBTClassificationModel, strict: bool = False) -> PipelineModel:
    """Raw export rows in, ``probability`` and ``prediction`` out."""
    return PipelineModel(
        stages=[SQLTransformer(statement=pre.model_statement(strict)), _assembler(len(pre.feature_names)), model]
    )


def churn_probability(scored: DataFrame, probability: str = "probability") -> F.Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col(probability))[1]


def score(pipeline: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``probability`` of churn and ``pred`` (probability > threshold)."""
    scored = pipeline.transform(df)
    p = churn_probability(scored)
    return scored.select(*[F.col(quote_id(k)) for k in keep], p.alias("probability")).withColumn(
        "pred", (F.col("probability") > F.lit(threshold)).cast("int")
    )


def save_model(spark: SparkSession, pipeline: PipelineModel, pre: Preprocessor, folder: str) -> None:
    """Write the pipeline and the preprocessor state below ``folder``."""
    pipeline.write().save(f"{folder}/pipeline")
    pre.state_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/preprocessor")


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, Preprocessor]:
    pipeline = PipelineModel.load(f"{folder}/pipeline")
    pre = Preprocessor.from_state(spark.read.parquet(f"{folder}/preprocessor"))
    return pipeline, pre
