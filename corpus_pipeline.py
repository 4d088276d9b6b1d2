"""Turns raw documents into clean token sequences for language-model training.

The stages run in this order, each on all that the one before it kept:

1. documents whose language cannot be told are left out;
2. of each group of near-duplicates one document stays;
3. documents that hold a benchmark item are left out;
4. the texts are encoded as SentencePiece ids, in the column ``pieces``.

Rows and columns that a stage keeps stay as they are. Every stage is written as
Parquet below the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.benchmark_leaks import add_leaks
from attrition.llm.languages import UNKNOWN, identify, train
from attrition.llm.near_duplicates import near_duplicates
from attrition.llm.pieces import encode_pieces
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that added columns never clash with the row's own."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are null, have no letter, or take 8 bits a byte or more in every learned language.

    Learns from the rows that have a ``lang``. If none has, only the first two rules count.
    """
    trees = train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(_with_text(docs), trees)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("byte_bits") < 8)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and repeated rows once.

    Two documents are linked if they share four fifths of their five-word shingles.
    """
    folder = run_folder(spark, "kept-documents")
    copies = write_table(near_duplicates(docs).where("not kept").select("doc_id").distinct(), f"{folder}/copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Only ids that occur more than once can have repeated rows, so other texts are not compared.
    ids = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    ids = write_table(ids, f"{folder}/repeated")
    same = kept.doc_id.eqNullSafe(ids.id)
    return kept.join(ids, same, "left_anti").union(kept.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an exact or edited copy of an item of the table ``benchmark``."""
    found = add_leaks(_with_text(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ids under the SentencePiece model in ``TOKENIZER_DIR``."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("piece_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
