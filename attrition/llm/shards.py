"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's stable key and the number of shards decide its shard, without a table
of ring positions. When a shard is appended, about ``1 / (n + 1)`` of the rows
move, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

#: Rows of a shard that one task numbers at once, on average.
ROWS_A_RANGE = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps until one lands past the last shard."""
    state = keys.astype(np.uint64)
    at = np.full(len(state), -1, np.int64)
    moving = np.arange(len(state))
    jump = np.zeros(len(state), np.int64)
    while len(moving):
        at[moving] = jump
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((at[moving] + 1) * (2.0**31 / ((state >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        on = jump < shards
        moving, state, jump = moving[on], state[on], jump[on]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard (from 0) of each row by a hash of its key; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for h in hashes:
            yield pd.Series(jump_hash(h.to_numpy().view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int, order: list[str] | None = None) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` there and its shard after one more is appended.

    Slots count from 0 without gaps. Each shard is numbered by ranges of the
    key's hash: their row counts give the first slot of each range, so that no
    task holds a whole shard. Rows with equal keys share a shard and take
    neighbouring slots, in the order of the columns ``order``. An empty table
    gives an empty result. Columns of the input named ``shard``, ``slot`` or
    ``grown_shard`` are replaced.
    """
    ranges = max(1, df.count() // (ROWS_A_RANGE * shards))
    spread = F.pmod(F.shiftright(F.xxhash64(F.xxhash64(F.col(key))), 8), F.lit(ranges))
    placed = df.drop("shard", "slot", "grown_shard").select(
        "*",
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        spread.alias("__range"),
    )
    counts = placed.groupBy("shard", "__range").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy("shard", "__range").orderBy(F.xxhash64(key), key, *(order or []))
    numbered = placed.withColumn("__row", F.row_number().over(within))
    return numbered.join(first, ["shard", "__range"]).select(
        *(F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot", "grown_shard")),
        "shard",
        (F.col("__first") + F.col("__row") - 1).alias("slot"),
        "grown_shard",
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Place every document in a shard by its id; returns sizes, text checksums and places."""
    text = F.encode(F.col("text"), "UTF-8")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    placed = assign_shards(documents, "doc_id", shards, ["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
