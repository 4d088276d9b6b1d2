"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

A text's features are its words and pairs of words, and the same for the words'
shapes. A shape says how a word is written: runs of small letters, capitals,
digits or one sign count once, and a word that repeats the one before has a
shape of its own. Shapes let the model judge words that it has never seen. Each
feature is hashed to a slot; a text's score is a sparse dot product of its slots
with the weights.

Training follows McMahan et al. (2013): each slot has its own learning rate, and
weights that do not help stay zero. Several shards of the labelled texts are
trained at the same time and their states averaged slot by slot; the next round
starts from the average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.arrays import Words, mix, slices, span_hashes
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table

SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS

#: A character's kind in a word's shape: letters a and A, digits 0, signs themselves; beyond ASCII as small letters.
_KIND = np.array([ord("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c) for c in map(chr, range(128))]
                 + [ord("a")] * 128, np.uint8)
_AGAIN = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class LeaderSettings:
    """Step size, its damping, and the L1 and L2 penalties of the updates; passes over a shard per round."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    rounds: int = 2
    shards: int = 8
    #: Labelled texts that are learned from at most; beyond it, a repeatable sample.
    most_texts: int = 200_000


def _shapes(words: Words, raw: np.ndarray) -> np.ndarray:
    """A hash of each word's shape."""
    kinds = _KIND[raw]
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[words.starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    out = span_hashes(kinds[kept], place[words.starts], place[words.ends])
    again = np.zeros(len(out), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = words.limits[:-1][words.limits[:-1] < words.limits[1:]]
    again[first] = False
    return np.where(again, _AGAIN, out)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of all texts in one array each, and the texts' limits in them.

    The values of a text's words, pairs, shapes and pairs of shapes each have
    length 1. Slot 0 is the bias, which every text has, an empty one too.
    """
    words = Words(texts)
    shapes = _shapes(words, words.raw)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.limits))
    inner = rows[1:] == rows[:-1]
    parts = [(np.arange(len(texts)) << SLOT_BITS, np.ones(len(texts)))]
    for view, hashes in enumerate((words.hashes, shapes)):
        pairs = mix(hashes[:-1] * np.uint64(31) + hashes[1:])[inner]
        for size, (row, grams) in enumerate(((rows, hashes), (rows[1:][inner], pairs))):
            slots = mix(grams + np.uint64(2 * view + size)) % np.uint64(SLOTS - 1) + np.uint64(1)
            keys, counts = np.unique(row << SLOT_BITS | slots.astype(np.int64), return_counts=True)
            values = np.sqrt(counts)
            norms = np.sqrt(np.bincount(keys >> SLOT_BITS, values**2, len(texts)))
            parts.append((keys, values / norms[keys >> SLOT_BITS]))
    keys, values = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return keys & (SLOTS - 1), values[order], np.searchsorted(keys >> SLOT_BITS, np.arange(len(texts) + 1))


def weights_of(z: np.ndarray, n: np.ndarray, s: LeaderSettings) -> np.ndarray:
    """The weights that a state stands for."""
    return np.where(np.abs(z) > s.l1, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2), 0.0)


def learn(z: np.ndarray, n: np.ndarray, texts: pa.Array, labels: np.ndarray, s: LeaderSettings) -> None:
    """Update the state with each text in turn."""
    slots, values, limits = features(texts)
    for a, b, label in zip(limits[:-1].tolist(), limits[1:].tolist(), labels.tolist()):
        at, x = slots[a:b], values[a:b]
        had, w = n[at], weights_of(z[at], n[at], s)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        now = had + g * g
        # A slot that two features of a text share keeps the last one's update.
        z[at] += g - (np.sqrt(now) - np.sqrt(had)) / s.alpha * w
        n[at] = now


def scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 of each text (null: an empty text)."""
    slots, values, limits = features(texts)
    sums = np.add.reduceat(weights[slots] * values, limits[:-1]) if len(texts) else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def train(documents: DataFrame, labels: DataFrame, settings: LeaderSettings = LeaderSettings(), key: str = "doc_id",
          label: str = "quality", text: str = "text") -> np.ndarray:
    """The weights learned from labelled documents; a weight for each slot.

    ``labels`` gives documents a label of 0 or 1; null labels are left out, and
    so are keys without a document. At most about ``most_texts`` labels are used,
    chosen by a hash of their key, so their texts and the shards are bounded.
    Without labels all weights are 0, and every score is then 0.5.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("double").alias("__label"))
    order = F.xxhash64(key)
    share = min(1.0, settings.most_texts / max(known.count(), 1))
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key).select(
        F.pmod(F.xxhash64(order), F.lit(settings.shards)).alias("shard"), order.alias("place"), "__text", "__label"
    )
    rows = write_table(rows, f"{run_folder(spark, 'quality')}/labelled")
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    for _ in range(settings.rounds):
        start = spark.sparkContext.broadcast((z, n))

        def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, state = None, None
            for batch in batches:
                numbers = batch.column("shard").to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
                for a, b in zip(edges[:-1], edges[1:]):
                    if a < b and numbers[a] != shard:
                        if state:
                            yield moved(*state)
                        shard, state = numbers[a], tuple(x.copy() for x in start.value)
                    for part in slices(batch.slice(a, b - a), "__text"):
                        learn(*state, part.column("__text"), part.column("__label").to_numpy(), settings)
            if state:
                yield moved(*state)

        def moved(z: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            at = np.flatnonzero(n != start.value[1])
            return pa.RecordBatch.from_arrays([pa.array(at), pa.array(z[at]), pa.array(n[at])], ["slot", "z", "n"])

        shards = rows.repartitionByRange(settings.shards, "shard").sortWithinPartitions("shard", "place", "__text")
        states = shards.mapInArrow(run_shard, "slot bigint, z double, n double")
        mean = states.groupBy("slot").agg(F.avg("z").alias("z"), F.avg("n").alias("n")).toArrow()  # one row per slot at most
        at = mean.column("slot").to_numpy()
        z, n = z.copy(), n.copy()
        z[at], n[at] = mean.column("z").to_numpy(), mean.column("n").to_numpy()
        start.unpersist()
    return weights_of(z, n, settings)


def add_score(df: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text has label 1, replacing a column of that name."""
    shared = df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([column], ["text"]), "text")
        found = [scores(shared.value, part.column("text")) for part in parts]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return df.withColumn(name, score(F.col(text)))


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones.

    Documents whose id's checksum leaves 2 when divided by 4 are held out.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = add_score(documents.withColumn("held_out", held_out), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
