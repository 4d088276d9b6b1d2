"""Language identification by prediction by partial matching (Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is coded in the longest
context that has been seen; if it never followed that context, an escape is
coded and the next shorter context is tried (escape method C: a context's
escape weighs as many counts as it has distinct followers). The counts are
frozen after training, so the exact code length of a text in every language is
a sum over its bytes. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.arrays import KeyTable, byte_grams, slices, text_bytes
from attrition.sources.tables import read_table

#: Bytes of context in the longest contexts.
ORDER = 4
#: About so many bytes of text are learned from per language: a random sample of whole documents.
SAMPLE_BYTES = 4_000_000
UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _mask(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its ``ORDER`` bytes of context, and the rows' limits.

    Letters are lower-cased, other ASCII characters count as spaces, and a
    text is preceded by spaces.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    rows = np.arange(len(bounds) - 1)
    padded = np.insert(_PLAIN[data], np.repeat(bounds[:-1], ORDER), 0x20)
    kept = np.ones(len(padded), bool)
    kept[(bounds[:-1] + rows * ORDER)[:, None] + np.arange(ORDER)] = False
    return byte_grams(padded, ORDER + 1)[kept], bounds


class ContextTrees:
    """Frozen context trees of several languages.

    ``costs[d][i, l]`` is the code length in bits of the i-th sequence of d
    context bytes and one more byte in language l, escapes included.
    """

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.costs, self.escapes, self.grams, self.contexts = [], [], [], []
        lower, lower_keys = np.full((1, len(languages)), 8.0), np.zeros(1, np.uint64)
        for d in range(ORDER + 1):
            keys, at = np.unique(grams & _mask(d + 1), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, language), counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(distinct, of, seen > 0)
            escape = np.log2((total + distinct) / np.where(distinct > 0, distinct, 1), where=distinct > 0, out=np.zeros_like(total))
            shorter = lower[np.searchsorted(lower_keys, keys & _mask(d))] if d else lower
            weight = np.log2(np.maximum(total + distinct, 1))
            cost = np.where(seen > 0, weight[of] - np.log2(np.maximum(seen, 1)), escape[of] + shorter)
            # The last row is for sequences that are not there: they cost nothing in this order.
            self.costs.append(np.append(cost, np.zeros((1, len(languages))), axis=0).astype(np.float32))
            self.escapes.append(np.append(escape, np.zeros((1, len(languages))), axis=0).astype(np.float32))
            self.grams.append(KeyTable(keys))
            self.contexts.append(KeyTable(contexts))
            lower, lower_keys = cost, keys

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        grams, bounds = _grams(texts)
        at = self.grams[ORDER].find(grams & _mask(ORDER + 1))
        bits = self.costs[ORDER].take(at, axis=0, mode="wrap")
        left = np.flatnonzero(at < 0)
        for d in range(ORDER, -1, -1):
            keys = grams[left] & _mask(d + 1)
            if d < ORDER:
                at = self.grams[d].find(keys)
                bits[left] += self.costs[d][at]
                left, keys = left[at < 0], keys[at < 0]
            bits[left] += self.escapes[d][self.contexts[d].find(keys >> np.uint64(8))]
        bits[left] += 8.0  # a byte that no language has seen
        out = np.zeros((len(texts), len(self.languages)))
        rows = np.flatnonzero(np.diff(bounds))
        if len(rows):
            out[rows] = np.add.reduceat(bits, bounds[rows], axis=0, dtype=np.float64)
        return out


def train(df: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """Learn from the rows that have a language and a text.

    A language with more than ``sample_bytes`` of text gives a random sample of
    whole documents with about that size, chosen by the text's hash, and at
    least the one with the smallest hash. The counts are summed in Spark; the
    driver gets at most one row for each sampled byte.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    size = F.octet_length("text")
    sizes = labelled.groupBy("lang").agg(F.sum(size).alias("bytes"), F.min(F.when(size > 0, place)).alias("least")).where("bytes > 0")
    limits = {r.lang: max(min(1.0, sample_bytes / r.bytes) * (1 << 30), r.least + 1.0) for r in sizes.collect()}
    languages = sorted(limits)
    if not languages:
        return ContextTrees([], np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))
    limit = F.coalesce(*(F.when(F.col("lang") == k, F.lit(v)) for k, v in limits.items()), F.lit(0.0))
    sample = labelled.where(place < limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                grams, bounds = _grams(rows.column("text"))
                index = pc.index_in(rows.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
                of = np.repeat(index.astype(np.uint64), np.diff(bounds))
                keys, counts = np.unique(of << np.uint64(40) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = sample.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys = counted.column("key").to_numpy().view(np.uint64)
    return ContextTrees(languages, (keys >> np.uint64(40)).astype(np.int64), keys & _mask(ORDER + 1), counted.column("n").to_numpy())


def identify(df: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``byte_bits``, the code length per byte.

    The probability weighs all languages equally. A null text, and one without
    a letter, is ``und`` with score 0 and null ``byte_bits``; so is every text
    if no language has been learned. Of equally good languages the first in
    the alphabet wins. Columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang:string,score:double,bits:double>")
    def predict(column: pa.Array) -> pa.Array:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        best, score, bits = [], [], []
        for rows in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            texts = rows.column("text")
            fine = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if len(languages) == 1:
                fine = np.zeros(len(texts), bool)
            at, p, per_byte = np.full(len(texts), -1), np.zeros(len(texts)), np.full(len(texts), np.nan)
            if fine.any():
                known = texts.filter(pa.array(fine))
                lengths = shared.value.code_lengths(known)
                least = lengths.min(axis=1)
                at[fine] = lengths.argmin(axis=1)
                p[fine] = 1 / np.exp2(least[:, None] - lengths).sum(axis=1)
                per_byte[fine] = least / pc.binary_length(pc.utf8_lower(known)).to_numpy()
            best.append(languages[at])
            score.append(p)
            bits.append(per_byte)
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind, from_pandas=True)
        return pa.StructArray.from_arrays(
            [join(best, pa.string()), join(score, pa.float64()), join(bits, pa.float64())], ["lang", "score", "bits"]
        )

    found = df.drop("lang_pred", "score", "byte_bits").withColumn("__found", predict(F.col(text)))
    return found.select(
        *(f"`{c}`" for c in found.columns if c != "__found"),
        F.col("__found.lang").alias("lang_pred"),
        F.col("__found.score").alias("score"),
        F.col("__found.bits").alias("byte_bits"),
    )


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents, by the id's checksum, is never learned from."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = train(documents.where(~held_out))
    found = identify(documents.select("doc_id", held_out.alias("held_out"), "text"), trees)
    return found.select("doc_id", "held_out", "lang_pred", "score", "byte_bits")
