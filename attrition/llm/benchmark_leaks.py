"""Benchmark items that leaked into training text.

Every pair of neighbouring words of an item is a seed that could point to a copy
of it, but common phrases point everywhere. A copy with few enough edits keeps
many of the item's pairs, at nearly the same distance from where the item would
begin. So the item is aligned with the words of a text (Smith and Waterman,
1981) only where so many of its seeds lie together that the alignment can reach
the score asked for. The alignment also scores copies with changed, added or
missing words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.arrays import PUNCTUATION, KeyTable, Words, ranges, slices
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table

SEED_WORDS = 2
#: Shorter items are only found word for word, and those of fewer than three words only as a whole text.
LEAST_EDITED = 4
#: What a changed, added or missing word costs; a word in common counts 1.
PENALTY = 0.5
#: Places of seeds that are looked at together; a text with more is taken whole.
MOST_PLACES = 2_000_000
#: Text of benchmark items that is sent to the tasks at once. A larger benchmark is searched for in several blocks.
BLOCK_BYTES = 16_000_000


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), PUNCTUATION)


def align(item: np.ndarray, words: np.ndarray) -> float:
    """The best local alignment's score, as a share of the item's length."""
    slope = PENALTY * np.arange(len(words) + 1)
    above, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        row = np.maximum(above - PENALTY, 0)
        np.maximum(row[1:], above[:-1] + np.where(words == word, 1, -PENALTY), out=row[1:])
        above = np.maximum.accumulate(row + slope) - slope  # words of the text that the item lacks
        best = max(best, float(above.max()))
    return best / len(item)


class Items:
    """Benchmark items with the places of their seeds."""

    def __init__(self, texts: pa.Array):
        words = _words(texts)
        self.words = [words.hashes[a:b] for a, b in zip(words.limits[:-1], words.limits[1:])]
        self.size = np.diff(words.limits)
        runs, limits = words.shingles(SEED_WORDS)
        order = np.argsort(runs, kind="stable")
        self.item = np.repeat(np.arange(len(texts)), np.diff(limits))[order]
        self.at = order - limits[self.item]
        #: Seed i stands in ``item`` and ``at`` from ``first[i]`` on, ``count[i]`` times.
        keys, self.first, self.count = np.unique(runs[order], return_index=True, return_counts=True)
        self.seeds = KeyTable(keys)

    def found(self, texts: pa.Array, least: float) -> list[list[tuple[int, float]]]:
        """For each text the items that align with a part of it, with their scores."""
        out: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        words = _words(texts)
        runs, limits = words.shingles(SEED_WORDS)
        seed = self.seeds.find(runs)
        hit = np.flatnonzero(seed >= 0)
        if not len(hit):
            return out
        row, seed = np.searchsorted(limits, hit, "right") - 1, seed[hit]
        part = (np.cumsum(self.count[seed]) // MOST_PLACES)[np.searchsorted(row, row)]  # that of the text's first hit
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1))
        for a, b in zip(edges[:-1], edges[1:]):
            for r, i, score in self._aligned(words, row[a:b], hit[a:b] - limits[row[a:b]], seed[a:b], least):
                out[r].append((i, score))
        return out

    def _aligned(self, words: Words, row: np.ndarray, place: np.ndarray, seed: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """Texts, items and scores, given the seeds at these places of the texts.

        With m words in common and e edits, an alignment scores m - e / 2. It has at most e + 1 unbroken stretches,
        so at least m - e - 1 pairs. A score of ``least`` times the item's n words thus takes at least
        (2 * least - 1) * n - 1 pairs and at most 2 * (1 - least) * n edits, which bound how far the pairs shift.
        """
        count = self.count[seed]
        places = ranges(self.first[seed], count)
        row, item = np.repeat(row, count), self.item[places]
        start = np.repeat(place, count) - self.at[places]  # where the item would begin in the text
        whole = (self.size[item] > 2) | (self.size[item] == np.diff(words.limits)[row])
        row, item, start = row[whole], item[whole], start[whole]
        order = np.lexsort((start, item, row))
        row, item, start = row[order], item[order], start[order]
        asked = np.where(self.size < LEAST_EDITED, 1.0, least)
        shift = np.ceil(2 * (1 - asked) * self.size).astype(np.int64)
        pairs = np.maximum(np.ceil((2 * asked - 1) * self.size - 1 - 1e-9), 1).astype(np.int64)
        last = np.arange(len(row)) + pairs[item] - 1
        first = np.flatnonzero(last < len(row))
        last = last[first]
        near = (row[last] == row[first]) & (item[last] == item[first]) & (start[last] - start[first] <= shift[item[first]])
        cover = np.bincount(first[near], minlength=len(row) + 1) - np.bincount(last[near] + 1, minlength=len(row) + 1)
        dense = np.cumsum(cover)[:-1] > 0
        row, item, start = row[dense], item[dense], start[dense]
        apart = np.ones(len(row) + 1, bool)
        apart[1:-1] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > shift[item[1:]])
        edges = np.flatnonzero(apart)
        best: dict[tuple[int, int], float] = {}
        for a, b in zip(edges[:-1], edges[1:]):
            r, i = int(row[a]), int(item[a])
            begin = max(int(start[a] - shift[i]), 0) + words.limits[r]
            end = min(int(start[b - 1] + self.size[i] + shift[i]) + words.limits[r], words.limits[r + 1])
            score = align(self.words[i], words.hashes[begin:end])
            if score >= asked[i]:
                best[r, i] = max(score, best.get((r, i), 0.0))
        return [(r, i, score) for (r, i), score in sorted(best.items())]


def add_leaks(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.6
) -> DataFrame:
    """Add ``leaks``: the benchmark items that each text holds a copy of, with their scores.

    A score is the alignment's share of a perfect one, and at least ``least``:
    about one word in four may differ. Case and punctuation do not count. A
    null or empty text and one without a copy have an empty array; null and
    wordless items are never found. An item of three words is only found word for
    word, and a shorter one only as a whole text. A copy has two neighbouring
    words in common with its item; from six words on, 0.6 cannot be reached
    without. Items with equal texts are all reported. A column named ``leaks`` is
    replaced; rows and other columns stay as they are.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    schema = f"array<struct<item_id:{kind},score:double>>"
    df = df.withColumn("leaks", F.array().cast(schema))
    for block in range(blocks):
        if block:  # one block of items at a time in the tasks' memory
            df = write_table(df, f"{run_folder(spark, 'benchmark-leaks')}/texts")
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        ids = chosen.column("item_id").combine_chunks()
        shared = spark.sparkContext.broadcast(Items(chosen.column("text").combine_chunks()))

        @F.arrow_udf(schema)
        def search(column: pa.Array) -> pa.Array:
            rows = pa.RecordBatch.from_arrays([column], ["text"])
            found = [f for part in slices(rows, "text") for f in shared.value.found(part.column("text"), least)]
            limits = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            flat = [pair for f in found for pair in f]
            which, scores = pa.array([i for i, _ in flat], pa.int64()), pa.array([s for _, s in flat], pa.float64())
            return pa.ListArray.from_arrays(pa.array(limits), pa.StructArray.from_arrays([ids.take(which), scores], ["item_id", "score"]))

        df = df.withColumn("leaks", F.concat("leaks", search(F.col(text))))
    return df


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds a copy of."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return add_leaks(documents, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.inline("leaks"))
