"""Scores texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A text is its words, each followed by a space, and a last space for its end.
Bytes are coded bit by bit. Every bit has a binary estimator in each context of
0 to ``ORDER`` preceding bytes (Krichevsky and Trofimov's), and the context tree
weighs the estimates of all depths by how well each has predicted the training
texts. Contexts reach across the space into the words before, so the order of
the words counts. A context that no training text has is predicted by the
longest one inside it that some have.

No task needs the whole model. Documents are dealt into portions of bounded
size. Each lists the distinct words and byte contexts that occur in it, sorted
and packed into blocks. The blocks are merged in cells of equal size, and the
contexts of a cell go to the subtrees of the context tree that they belong to.
The code lengths come back to the portion the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.arrays import KeyTable, Words, mix, ranges, slices
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table

ORDER = 6
#: Bytes of text in a portion, on average.
PORTION_BYTES = 16_000_000
#: Bytes of a portion's text whose contexts are listed at once.
LISTED_BYTES = 1 << 21
#: Listed keys that wait to be added up at once, at least.
WAITING = 1 << 20
#: Code lengths are sent in steps of 1 / STEPS bits.
STEPS = 1 << 16

BLOCKS = "is_word boolean, tree int, cell int, block binary"


class Tokens:
    """The words and ends of texts, and their bytes in context."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        ends = words.limits[1:]
        #: Every text's words, and 0 for its end.
        self.hashes = np.insert(words.hashes, ends, 0)
        #: Where each text begins in the tokens, and each token in ``grams``.
        self.texts = words.limits[:-1] + np.arange(len(texts))
        sizes, starts = np.insert(words.ends - words.starts, ends, 0), np.insert(words.starts, ends, 0)
        self.first = np.cumsum(sizes + 1) - sizes - 1
        room = sizes + 1
        room[ends + np.arange(len(texts))] += ORDER  # spaces before the next text
        at = ORDER + np.cumsum(room) - room
        line = np.full(ORDER + room.sum(), 0x20, np.uint8)
        line[ranges(at, sizes)] = words.data[ranges(starts, sizes)]
        #: Each byte of each word, and its space, with its context.
        self.grams = contexts(line)[ranges(at, sizes + 1)]


def contexts(line: np.ndarray) -> np.ndarray:
    """Each byte, below the ``ORDER`` bytes before it as one number: the nearest one highest, so every subtree is one run."""
    before = np.concatenate([np.zeros(7, np.uint8), line])
    last = np.lib.stride_tricks.sliding_window_view(before, 8).copy().view("<u8")[:, 0]  # the byte itself is highest
    return last & np.uint64((1 << 8 * (ORDER + 1)) - 256) | line


def parts(texts: pa.Array, *others: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Runs of texts, with the same rows of the other columns."""
    names = ["text", *(str(i) for i in range(len(others)))]
    for rows in slices(pa.RecordBatch.from_arrays([texts, *others], names), "text", LISTED_BYTES):
        yield tuple(rows.columns)


def tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sums of their counts."""
    key, n = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    return key[first], np.add.reduceat(n, first) if len(first) else n


class Tally:
    """Distinct keys and the sums of their counts, taken from many lists.

    What waits is added up as soon as it is as long as the sums, so the memory
    needed follows the distinct keys, not the length of all lists.
    """

    def __init__(self):
        self._keys, self._counts, self._waiting = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts)
        self._waiting += len(keys)
        if self._waiting > max(WAITING, len(self._keys[0])):
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = tally(self._keys, self._counts)
        self._keys, self._counts, self._waiting = [keys], [counts], 0
        return keys, counts


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted keys and their whole-number values in few bytes: the keys' differences, each byte place compressed as a run."""
    wide = np.stack([np.diff(keys, prepend=np.uint64(0)), values.astype(np.int64).view(np.uint64)])
    places = wide.view(np.uint8).reshape(2, len(keys), 8).transpose(0, 2, 1)
    return len(keys).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and values of a packed block."""
    n = int.from_bytes(block[:8], "little")
    places = np.frombuffer(pa.decompress(block[8:], 16 * n, "zstd", asbytes=True), np.uint8).reshape(2, 8, n)
    steps, values = np.ascontiguousarray(places.transpose(0, 2, 1)).reshape(2, 8 * n).view(np.uint64)
    return np.cumsum(steps, dtype=np.uint64), values.view(np.int64)


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several blocks and the sums of their values."""
    found = Tally()
    for block in rows.column("block"):
        found.add(*unpack(block.as_py()))
    return found.sums()


def blocks(is_word: bool, tree: np.ndarray | int, cell: np.ndarray | int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Sorted keys with their values, one packed block for each tree and cell."""
    group = np.broadcast_to(np.int64(tree) << 32 | np.int64(cell), keys.shape)
    order = np.argsort(group, kind="stable")
    group, first = np.unique(group[order], return_index=True)
    packed = [pack(keys[at], values[at]) for at in np.split(order, first[1:])] if len(keys) else []
    columns = np.full(len(group), is_word), (group >> 32).astype(np.int32), group.astype(np.int32), pa.array(packed, pa.binary())
    return pa.table(dict(zip(("is_word", "tree", "cell", "block"), columns)))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x >= 0.5 (Stirling's series, eight steps further)."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    steps = np.ones_like(x)
    for k in range(8):
        steps = steps * (x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(steps)


#: The logarithms for small counts, which nearly all contexts have.
_HALVES, _WHOLES = log_gamma(np.arange(1 << 12) + 0.5), log_gamma(np.arange(1 << 12) + 1.0)


def _looked_up(table: np.ndarray, counts: np.ndarray, more: float) -> np.ndarray:
    out = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(table))
    out[large] = log_gamma(counts[large] + more)
    return out


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _looked_up(_HALVES, zeros, 0.5) + _looked_up(_HALVES, ones, 0.5) - np.log(np.pi) - _looked_up(_WHOLES, zeros + ones, 1)


def _weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's weighted log probability, and how much its own estimate counts in it."""
    own = _estimate(zeros, ones)
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def tree_bits(keys: np.ndarray, counts: np.ndarray, top: list[np.ndarray] | None = None) -> tuple[np.ndarray, pa.Table]:
    """Code lengths of bytes in their contexts (sorted, see ``contexts``), and the sums that the contexts of one byte need.

    The keys must hold all contexts that end with the same two bytes, or none
    of them. The sums have a row for each nearest byte and bit position (1 to
    255, as in a binary heap): zeros, ones and weighted log probability. With
    ``top`` (see ``top_of_tree``) the estimates of the two shortest contexts
    are mixed in, too.
    """
    symbol = (keys & np.uint64(255)).astype(np.int64)
    bits, sums = np.zeros(len(keys)), np.zeros((3, 1 << 16))
    for k in range(8 if len(keys) else 0):
        node, bit = (symbol | 256) >> (8 - k), symbol >> (7 - k) & 1
        order = np.argsort(node, kind="stable")
        n, b, at, m = counts[order].astype(float), bit[order], keys[order], node[order]
        mixes = []
        starts, deeper = None, None
        for depth in range(ORDER, 1, -1):
            key = at >> np.uint64(8 * (ORDER + 1 - depth))
            first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (m[1:] != m[:-1])]))
            zeros, ones = np.add.reduceat(n * (b == 0), first), np.add.reduceat(n * b, first)
            if starts is None:
                log_p, own = _estimate(zeros, ones), np.ones(len(first))
            else:
                log_p, own = _weigh(zeros, ones, np.add.reduceat(deeper, np.searchsorted(starts, first)))
            run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(n))))
            mixes.append((run, own, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0))
            starts, deeper = first, log_p
        nearest = (at >> np.uint64(8 * ORDER)).astype(np.int64) << 8 | m
        for total, part in zip(sums, (zeros, ones, deeper)):
            total += np.bincount(nearest[starts], part, 1 << 16)
        if top is not None:
            mixes += [(nearest, *top[0]), (m, *top[1])]
        mixed, known = np.zeros(len(n)), np.zeros(len(n), bool)  # by the deeper contexts, if they are known
        for run, own, one, seen in mixes:
            w = np.where(known, own[run], 1)
            mixed, known = w * np.where(b == 1, one[run], 1 - one[run]) + (1 - w) * mixed, seen[run]
        bits[order] -= np.log2(mixed)
    used = np.flatnonzero(sums[0] + sums[1])
    return bits, pa.table({"node": used, **dict(zip(("zeros", "ones", "log_p"), sums[:, used]))})


def top_of_tree(sums: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """Weight, chance of a one and whether it was seen, for each bit position in the contexts of one byte and of none."""
    zeros, ones, deeper = np.zeros((3, 1 << 16))
    for total, name in ((zeros, "zeros"), (ones, "ones"), (deeper, "log_p")):
        total[sums.column("node").to_numpy()] = sums.column(name).to_numpy()
    levels = []
    for _ in range(2):
        log_p, own = _weigh(zeros, ones, deeper)
        levels.append((own, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0))
        zeros, ones, deeper = (part.reshape(-1, 256).sum(axis=0) for part in (zeros, ones, log_p))
    return levels


def score_texts(df: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model of those that are not held out.

    Returns one row per input row:

    * ``n_tokens``: its words (A-Z lower-cased, split at ASCII white space) and its end;
    * ``n_known``: how many of them occur in the training texts;
    * ``train_tokens``: all tokens of the training texts;
    * ``base_score``: log10 probability by smoothed word frequencies alone;
    * ``score``: log10 probability by the context tree.

    A null or empty text is only its end. A null ``held_out`` counts as held
    out. Without training texts every bit costs one bit. Repeated rows give
    repeated rows; other columns are ignored.
    """
    folder = run_folder(df.sparkSession, "text-scores")
    texts = df.select(
        F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.coalesce(text, F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // PORTION_BYTES) or 1
    cells = 16 * math.ceil(math.sqrt(portions))  # also the number of portions that a task merges at once
    portion = F.pmod(F.xxhash64("doc_id", F.substr("text", F.lit(1), F.lit(64))), F.lit(portions)).cast("int")
    dealt = texts.withColumn("portion", portion)

    def place(keys: np.ndarray, shift: int) -> np.ndarray:
        return (mix(keys >> np.uint64(shift)) % np.uint64(cells)).astype(np.int64)

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        found = {True: Tally(), False: Tally()}
        for text, held in parts(rows.column("text").combine_chunks(), rows.column("held_out").combine_chunks()):
            trained = ~held.to_numpy(zero_copy_only=False)
            for learned in (True, False):
                if (trained == learned).any():
                    tokens = Tokens(text.filter(pa.array(trained == learned)))
                    for is_word, listed in ((True, tokens.hashes), (False, tokens.grams)):
                        new, times = np.unique(listed, return_counts=True)
                        found[is_word].add(new, times * learned)
        out = []
        for is_word, lists in found.items():
            keys, n = lists.sums()
            out.append(blocks(is_word, key[0].as_py(), place(keys, 24), keys, n))
        return pa.concat_tables(out).rename_columns({"tree": "portion"})

    asked = write_table(dealt.groupBy("portion").applyInArrow(ask, BLOCKS.replace("tree", "portion")), f"{folder}/asked")
    asked = asked.withColumn("wave", F.expr(f"portion div {cells}").cast("int"))

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        is_word, cell, _ = (part.as_py() for part in key)
        keys, n = merged(rows)
        return blocks(is_word, cell if is_word else place(keys, 8 * (ORDER - 1)), cell, keys, n)

    trees = write_table(asked.groupBy("is_word", "cell", "wave").applyInArrow(merge, BLOCKS), f"{folder}/trees").groupBy("is_word", "tree")

    def summarise(key: tuple, rows: pa.Table) -> pa.Table:
        keys, n = merged(rows)
        if key[0].as_py():  # node -1: all tokens and the distinct ones
            return pa.table({"node": [-1], "zeros": [float(n.sum())], "ones": [float((n > 0).sum())], "log_p": [0.0]})
        return tree_bits(keys, n)[1]

    summed = trees.applyInArrow(summarise, "node bigint, zeros double, ones double, log_p double").groupBy("node")
    sums = summed.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "log_p"))).toArrow()  # at most 65,281 rows
    of_words = pc.equal(sums.column("node"), -1)
    top = top_of_tree(sums.filter(pc.invert(of_words)))
    train_tokens, distinct = (int(pc.sum(sums.filter(of_words).column(name)).as_py() or 0) for name in ("zeros", "ones"))

    def value(key: tuple, rows: pa.Table) -> pa.Table:
        is_word, tree = (part.as_py() for part in key)
        keys, n = merged(rows)
        return blocks(is_word, tree, place(keys, 24), keys, n if is_word else np.rint(tree_bits(keys, n, top)[0] * STEPS))

    waves = F.explode(F.sequence(F.lit(0), F.lit((portions - 1) // cells))).alias("wave")
    values = trees.applyInArrow(value, BLOCKS).select("*", waves)

    def answer(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        keys, value = merged(told)
        out = []
        for portion, block in zip(rows.column("portion").to_pylist(), rows.column("block").to_pylist()):
            listed, _ = unpack(block)
            out.append({"portion": portion, "is_word": key[0].as_py(), "block": pack(listed, value[np.searchsorted(keys, listed)])})
        return pa.Table.from_pylist(out, pa.schema({"portion": pa.int32(), "is_word": pa.bool_(), "block": pa.binary()}))

    cell = "is_word", "cell", "wave"
    answers = asked.groupBy(*cell).cogroup(values.groupBy(*cell)).applyInArrow(answer, "portion int, is_word boolean, block binary")

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        is_word = told.column("is_word")
        (words, count), (grams, bits) = merged(told.filter(is_word)), merged(told.filter(pc.invert(is_word)))
        words, grams, bits = KeyTable(words), KeyTable(grams), bits / STEPS
        base = np.log10((count + 0.1) / (train_tokens + 0.1 * (distinct + 1)))
        sums = []
        for (text,) in parts(rows.column("text").combine_chunks()):
            tokens = Tokens(text)
            word = words.find(tokens.hashes)
            each = np.diff(tokens.texts, append=len(word)), np.add.reduceat((count[word] > 0).astype(np.int64), tokens.texts)
            length = np.add.reduceat(bits[grams.find(tokens.grams)], tokens.first[tokens.texts])
            sums.append((*each, np.add.reduceat(base[word], tokens.texts), -np.log10(2) * length))
        n_tokens, n_known, base_score, score = (np.concatenate(part) for part in zip(*sums)) if sums else np.zeros((4, 0))
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "held_out": rows.column("held_out"),
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "train_tokens": np.full(len(rows), train_tokens),
                "base_score": base_score,
                "score": score,
            }
        )

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return dealt.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them, chosen by the id's checksum."""
    documents = read_table(spark, tables_dir, "documents")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
