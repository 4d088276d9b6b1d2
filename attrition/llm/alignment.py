"""Alignment of two tokenizers' tokens by merging where they end.

Both token sequences of a text spell the same bytes, so each gives an ascending
list of end positions. Merging the two lists finds the places where tokens of
both end; these cut the text into groups, and the last tokens of a group are
linked.

The merge is divided by merge paths (Green, McColl and Bader, 2012): a binary
search on evenly spaced diagonals of the merge finds where each piece begins in
either list. All pieces then have the same number of steps and advance together,
for many texts at once. A pair of ends that a piece boundary separates is found
by the piece that holds the second one.

Counts of linked id pairs are taken over the whole corpus. Their table is looked
up in blocks of bounded size, one pass over the links for each block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.arrays import SpanMemory, ranges, slices, text_bytes
from attrition.llm.pieces import SPACE, SpacedWords
from attrition.llm.token_files import encode_texts
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table

#: Steps of one piece of a merge.
PIECE_STEPS = 512
#: Id pairs in memory at once: 16 MB sent to each task.
BLOCK_PAIRS = 1_000_000
#: Distinct spans whose ids a Python process remembers per tokenizer.
REMEMBERED = 250_000
#: Bytes of links that a task works on at once.
LINK_BYTES = 1 << 21

ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary")


def merge_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The positions in two ascending arrays at which their values are equal."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, steps)
    # On each diagonal, how many of the first values come from a; of equal values, a's comes first.
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        from_a = np.zeros(len(middle), bool)
        from_a[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    i, j = low, diagonal - low
    last = np.iinfo(np.int64).max
    a_end, b_end = np.append(a, last), np.append(b, last)
    before = np.append(-1, a)  # before[i] is the value of a merged last
    partner = np.full(len(b) + 1, -1, np.int64)
    for step in range(min(steps, total)):
        if diagonal[-1] + step >= total:  # the last piece can be shorter
            i, j, diagonal = i[:-1], j[:-1], diagonal[:-1]
            if not len(i):
                break
        take_a = a_end[i] <= b_end[j]
        met = ~take_a & (before[i] == b_end[j])
        partner[j[met]] = i[met] - 1
        i, j = i + take_a, j + ~take_a
    at_b = np.flatnonzero(partner[:-1] >= 0)
    return partner[at_b], at_b


class Vocabulary:
    """The bytes that each id of a tokenizer stands for."""

    def __init__(self, spelling: list[bytes]):
        self.data = np.frombuffer(b"".join(spelling), np.uint8)
        self.lengths = np.array([len(s) for s in spelling], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.lengths[ids])]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: printable ones themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def _vocabularies(byte_file: str, piece_file: str) -> tuple[Vocabulary, Vocabulary, SpanMemory]:
    """Both tokenizers' vocabularies, and the words whose pieces this Python process knows."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    letters, tokenizer = _byte_letters(), Tokenizer.from_file(byte_file)
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelt_a = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
    model = SentencePieceProcessor(model_file=piece_file)
    spelt_b = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(model.get_piece_size())
    ]

    space = model.piece_to_id(SPACE)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts the first space back, but not before an empty text.
        ids = [found or [space] for found in model.encode([w[1:].decode() for w in words], num_threads=1)]
        return np.array([i for word in ids for i in word], np.int32), np.array([len(word) for word in ids], np.int64)

    return Vocabulary(spelt_a), Vocabulary(spelt_b), SpanMemory(encode, REMEMBERED)


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text's tokens spell its bytes."""
    ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    spelt, given = vocabulary.spell(ids).tobytes(), data.tobytes()
    places = zip(ends[:-1].tolist(), ends[1:].tolist(), bounds[:-1].tolist(), bounds[1:].tolist())
    return np.array([spelt[a:b] == given[c:d] for a, b, c, d in places], bool)


def _written_groups(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group ends in it."""
    group_a = np.searchsorted(at_a, np.arange(len(a)))
    group_b = np.searchsorted(at_b, np.arange(len(b)))
    b_before = np.concatenate([[0], at_b[:-1] + 1]) if len(at_b) else at_b
    place_a, place_b = np.arange(len(a)) + b_before[group_a], np.arange(len(b)) + at_a[group_b] + 1
    ids, signs = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    signs[place_a[at_a]], signs[place_b[at_b]] = ord("|"), ord(";")
    digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 10))
    ends = np.cumsum(digits + 1)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    out[ends - 1] = signs
    for k in range(int(digits.max(initial=0))):  # from the last digit on
        on = digits > k
        out[ends[on] - 2 - k] = ids[on] // 10**k % 10 + ord("0")
    return out, ends[place_b[at_b]]


def align(texts: pa.Array, byte_file: str, piece_file: str) -> dict[str, pa.Array]:
    """Align the tokens of texts: counts, the digest of the groups, and the linked id pairs of each text.

    A null or empty text has no tokens, nor has one whose tokens of either kind
    do not spell a space and the text. Links are pairs of 32-bit ids, a's first.
    """
    a_words, b_words, memory = _vocabularies(byte_file, piece_file)
    words = SpacedWords(texts)
    whole = (words.data, words.bounds)
    raw = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(words.bounds), pa.py_buffer(words.data)])
    a, n_a = encode_texts(raw, byte_file, plain=True, remembered=REMEMBERED)
    b, n_b = words.ids(memory)
    good = (np.diff(words.bounds) > 0) & _same_bytes(a_words, a, n_a, *whole) & _same_bytes(b_words, b, n_b, *whole)
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
    at_a, at_b = merge_ends(np.cumsum(a_words.lengths[a]), np.cumsum(b_words.lengths[b]))
    groups = np.searchsorted(at_a, np.concatenate([[0], np.cumsum(n_a)]))  # a text's last tokens always end together
    written, group_ends = _written_groups(a, b, at_a, at_b)
    limits = np.concatenate([[0], group_ends])[groups]
    written = written.tobytes()
    digests = [hashlib.sha256(written[x : y - 1]).hexdigest() if x < y else "" for x, y in zip(limits[:-1].tolist(), limits[1:].tolist())]
    links = np.column_stack([a[at_a], b[at_b]]).astype(np.uint32)
    n = np.diff(groups)
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n), "n_links": pa.array(n),
        "groups_sha256": pa.array(digests, pa.string()),
        "links": pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(groups * 8), pa.py_buffer(links)]).cast(pa.binary()),
    }


def _pair_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of a batch as ``b << 32 | a``, and the rows' limits."""
    data, bounds = text_bytes(column)
    pairs = np.frombuffer(data.tobytes(), np.uint32).reshape(-1, 2).astype(np.int64)
    return pairs[:, 1] << 32 | pairs[:, 0], bounds // 8


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: how many links hold each id pair, and whether no pair with its b id has more.

    An id b has at most as many pairs as tokenizer A has ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in slices(whole, "links", LINK_BYTES)):
            pairs, n = np.unique(_pair_keys(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n", (F.col("n") == most).alias("best"))


def align_tokenizers(df: DataFrame, byte_file: str, piece_file: str, folder: str) -> DataFrame:
    """Align both tokenizers on every row of ``doc_id, text``; other columns are ignored.

    ``n_best`` counts the links whose pair is the most frequent one of its b id
    (ties included), ``count_sum`` adds up the pairs' counts over the links.
    Rows with equal or null ids stay apart. Tables are written below ``folder``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = align(rows.column("text"), byte_file, piece_file)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), *found.values()], ["row", "doc_id", *found]
                )

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = write_table(rows.mapInArrow(run, ALIGNED), f"{folder}/aligned")
    counts = write_table(pair_counts(aligned), f"{folder}/pairs")
    blocks = -(-counts.count() // BLOCK_PAIRS)
    if blocks <= 1:
        return _with_counts(aligned, counts)
    # Blocks of about equal size; each pass adds up the links that its block knows.
    block = F.pmod(F.xxhash64("pair"), F.lit(2 * blocks))
    dealt = write_table(counts.withColumn("block", block), f"{folder}/blocks", ["block"])
    parts = [_with_counts(aligned, dealt.where(F.col("block") == k).drop("block")) for k in range(2 * blocks)]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    kept = [c for c in total.columns if c not in ("n_best", "count_sum")]
    return total.groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` over the links whose pairs are in ``counts``."""
    table = counts.orderBy("pair").toArrow()  # at most about BLOCK_PAIRS rows
    pairs, n, best = (table.column(c).to_numpy() for c in ("pair", "n", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, np.where(best, n, -n)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted = shared.value
        for batch in (rows for whole in batches for rows in slices(whole, "links", LINK_BYTES)):
            keys, bounds = _pair_keys(batch.column("links"))
            at = np.searchsorted(known, keys)
            found = np.zeros(len(keys), np.int64)
            there = at < len(known)
            there[there] = known[at[there]] == keys[there]
            found[there] = counted[at[there]]
            sums = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), sums(found > 0), sums(np.abs(found))], [*names, "n_best", "count_sum"]
            )

    names = [c for c in aligned.columns if c != "links"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema.fields if f.name != "links")
    return aligned.mapInArrow(add, f"{kinds}, n_best bigint, count_sum bigint")


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align byte-level BPE with SentencePiece on every document."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), *files, run_folder(spark, "alignment"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
