"""Token ids in compact files of Simple-8b words (Anh and Moffat, 2010).

A 64-bit word holds a 4-bit selector and 60 data bits. The selector says how
many ids the word packs and how wide each is, so small ids take little room.
An id of more than 60 bits follows an escape word whole. Ids are packed in
blocks of ``BLOCK_IDS``; the first word of each block is kept, so that all
blocks of a file row are decoded at once and any block alone.

A file is a Parquet table with one row per run of documents:
``part, run`` (their order), ``doc_ids``, ``lengths`` (ids per document),
``offsets`` (first word of each block, and the number of words) and ``words``
(64-bit, little-endian).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.arrays import SpanMemory, slices, text_bytes
from attrition.session import run_folder
from attrition.sources.tables import read_table

BLOCK_IDS = 256
REMEMBERED = 2_000_000
#: Widths in bits for selectors 1 to 14; a word packs as many ids as fit in 60 bits. Selector 0 is the escape.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)])
#: ASCII letters 1, digits 2, signs 3; white space and bytes beyond ASCII 0.
_KIND = np.array([1 if c.isalpha() else 2 if c.isdigit() else 3 for c in map(chr, range(128))] + [0] * 128, np.uint8)
_KIND[_WHITE] = 0

FILE_SCHEMA = "part int, run int, doc_ids array<bigint>, lengths array<bigint>, offsets array<int>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids (uint64) into words; returns each block's first word with the total, and the words."""
    step = 512 * BLOCK_IDS  # arrays of this length stay in the processor's cache
    done = [_pack(ids[i : i + step]) for i in range(0, max(len(ids), 1), step)]
    before = np.cumsum([0] + [len(words) for _, words in done])
    offsets = [o[:-1] + b for (o, _), b in zip(done, before)]
    return np.concatenate([*offsets, before[-1:]]).astype(np.int32), np.concatenate([w for _, w in done])


def _pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word takes as many of the next ids as some selector can hold. All
    blocks advance together, one word at a time.
    """
    blocks = -(-len(ids) // BLOCK_IDS)
    place = np.arange(len(ids), dtype=np.int32)
    left = np.minimum(BLOCK_IDS - place % BLOCK_IDS, len(ids) - place)
    selector, count = np.zeros(len(ids), np.int8), np.ones(len(ids), np.int32)
    for s in range(len(WIDTHS), 0, -1):  # a narrower width packs more ids
        large = np.where(ids >> np.uint64(WIDTHS[s - 1]) != 0, place, len(ids) + BLOCK_IDS).astype(np.int32)
        room = np.minimum.accumulate(large[::-1])[::-1] - place  # ids from here on that are narrow enough
        fits = room >= np.minimum(COUNTS[s - 1], left)
        selector[fits], count[fits] = s, np.minimum(COUNTS[s - 1], left[fits])
        if fits.any() and not (room >= COUNTS[s - 1]).any():
            break  # still narrower widths would only serve the last ids of a block
    begins, at = np.zeros(len(ids), bool), np.arange(blocks) * BLOCK_IDS
    limits = np.minimum(at + BLOCK_IDS, len(ids))
    while len(at):  # one word further in every block
        begins[at] = True
        at = at + count[at]
        at, limits = at[at < limits], limits[at < limits]
    at = np.flatnonzero(begins)
    kind, taken = selector[at].astype(np.int64), count[at]
    words = kind.astype(np.uint64) << np.uint64(60)
    for k in range(int(taken[kind > 0].max(initial=0))):
        on = np.flatnonzero((k < taken) & (kind > 0))
        words[on] |= ids[at[on] + k] << (k * WIDTHS[kind[on] - 1]).astype(np.uint64)
    raw = np.flatnonzero(kind == 0)
    words = np.insert(words, raw + 1, ids[at[raw]])
    offsets = np.searchsorted(at, np.arange(blocks + 1) * BLOCK_IDS)
    return (offsets + np.searchsorted(raw, offsets)).astype(np.int32), words


def unpack(offsets: np.ndarray, words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids of a file row."""
    blocks = len(offsets) - 1
    out = np.zeros((blocks, BLOCK_IDS + int(COUNTS.max())), np.uint64)
    sizes = np.minimum(BLOCK_IDS, total - np.arange(blocks) * BLOCK_IDS)
    row, word, at = np.arange(blocks), offsets[:-1].astype(np.int64), np.zeros(blocks, np.int64)
    while len(row):
        selector = (words[word] >> np.uint64(60)).astype(np.int64)
        for s in np.unique(selector):
            of = selector == s
            if s == 0:
                out[row[of], at[of]] = words[word[of] + 1]
                continue
            shifts = (np.arange(COUNTS[s - 1]) * WIDTHS[s - 1]).astype(np.uint64)
            values = words[word[of], None] >> shifts & np.uint64((1 << int(WIDTHS[s - 1])) - 1)
            out[row[of, None], at[of, None] + np.arange(COUNTS[s - 1])] = values
        word = word + np.where(selector > 0, 1, 2)
        at = at + np.where(selector > 0, COUNTS[selector - 1], 1)
        on = at < sizes[row]
        row, word, at = row[on], word[on], at[on]
    return out[:, :BLOCK_IDS].reshape(-1)[:total]


def chunks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: at their starts, at lone spaces, and between kinds of characters.

    The split pattern of byte-level BPE begins a new token at a space between
    two characters that are no white space. Characters beyond ASCII whose
    first byte can begin white space (C2, E1 to E3) count as white here. It
    also begins one where ASCII letters, digits and signs meet, except after
    an apostrophe, which can belong to the letters that follow (``'s``).
    """
    white, wide = _WHITE[data], (data >= 0xE1) & (data <= 0xE3)
    after = white | wide | (data == 0xC2)
    before = white.copy()
    before[1:] |= data[:-1] == 0xC2
    before[2:] |= wide[:-2]
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & ~before[:-2] & ~after[2:]
    kind = _KIND[data]
    cut[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (data[:-1] != 0x27)
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


def around(strings: list[bytes], data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Move cuts so that each of the ``strings`` inside a text is a chunk of its own."""
    whole, found = data.tobytes(), []
    for string in strings:
        at = whole.find(string)
        while at >= 0:
            end = at + len(string)
            inside = np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, end, "left")  # not across two texts
            if inside:
                found.append((at, end))
            at = whole.find(string, end if inside else at + 1)
    if not found:
        return starts
    opens, closes = np.array(sorted(found)).T
    inside = np.searchsorted(opens, starts, "left") > np.searchsorted(closes, starts, "right")
    return np.union1d(starts[~inside], np.concatenate([opens, closes[closes < len(data)]]))


@lru_cache(maxsize=2)
def _memory(tokenizer_file: str, plain: bool, most: int) -> tuple[SpanMemory, list[bytes]]:
    """The chunks that this Python process has encoded so far, and the strings that stand for special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = plain
    special = [] if plain else [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = [e.ids for e in encoded]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.array([len(i) for i in ids], np.int64)

    return SpanMemory(encode, most), special


def encode_texts(texts: pa.Array, tokenizer_file: str, plain: bool = False, remembered: int = REMEMBERED) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with byte-level BPE, each distinct chunk once; returns all ids and the ids of each text.

    The string of a special token gives that token's id, unless ``plain`` asks
    to take it as ordinary text. A Python process remembers the ids of up to
    ``remembered`` chunks.
    """
    memory, special = _memory(tokenizer_file, plain, remembered)
    data, bounds = text_bytes(texts)
    starts = around(special, data, bounds, chunks(data, bounds))
    ids, counts = memory.ids(data, starts, np.append(starts[1:], len(data)))
    total = np.concatenate([[0], np.cumsum(counts)])
    return ids, np.diff(total[np.searchsorted(starts, bounds)])


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``doc_id, text`` in ascending order of ``doc_id`` and write token files at the new ``path``.

    Each document's ids are followed by ``end_id``. A null text is an empty
    one, so every row gives at least one id; a null ``doc_id`` comes first.
    Rows with equal ids stay next to each other, ordered by text. An empty
    table gives an empty file. Other columns are ignored.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                ids, lengths = encode_texts(rows.column("text"), tokenizer_file)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                offsets, words = pack(ids.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([run], pa.int32()),
                        pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([lengths + 1], pa.list_(pa.int64())),
                        pa.array([offsets], pa.list_(pa.int32())),
                        pa.array([words.tobytes()], pa.binary()),
                    ],
                    ["part", "run", "doc_ids", "lengths", "offsets", "words"],
                )
                run += 1

    ordered = (
        df.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids`` with ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before, over all files.
    """
    files = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    runs = files.select("part", "run", total.alias("n"))
    parts = runs.groupBy("part").agg(F.sum("n").alias("n"))  # one row per written file
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("part_start"))
    runs = runs.select("part", "run", earlier(Window.partitionBy("part").orderBy("run")).alias("run_start"))
    starts = runs.join(F.broadcast(parts), "part").select("part", "run", (F.col("part_start") + F.col("run_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row]
                lengths = get("lengths").values.to_numpy()
                words = np.frombuffer(get("words").as_py(), np.uint64)
                ids = unpack(get("offsets").values.to_numpy(), words, int(lengths.sum())).astype(np.uint32)
                limits = np.concatenate([[0], np.cumsum(lengths)])
                data = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(limits * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [get("doc_ids").values, pa.array(limits[:-1] + get("start").as_py()), pa.array(lengths), data.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return files.join(starts, ["part", "run"]).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and return what reads back from them, with a checksum of each one's ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{run_folder(spark, 'token-files')}/tokens"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file)
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
