"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a SentencePiece BPE model with byte fallback:

* the normaliser turns spaces into ``▁`` and puts one before the text;
* the pieces form a trie whose states are walked from every character at once,
  and a character without a piece is spelt as bytes;
* a piece may follow another only if merging would leave the two side by side.
  Such an arc has weight 0 and every other one an infinite weight.

The shortest path in the tropical semiring is then the model's own
segmentation. No piece holds ``▁`` after another character, so a text is
composed with the transducer word by word, and each distinct word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.arrays import KeyTable, SpanMemory, ranges, slices, text_bytes
from attrition.sources.tables import read_table

SPACE = "▁"
#: Stands for a character that is spelt as bytes, and for the start of a word.
SPELT, START = -2, -3
#: Characters that are encoded at once, which bounds the memory of a task.
RUN_CHARS = 1 << 16
#: Ids that are decoded at once, about.
DECODED_IDS = 1 << 18
#: Distinct words whose ids a Python process remembers.
REMEMBERED = 1_000_000
#: From this length on, a stretch of text that pieces reach over everywhere is followed by itself.
LONE_CHARS = 4096


def _last_merge(piece: str, score: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merge completes a piece; None if merging never completes it."""
    parts = list(piece)
    while len(parts) > 2:
        at = max(range(len(parts) - 1), key=lambda i: (score.get(parts[i] + parts[i + 1], -np.inf), -i))
        if parts[at] + parts[at + 1] not in score:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class PieceTransducer:
    """A compiled model: ``encode`` gives the ids of words, ``decode`` the bytes of ids."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        probe = "a  Bé́Ａ\n"
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep characters and add a leading space are supported")
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("a piece reaches over a word's start")
        score = {names[i]: model.get_score(i) for i in plain}
        ids = {names[i]: i for i in plain}
        self.bytes_at = model.piece_to_id("<0x00>")
        #: When a piece comes into being: merges with a high score come first, characters are there from the start.
        self._made = np.full(size, np.inf)
        self._left, self._right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        usable = np.zeros(size, bool)
        for name, i in ids.items():
            if len(name) == 1:
                usable[i] = True
            elif merge := _last_merge(name, score):
                self._left[i], self._right[i] = ids[merge[0]], ids[merge[1]]
                self._made[i] = score[name]
                usable[i] = True
        inner = np.flatnonzero(self._left >= 0)
        if (np.minimum(self._made[self._left[inner]], self._made[self._right[inner]]) < self._made[inner]).any():
            raise ValueError("the model's pieces are not in the order of their merges")

        merges = {(ids[n[:k]], ids[n[k:]]): i for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids}
        self._merges = KeyTable(self._pair(*np.array(list(merges), np.int64).T))
        self._merged = np.array([score[names[i]] for i in merges.values()] + [-np.inf])

        states, arcs = {"": 0}, []
        for name in sorted(ids):
            for k in range(1, len(name) + 1):
                if name[:k] not in states:
                    states[name[:k]] = len(states)
                    arcs.append(states[name[: k - 1]] << 21 | ord(name[k - 1]))
        self._arcs = KeyTable(np.array(arcs, np.uint64))  # the arc at position i leads to state i + 1
        self._piece = np.array([ids[s] if s in ids and usable[ids[s]] else -1 for s in states], np.int64)
        self._longest = max(map(len, ids))
        self._pairs, self._allowed = KeyTable(np.zeros(0, np.uint64)), np.zeros(0, bool)

        spelling = [bytes([i - self.bytes_at]) if model.is_byte(i) else b"" for i in range(size)]
        for name, i in ids.items():
            spelling[i] = name.replace(SPACE, " ").encode()
        self._spelt = np.frombuffer(b"".join(spelling), np.uint8)
        self._spelt_length = np.array([len(s) for s in spelling])
        self._spelt_start = np.cumsum(self._spelt_length) - self._spelt_length

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a << 32 | b).astype(np.uint64)

    def _side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b next to each other.

        Undo the merges of both, last one first. The pair is impossible if the
        parts that meet at some moment form a piece whose turn was then. Of
        merges with equal scores the leftmost comes first.
        """
        allowed = np.ones(len(a), bool)
        row = np.arange(len(a))
        end_a = end_b = np.full(len(a), -np.inf)  # when each part was used up
        while len(row):
            meet = self._merged[self._merges.find(self._pair(a, b))]
            crossed = (meet > end_a) & (meet >= end_b) & (meet <= self._made[a]) & (meet <= self._made[b]) & (meet > -np.inf)
            allowed[row[crossed]] = False
            on = ~crossed & ((self._left[a] >= 0) | (self._left[b] >= 0))
            a, b, row, end_a, end_b = a[on], b[on], row[on], end_a[on], end_b[on]
            undo_b = self._made[b] <= self._made[a]
            end_a, end_b = np.where(undo_b, end_a, self._made[a]), np.where(undo_b, self._made[b], end_b)
            a, b = np.where(undo_b, a, self._right[a]), np.where(undo_b, self._left[b], b)
        return allowed

    def _follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before it; pairs seen once are remembered."""
        out = np.ones(len(piece), bool)
        known = np.flatnonzero((before >= 0) & (piece >= 0))
        keys = self._pair(before[known], piece[known])
        at = self._pairs.find(keys)
        if (at < 0).any():
            new = np.unique(keys[at < 0])
            fine = self._side_by_side((new >> np.uint64(32)).astype(np.int64), (new & np.uint64(0xFFFFFFFF)).astype(np.int64))
            self._pairs.add(new)
            self._allowed = np.append(self._allowed, fine)
            at = self._pairs.find(keys)
        out[known] = self._allowed[at]
        return out

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words (UTF-8, with their spaces in front), and the number of ids of each."""
        texts = b"\0\0".join(words).decode().replace(" ", SPACE).split("\0\0")
        if len(texts) != len(words):  # a word has two zero characters itself
            texts = [w.decode().replace(" ", SPACE) for w in words]
        parts, word_parts, runs, size = [], [], [0], 0
        for text in texts:
            cut = [text] if len(text) <= RUN_CHARS else list(self._cut(text))
            for part in cut:
                if size and size + len(part) > RUN_CHARS:
                    runs.append(len(parts))
                    size = 0
                parts.append(part)
                size += len(part)
            word_parts.append(len(cut))
        done = [self._encode_run(parts[a:b]) for a, b in zip(runs, [*runs[1:], len(parts)]) if a < b]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        total = np.concatenate([[0], np.cumsum(np.concatenate([counts for _, counts in done]))])
        return np.concatenate([ids for ids, _ in done]), np.diff(total[np.cumsum([0, *word_parts])])

    def _cut(self, text: str) -> Iterator[str]:
        """Parts of a very long word, cut where no piece reaches over, so each is encoded alone."""
        at, size = 0, RUN_CHARS
        while len(text) - at > size:
            chars = self._chars([text[at : at + size]])
            free = np.flatnonzero(self._free(self._arriving(chars, np.full(len(chars), len(chars))))[: size - self._longest])
            if len(free) and free[-1] > 0:
                yield text[at : at + int(free[-1])]
                at, size = at + int(free[-1]), RUN_CHARS
            else:
                size *= 2
        yield text[at:]

    @staticmethod
    def _chars(texts: list[str]) -> np.ndarray:
        return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)

    def _arriving(self, chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Walk the trie from every character: row k, column j is the piece of k + 1 characters that ends before j."""
        arriving = np.full((self._longest, len(chars) + 1), -1, np.int32)
        at, state = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.uint64)
        for k in range(self._longest):
            on = at + k < ends[at]
            at, state = at[on], state[on]
            arc = self._arcs.find(state << np.uint64(21) | chars[at + k])
            at, state = at[arc >= 0], (arc[arc >= 0] + 1).astype(np.uint64)
            arriving[k, at + k + 1] = self._piece[state.astype(np.int64)]
        return arriving

    @staticmethod
    def _free(arriving: np.ndarray) -> np.ndarray:
        """Whether no piece reaches over each position. Merging never crosses such a place, so any two pieces can meet there."""
        change = np.zeros(arriving.shape[1], np.int32)
        for k in range(1, len(arriving)):
            ends = np.flatnonzero(arriving[k] >= 0)
            change[ends - k] += 1
            change[ends] -= 1
        return np.cumsum(change) == 0

    def _encode_run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, and the number of ids of each."""
        chars = self._chars(texts)
        sizes = np.array([len(t) for t in texts], np.int64)
        limits = np.concatenate([[0], np.cumsum(sizes)])
        arriving = self._arriving(chars, np.repeat(limits[1:], sizes))
        begins = self._free(arriving)
        begins[limits] = True
        lone = np.flatnonzero(arriving[0, 1:] < 0) + 1
        arriving[0, lone] = SPELT
        # Shortest paths, one character further in all stretches at a time, longest stretches first.
        first = np.flatnonzero(begins)
        first, lengths = first[:-1], np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        last = np.full(len(chars) + 1, -1, np.int32)  # the piece that ends at a reached position
        taken = np.zeros(len(chars) + 1, np.int8)
        long = int(np.searchsorted(-lengths, -LONE_CHARS))
        for start, size in zip(first[:long].tolist(), lengths[:long].tolist()):
            self._follow_alone(arriving, start, size, last, taken)
        for j in range(1, int(lengths[long:].max(initial=0)) + 1):
            live = first[long : np.searchsorted(-lengths, -j, "right")]
            for k in range(min(j, self._longest)):
                piece = arriving[k, live + j]
                on = (piece != -1) & (taken[live + j] == 0)
                if not on.any():
                    continue
                here, piece = live[on] + j, piece[on].astype(np.int64)
                before = last[here - k - 1].astype(np.int64) if j > k + 1 else np.full(len(here), START)
                fine = (before != -1) & self._follows(before, piece)
                last[here[fine]], taken[here[fine]] = piece[fine], k + 1
        # Follow the paths back, then put the pieces in order.
        marks = np.zeros(len(chars) + 1, bool)
        at, start = first + lengths, first
        while len(at):
            on = at > start
            at, start = at[on], start[on]
            marks[at] = True
            at = at - taken[at]
        ends = np.flatnonzero(marks)
        ids = last[ends].astype(np.int64)
        counts = np.diff(np.searchsorted(ends, limits, "right"))
        if (ids == SPELT).any():
            ids, counts = self._spell(ids, counts, chars[ends - 1])
        return ids, counts

    def _follow_alone(self, arriving: np.ndarray, start: int, size: int, last: np.ndarray, taken: np.ndarray) -> None:
        """The shortest path through one long stretch, such as a letter repeated many times."""
        known: dict[tuple[int, int], bool] = {}
        reached = [START]  # the pieces that end at the last positions
        for a in range(start + 1, start + size + 1, RUN_CHARS):
            b = min(a + RUN_CHARS, start + size + 1)
            for j, pieces in enumerate(arriving[:, a:b].T.tolist(), a):
                found = -1
                for k, piece in enumerate(pieces[: j - start]):
                    before = reached[-k - 1]
                    if piece == -1 or before == -1:
                        continue
                    fine = known.get((before, piece))
                    if fine is None:
                        fine = known[before, piece] = bool(self._follows(np.array([before]), np.array([piece]))[0])
                    if fine:
                        found, last[j], taken[j] = piece, piece, k + 1
                        break
                reached.append(found)
                if len(reached) > 2 * self._longest:
                    del reached[: -self._longest]

    def _spell(self, ids: np.ndarray, counts: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the byte pieces of each spelt character in its place."""
        spelt = np.flatnonzero(ids == SPELT)
        data = [chr(c).encode() for c in chars[spelt].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[spelt] = [len(d) for d in data]
        out = np.repeat(ids, sizes)
        out[out == SPELT] = np.frombuffer(b"".join(data), np.uint8).astype(np.int64) + self.bytes_at
        total = np.concatenate([[0], np.cumsum(sizes)])
        return out, np.diff(total[np.concatenate([[0], np.cumsum(counts)])])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids spell, and how many each one gives."""
        return self._spelt[ranges(self._spelt_start[ids], self._spelt_length[ids])], self._spelt_length[ids]


@lru_cache(maxsize=1)
def _compiled(model_file: str) -> tuple[PieceTransducer, SpanMemory]:
    """The transducer of this Python process and the words that it has met."""
    transducer = PieceTransducer(model_file)
    return transducer, SpanMemory(transducer.encode, REMEMBERED)


class SpacedWords:
    """The words of texts with the spaces before them; each text that is not empty gets one space in front."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        filled = bounds[:-1] < bounds[1:]
        self.data = np.insert(data, bounds[:-1][filled], 0x20)
        self.bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        cut = self.data == 0x20
        cut[1:] &= self.data[:-1] != 0x20
        cut[self.bounds[:-1][filled]] = True
        self.starts = np.flatnonzero(cut)

    def ids(self, memory: SpanMemory) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each text."""
        ids, counts = memory.ids(self.data, self.starts, np.append(self.starts[1:], len(self.data)))
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(self.starts, self.bounds)])


def encode_texts(texts: pa.Array, model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and the number of ids of each text."""
    return SpacedWords(texts).ids(_compiled(model_file)[1])


def decode_ids(ids: np.ndarray, counts: np.ndarray, model_file: str) -> pa.Array:
    """The texts of runs of ids, without the space that encoding puts first; bytes that are no UTF-8 become U+FFFD."""
    data, sizes = _compiled(model_file)[0].decode(ids)
    limits = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    kept = np.ones(len(data), bool)
    first = limits[:-1][limits[:-1] < limits[1:]]
    kept[first[data[first] == 0x20]] = False
    limits = np.concatenate([[0], np.cumsum(kept)])[limits]
    raw = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(limits), pa.py_buffer(data[kept])])
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in raw.to_pylist()], pa.string())


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add the piece ids of each text as an array column, replacing a column of that name.

    A null or empty text has no pieces.
    """

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([column], ["text"])
        done = [encode_texts(part.column("text"), model_file) for part in slices(rows, "text", 1 << 20)]
        counts = np.concatenate([c for _, c in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([i for i, _ in done]) if done else np.zeros(0, np.int32)
        limits = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(limits), pa.array(ids, pa.int32()))

    return df.withColumn(name, encode(F.col(text)))


def decode_pieces(df: DataFrame, model_file: str, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """Add the text of an array of piece ids; a null array gives an empty text.

    The text equals the encoded one, but for ``▁`` itself, which the model reads as a space.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids, before = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)])
        starts = np.flatnonzero(np.diff(before[:-1] // DECODED_IDS, prepend=-1))  # runs of rows that bound the memory
        runs = zip(starts.tolist(), [*starts[1:].tolist(), len(counts)])
        return pa.chunked_array(
            [decode_ids(ids[before[a] : before[b]], counts[a:b], model_file) for a, b in runs], pa.string()
        ).combine_chunks()

    return df.withColumn(name, decode(F.col(pieces)))


def encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_pieces(encode_pieces(documents, model_file), model_file)
    normal = F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), (F.col("decoded") == normal).alias("restored"), "pieces")
