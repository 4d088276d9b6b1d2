"""Array helpers for tasks that work on whole columns of text.

Spark hands a task its rows as Arrow batches; these functions turn a text
column into one byte array, so that words and byte contexts of many documents
are hashed and looked up at once instead of one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task works on at once; a longer document is taken whole.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space, and with it every other ASCII character that is no letter or digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and the rows' limits in it (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, limits, data = column.buffers()
    bounds = np.frombuffer(limits, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(a, b - a)


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; the longest array so far is kept."""
    have = kept.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = kept[base] = np.multiply.accumulate(steps)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, start + 1, ...``, one range after the other."""
    limits = np.cumsum(lengths)
    return np.repeat(starts - (limits - lengths), lengths) + np.arange(limits[-1] if len(limits) else 0)


class Words:
    """The words of a text column: lower-cased A-Z, split at ASCII white space or at the given ``gaps``.

    ``hashes`` has one 64-bit hash per word, in order; ``limits[i]`` and
    ``limits[i + 1]`` enclose the words of row i. ``starts`` and ``ends`` are
    byte positions in ``data``, and in ``raw``, the text as written.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray = _SPACE):
        raw, bounds = text_bytes(column)
        self.raw = raw
        self.data = _LOWER[raw]
        solid = np.ones(len(raw) + 2, bool)
        solid[1:-1] = ~gaps[raw]
        inner = solid[1:-1]
        opens, closes = ~solid[:-2], ~solid[2:]
        if len(raw):
            edges = bounds[:-1][bounds[:-1] < bounds[1:]]
            opens[edges] = True
            closes[edges - 1] = True  # for the first row this marks the last byte, which ends a word anyway
            closes[-1] = True
        self.starts = np.flatnonzero(inner & opens)
        self.ends = np.flatnonzero(inner & closes) + 1
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.limits = np.searchsorted(self.starts, bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each row's runs of ``size`` words, and the rows' limits.

        A row with fewer words has its whole sequence as one run; a row
        without words has none.
        """
        counts = np.diff(self.limits)
        wide = np.maximum(counts - size + 1, np.minimum(counts, 1))
        limits = np.concatenate([[0], np.cumsum(wide)])
        first = np.repeat(self.limits[:-1] - limits[:-1], wide) + np.arange(limits[-1])
        last = np.repeat(self.limits[1:], wide)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        out = np.zeros(len(first), np.uint64)
        for k in range(size):
            word = np.where(first + k < last, padded[first + k], np.uint64(0))
            out = mix(out * np.uint64(_BASE) + word + np.uint64(k + 1))
        return out, limits


class KeyTable:
    """Positions of known 64-bit keys, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self._size = 0
        self._resize(max(8, int(2 * len(keys)).bit_length()))
        self._put(keys)

    def _resize(self, bits: int) -> None:
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._at = np.full(1 << bits, -1, np.int32)

    def add(self, keys: np.ndarray) -> None:
        """Append new, distinct keys; their positions follow those known so far."""
        if 2 * (self._size + len(keys)) > len(self._at):
            used = np.flatnonzero(self._at >= 0)
            keys = np.concatenate([self._keys[used[np.argsort(self._at[used])]], keys])
            self._size = 0
            self._resize(int(4 * len(keys)).bit_length())
        self._put(keys)

    def _put(self, keys: np.ndarray) -> None:
        left = np.arange(len(keys), dtype=np.int32)
        slot = self._home(keys)
        while len(left):
            free = self._at[slot] < 0
            self._at[slot[free]] = left[free] + self._size
            won = free & (self._at[slot] == left + self._size)
            self._keys[slot[won]] = keys[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & self._mask
        self._size += len(keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(32))) * np.uint64(_BASE) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for unknown ones."""
        slot = self._home(keys)
        found = self._at[slot]
        left = np.flatnonzero((found >= 0) & (self._keys[slot] != keys))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self._mask
            at = self._at[slot]
            found[left] = at
            on = (at >= 0) & (self._keys[slot] != keys[left])
            left, slot = left[on], slot[on]
        return found


def byte_grams(data: np.ndarray, size: int) -> np.ndarray:
    """At each position, the last ``size`` bytes up to it as one number (zeros before the start)."""
    wide = data.astype(np.uint64)
    out = wide.copy()
    for k in range(1, size):
        out[k:] |= wide[:-k] << np.uint64(8 * k)
    return out


class SpanMemory:
    """Ids of spans of text, worked out once for each distinct span.

    ``encode`` gives all ids of a list of byte strings, and how many each has. Spans are told apart by
    64-bit hashes. When more than ``most`` are known, the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 2_000_000):
        self._encode, self._most = encode, most
        self._forget()

    def _forget(self) -> None:
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._table = np.zeros(0, np.int32), KeyTable(np.zeros(0, np.uint64))

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All spans' ids in one array, and the number of ids of each span."""
        keys = span_hashes(data, starts, ends)
        at = self._table.find(keys)
        if (at < 0).any():
            if len(self._starts) > self._most:
                self._forget()
                at[:] = -1
            new, first = np.unique(np.where(at < 0, keys, np.uint64(0)), return_index=True)
            first = first[at[first] < 0]
            whole = data.tobytes()
            ids, lengths = self._encode([whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
            self._lengths = np.append(self._lengths, lengths)
            self._ids = np.append(self._ids, ids.astype(np.int32))
            self._table.add(keys[first])
            at = self._table.find(keys)
        return self._ids[ranges(self._starts[at], self._lengths[at])], self._lengths[at]
