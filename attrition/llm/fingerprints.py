"""Similarity digests of documents from their most improbable features (after Roussev, 2010).

Every window of ``WINDOW`` bytes has an entropy. Windows with repeated bytes
are rarer in text than well-mixed ones, so a low entropy makes a window rare;
a window of one single byte tells nothing and ranks last. The rarest window of
each neighbourhood is a feature. Features go into Bloom filters; a full filter
is followed by a new one. The bits that two filters share beyond chance say how
many features they have in common.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.arrays import slices, span_hashes, text_bytes

WINDOW = 32
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160

#: What the n-th equal byte in a window adds to the sum of n * log2(n), in units of 1/1024.
_STEP = np.zeros(WINDOW + 1, np.int32)
_N = np.arange(1, WINDOW + 1)
_STEP[1:] = np.round(1024 * np.diff(np.concatenate([[0.0], _N * np.log2(_N)])))


def repetition(data: np.ndarray) -> np.ndarray:
    """For each window the sum of n * log2(n) over its bytes' counts n: the higher, the lower its entropy."""
    ahead, behind = np.ones((2, len(data)), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    first = _STEP[behind[:WINDOW]].sum()
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[: len(data) - WINDOW]]
    return np.concatenate([[first], first + np.cumsum(change)])


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rows' features, and the rows that they are from."""
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))  # a short text is one feature
    rows, hashes = [short], [span_hashes(data, bounds[short], bounds[short + 1])]
    if len(data) >= WINDOW:
        starts = np.arange(len(data) - WINDOW + 1)
        value = repetition(data)
        keys = span_hashes(data, starts, starts + WINDOW)
        value[value == _STEP.sum()] = 0
        rank = (np.uint64(2**20) - value.astype(np.uint64)) << np.uint64(40) | keys >> np.uint64(24)
        of = np.repeat(np.arange(len(lengths)), lengths)
        inside = of[: len(starts)] == of[WINDOW - 1 :]
        rank[~inside] = np.uint64(2**64 - 1)
        # The least rank within WINDOW - 1 places on both sides; windows of other rows are further away.
        least = np.concatenate([np.full(WINDOW - 1, 2**64 - 1, np.uint64), rank, np.full(WINDOW - 1, 2**64 - 1, np.uint64)])
        for step in (1, 2, 4, 8, 16, 2 * WINDOW - 1 - 32):
            least = np.minimum(least[:-step], least[step:])
        at = np.flatnonzero(inside & (rank == least))
        rows.append(of[at])
        hashes.append(keys[at])
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(rows, kind="stable")
    return rows[order], hashes[order]


def digests(texts: pa.Array) -> list[str]:
    """The digest of each text: its filters, in base 64."""
    data, bounds = text_bytes(texts)
    rows, hashes = _features(data, bounds)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    filters = -(-np.diff(first) // FILTER_FEATURES)
    limits = np.concatenate([[0], np.cumsum(filters)])
    of = limits[rows] + (np.arange(len(rows)) - first[rows]) // FILTER_FEATURES
    bits = np.zeros((limits[-1], FILTER_BITS), bool)
    for k in range(FEATURE_BITS):
        bits[of, (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(limits[:-1], limits[1:])]


def _likeness(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    if a == b or not a or not b:
        return float(a == b)
    size = FILTER_BITS // 8
    x, y = (np.frombuffer(base64.b64decode(s), np.uint8).reshape(-1, size) for s in sorted((a, b), key=lambda s: (len(s), s)))
    set_x, set_y = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (x, y))
    best = []
    for f, n in zip(x, set_x):
        common = np.bitwise_count(f & y).sum(axis=1, dtype=np.int64)
        chance = n * set_y / FILTER_BITS
        best.append(np.clip((common - chance) / (np.minimum(n, set_y) - chance), 0, 1).max())
    return float(np.average(best, weights=set_x))


def add_digest(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the digest of a text column, replacing a column of that name. Equal texts have equal digests.

    A null or empty text has the empty digest. Whole texts are read.
    """

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array([d for part in slices(rows, "text") for d in digests(part.column("text"))], pa.string())

    return df.withColumn(name, digest(F.col(text)))


def likeness(a: str, b: str) -> Column:
    """How alike two digest columns are, from 0 to 1: the share of the smaller one's features in the other.

    Equal digests give 1, an empty one and another 0, and a null gives null.
    """

    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([_likeness(*pair) for pair in zip(x.to_pylist(), y.to_pylist())], pa.float64())

    return compare(F.col(a), F.col(b))
