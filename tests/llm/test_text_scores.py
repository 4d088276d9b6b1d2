"""Text scores against a context tree that is written out node by node."""

import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attrition.llm import text_scores
from attrition.llm.text_scores import ORDER, merged, pack, score_texts, unpack


def line_of(text):
    return b"".join(word + b" " for word in (text or "").lower().encode().split()) + b" "


def steps(text):
    """Each bit with its position in its byte and the bytes before it, nearest first."""
    line = b" " * ORDER + line_of(text)
    for i in range(ORDER, len(line)):
        node = 1
        for k in range(7, -1, -1):
            bit = line[i] >> k & 1
            yield node, line[i - ORDER : i][::-1], bit
            node = 2 * node + bit


def naive_scores(rows):
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for _, text, held in rows:
        for node, context, bit in steps(text) if held is False else ():
            for depth in range(ORDER + 1):
                counts[node, context[:depth]][bit] += 1
                if depth:
                    children[node, context[: depth - 1]].add((node, context[:depth]))

    def estimate(at):
        a, b = counts[at]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def weighted(at):
        if len(at[1]) == ORDER:
            return estimate(at)
        return np.logaddexp(estimate(at), sum(weighted(child) for child in children[at])) - math.log(2)

    weights = {at: math.exp(estimate(at) - math.log(2) - weighted(at)) for at in list(counts)}

    def chance(node, context, bit, depth=0):
        at = node, context[:depth]
        own = (counts[at][bit] + 0.5) / (sum(counts[at]) + 1) if at in counts else 0.5
        if depth == ORDER or (node, context[: depth + 1]) not in weights:
            return own
        return weights[at] * own + (1 - weights[at]) * chance(node, context, bit, depth + 1)

    return {i: sum(math.log10(chance(*step)) for step in steps(text)) for i, text, _ in rows}


@pytest.mark.parametrize("portion_bytes", [10**9, 40, 4])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, portion_bytes):
    monkeypatch.setattr(text_scores, "PORTION_BYTES", portion_bytes)
    texts = ["the cat sat on the mat", "The cat  ran", "a cat sat", "où est-il né", "", None, "the cat sat on the mat", "zz"]
    rows = [(i, text, [False, False, True, None][i % 4]) for i, text in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()
    expected = naive_scores(rows)
    assert len(found) == len(rows)
    for row in found:
        assert math.isclose(row.score, expected[row.doc_id], abs_tol=1e-3), row


def test_packed_blocks_give_keys_and_values_back():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64))
    values = np.arange(len(keys)) * 2**33 - 5
    assert all((a == b).all() for a, b in zip(unpack(pack(keys, values)), (keys, values)))


def test_blocks_with_the_same_keys_need_memory_for_the_distinct_ones():
    keys = np.arange(200_000, dtype=np.uint64) * np.uint64(7)
    rows = pa.table({"block": [pack(keys, np.full(len(keys), 3))] * 60})
    tracemalloc.start()
    found, counts = merged(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == keys).all() and (counts == 180).all()
    assert peak < 30 * 16 * len(keys)  # the lists together have 60 times the distinct keys
