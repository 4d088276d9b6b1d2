"""The tree of shared openings against one built by listing every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from attrition.llm import prefix_tree as tree
from attrition.llm.prefix_tree import turn_paths


def _plain(conversations):
    """Rows of the tree from ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], digest))
    return rows


@pytest.mark.parametrize("turns_per_shard", [tree.SHARD_TURNS, 3])
def test_equals_listing_every_prefix(spark, tmp_path, monkeypatch, turns_per_shard):
    """Also with many small shards, where one sequence of turns lies in several."""
    monkeypatch.setattr(tree, "SHARD_TURNS", turns_per_shard)
    rng = random.Random(3)
    # Made-up turns; a null role or text is an empty one.
    pool = [("user", "hi"), ("user", "hi there 🙂"), ("assistant", "hi"), (None, None), ("", "")]
    rows, conversations = [], {}
    for c in range(120):
        turns = [("user", "hi")] * 2 if c % 3 == 0 else [rng.choice(pool) for _ in range(rng.randint(0, 5))]
        conversations[c] = [(r or "", t or "") for r, t in turns]
        rows += [(c, k if k or c % 2 else None, r, t, "x") for k, (r, t) in enumerate(turns)]
    conversations[500] = [("user", f"{k % 7}") for k in range(400)]
    rows += [(500, k, "user", f"{k % 7}", "x") for k in range(400)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    found = tree.prefix_tree(turn_paths(turns, ids), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_plain(conversations), key=str)


def test_no_conversations(spark, tmp_path):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert tree.prefix_tree(turn_paths(turns), str(tmp_path / "out")).count() == 0


def test_medians_come_first():
    for n in range(20):
        assert sorted(tree.median_first(n)) == list(range(n))
    assert list(tree.median_first(7))[0] == 3
