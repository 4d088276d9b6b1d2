"""Near-duplicates, shards, fingerprints and benchmark leaks on small made-up rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.llm.benchmark_leaks import add_leaks
from attrition.llm.fingerprints import WINDOW, add_digest, likeness, repetition
from attrition.llm.near_duplicates import near_duplicates
from attrition.llm.shards import assign_shards, jump_hash

RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(400)]


def prose(words: int) -> list[str]:
    return [str(w) for w in RNG.choice(VOCABULARY, words)]


def changed(words: list[str], share: float) -> str:
    return " ".join(w if RNG.random() > share else "new" + w for w in words)


def brute_force_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return group, sets


def test_near_duplicates_equal_brute_force(spark):
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "One "), (1005, "one two")]
    for base in range(6):  # copies around the threshold, so that groups also form by chains
        words = prose(200)
        rows += [(base * 20 + k, changed(words, 0.012 * (k % 7))) for k in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in near_duplicates(docs, shingle=3, percent=85).collect()}
    group, sets = brute_force_groups(rows, 3, 85)
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_near_duplicates_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = RNG.integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 7, 8):
        now, grown = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert set(grown[grown != now]) == {shards}
        assert abs((grown != now).mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(now, minlength=shards).min() > 0.9 * len(keys) / shards


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("attrition.llm.shards.ROWS_A_RANGE", 10)
    df = spark.createDataFrame([(i % 190 or None, "s") for i in range(400)], "key long, slot string")
    placed = assign_shards(df, "key", 3).toPandas()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert assign_shards(df.limit(0), "key", 3).count() == 0


def test_window_repetition_equals_a_count():
    data = RNG.integers(97, 110, 200).astype(np.uint8)
    for start, value in enumerate(repetition(data)):
        counts = np.unique(data[start : start + WINDOW], return_counts=True)[1]
        assert value / 1024 == pytest.approx((counts * np.log2(counts)).sum(), abs=0.05)


def test_digests_follow_the_share_of_common_text(spark):
    text, other = " ".join(prose(400)), " ".join(prose(400))
    pairs = [(text, text), (text, text[: len(text) // 2] + other[: len(other) // 2]), (text, other), ("", None), ("", text), ("ab", "ab")]
    df = add_digest(add_digest(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    same, half, apart, empty, one_empty, short = (r[0] for r in df.select(likeness("x", "y")).collect())
    assert same == 1 and empty == 1 and short == 1 and one_empty == 0
    assert 0.3 < half < 0.7 and apart < 0.15


def test_edited_benchmark_copies_are_found_and_clean_texts_are_not(spark):
    items = [(i, " ".join(prose(30))) for i in range(20)] + [(20, None), (21, "")]
    filler = lambda: " ".join(prose(300))
    texts = [(i, f"{filler()} {changed(t.split(), 0.1).upper()}! {filler()}") for i, t in items[:20]]
    texts += [(100 + i, filler()) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("leaks", F.lit("mine"))
    found = add_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == {(i, i) for i in range(20)}
    assert len(found) == len(texts)


def test_an_edited_copy_is_found_beside_exact_ones(spark):
    item, filler = prose(40), lambda: " ".join(prose(200))
    every_fifth = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(item))
    with_added = " ".join(w + " added" * (k % 2) for k, w in enumerate(item))  # never three of its words in a row
    texts = [f"{filler()} {copy} {filler()}" for copy in (" ".join(item), " ".join(item), every_fifth, with_added, " ".join(item[:20]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = add_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in found} == {0: [7], 1: [7], 2: [7], 3: [7], 4: []}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame(list(enumerate(["one", "one two", "one two three", "one two three four"])), "item_id long, text string")
    texts = ["One", "one, two", "so one two", "so one two three", "one two", "one two or four", "one three"]
    found = add_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in found} == {0: [0], 1: [1], 2: [], 3: [2, 3], 4: [1], 5: [3], 6: []}
