"""The tree of shared openings of conversations.

A node stands for a distinct sequence of first turns. Turns are known by digests
of their role and text, so texts are read once and never sorted or gathered.

Conversations are sorted by their digests and dealt in ranges, so those that
begin alike lie together, and very many equal ones spread over several shards.
Each shard numbers its distinct digests and builds a ternary search tree
(Bentley and Sedgewick, 1997): the children of a node are a binary tree over turn
numbers, kept shallow by inserting the median conversation first. Going through
the nodes from last to first adds up members, leaves and savings.

Only nodes on the path of a shard's first or last conversation can have members
in another shard. Those are merged by their key, and the sums below them are
added up in one small task: two paths per shard. A conversation's digests are
held whole, 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.plans.common import write_table

#: Hex digits of a turn's digest (96 bits).
WIDTH = 24
#: Turns that a shard holds, about.
SHARD_TURNS = 200_000

NODES = (
    "key string, parent string, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string, chars bigint, is_open boolean"
)
NAMES = [field.split()[0] for field in NODES.split(", ")]
NO_ENDS = hashlib.sha256().hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, chars``: each conversation's digests in one text, and the length of each turn's text.

    ``turns`` are ``conv_id, turn, role, text``, ordered by ``turn`` with null
    first, ties by digest; a null role or text is an empty one. ``conversations``
    can name further ids, whose paths are empty if they have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), 1, WIDTH)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    steps = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.array_join("steps.digest", "").alias("path"), F.col("steps.chars").alias("chars"))


class SearchTree:
    """A ternary search tree over turn numbers; node 0 is the root."""

    def __init__(self) -> None:
        self.turn, self.parent = array("q", [-1]), array("q", [-1])
        self.less, self.more, self.child = array("q", [-1]), array("q", [-1]), array("q", [-1])

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.less, -1), (self.more, -1), (self.child, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """Add a sequence; returns its nodes, the root first."""
        node, path = 0, [0]
        for turn in turns:
            links, at = self.child, node
            while links[at] >= 0:
                at = links[at]
                if self.turn[at] == turn:
                    break
                links = self.less if turn < self.turn[at] else self.more
            else:
                links[at] = self._new(turn, node)
                at = links[at]
            node = at
            path.append(node)
        return path


def median_first(n: int) -> Iterator[int]:
    """The numbers below n, each range's middle before its halves."""
    left = [(0, n)]
    while left:
        a, b = left.pop()
        if a < b:
            yield (a + b) // 2
            left += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a sorted shard; open ones, which other shards may share, have partial sums."""
    paths: list[str] = []
    members, least, ends, sizes = array("q"), array("q"), [], []
    for batch in batches:
        for conv_id, path, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))):
            if not paths or path != paths[-1]:
                paths.append(path)
                members.append(0)
                least.append(conv_id)
                ends.append(hashlib.sha256())
                sizes.append(array("q", chars))
            ends[-1].update(f",{conv_id}".encode() if members[-1] else str(conv_id).encode())
            members[-1] += 1
    if not paths:
        return
    numbers = {d: i for i, d in enumerate(sorted({p[i : i + WIDTH] for p in paths for i in range(0, len(p), WIDTH)}))}
    tree, keys, depth, chars = SearchTree(), [hashlib.md5().hexdigest()], array("q", [0]), array("q", [0])
    n, first, ended = array("q", [0]), array("q", [least[0]]), {}
    open_nodes: set[int] = set()
    for i in median_first(len(paths)):
        turns = [paths[i][k : k + WIDTH] for k in range(0, len(paths[i]), WIDTH)]
        path, key = tree.insert([numbers[t] for t in turns]), hashlib.md5()
        for k, node in enumerate(path):
            if k:
                key.update(turns[k - 1].encode())
            if node == len(keys):
                keys.append(key.hexdigest())
                depth.append(k)
                chars.append(sizes[i][k - 1])
                n.append(0)
                first.append(least[i])
            n[node] += members[i]
            first[node] = min(first[node], least[i])
        ended[path[-1]] = ends[i].hexdigest()
        if i in (0, len(paths) - 1):
            open_nodes.update(path)

    count = len(keys)
    children, leaves, saved = array("q", bytes(8 * count)), array("q", bytes(8 * count)), array("q", bytes(8 * count))
    for node in range(count - 1, -1, -1):  # a parent comes before its children
        if node in open_nodes:
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (n[node] - 1) * chars[node]
        up = tree.parent[node]
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]
    for a in range(0, count, 50_000):
        rows = range(a, min(a + 50_000, count))
        ups = [tree.parent[i] for i in rows]
        columns = [
            [keys[i] for i in rows], [keys[u] if u >= 0 else None for u in ups], depth[a : rows.stop], first[a : rows.stop],
            [None if u < 0 or u in open_nodes else first[u] for u in ups], n[a : rows.stop], children[a : rows.stop],
            leaves[a : rows.stop], saved[a : rows.stop], [ended.get(i, NO_ENDS) for i in rows], chars[a : rows.stop],
            [i in open_nodes for i in rows],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(list(c)) if i not in (1, 4) else pa.array(c, pa.string() if i == 1 else pa.int64())
                                          for i, c in enumerate(columns)], NAMES)


def close_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish merged open nodes, sorted by falling depth: add up what lies below each one."""
    below: dict[str, list[int]] = {}  # children, leaves and savings of open nodes met so far, by parent
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            children, leaves, saved = below.pop(r["key"], (0, 0, 0))
            r["n_children"] += children
            r["n_leaves"] = (r["n_leaves"] + leaves) or 1
            r["saved_tokens"] += saved + (r["n_convs"] - 1) * r["chars"]
            if r["parent"] is not None:
                up = below.setdefault(r["parent"], [0, 0, 0])
                up[0] += 1
                up[1] += r["n_leaves"]
                up[2] += r["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids of each key, from rows sorted by key and id."""
    key, digest = None, None
    for batch in batches:
        done: list[tuple[str, str]] = []
        for k, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if k == key:
                digest.update(f",{conv_id}".encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = k, hashlib.sha256(str(conv_id).encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends"])


def prefix_tree(paths: DataFrame, folder: str) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``paths`` (see ``turn_paths``).

    ``conv_id`` is the smallest member's, ``depth`` the number of turns, and
    ``parent_conv_id`` the parent's ``conv_id``. ``n_convs`` counts the
    conversations that begin so, ``n_children`` the next turns among them, and
    ``n_leaves`` the childless nodes in the subtree. ``saved_tokens`` is what the
    subtree saves when each shared turn is read once: the length of its text
    times the other members. ``ends_sha256`` digests the ids of the conversations
    that end here. Without conversations there are no nodes. Tables are written
    below ``folder``.
    """
    paths = write_table(paths, f"{folder}/paths")
    turns = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(paths.sparkSession.sparkContext.defaultParallelism, -(-turns // SHARD_TURNS))
    dealt = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = write_table(dealt.mapInArrow(shard_nodes, NODES), f"{folder}/shards")

    shared = nodes.where("is_open").groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.min("chars").alias("chars"),
    )
    merged = shared.coalesce(1).sortWithinPartitions(F.desc("depth"))
    merged = write_table(merged.mapInArrow(close_nodes, merged.schema), f"{folder}/merged")
    ended = paths.select(F.md5("path").alias("key"), "conv_id").join(merged.select("key"), "key", "left_semi")
    ends = ended.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest_ends, "key string, ends string")
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("up"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("NOT is_open").join(parents, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "up"))
    outer = merged.join(parents, "parent", "left").join(ends, "key", "left")
    outer = outer.withColumn("parent_conv_id", F.col("up")).withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
    return inner.select(columns).unionByName(outer.select(columns))
