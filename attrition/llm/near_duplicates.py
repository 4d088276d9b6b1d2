"""Near-duplicate documents by b-bit MinHash (Li and König, 2010).

A document is the set of its word shingles. For each of ``HASHES`` hash
functions the smallest hash of the set is found. Runs of these minima form
bands; documents that agree in a band are candidates. Only the two lowest bits
of each minimum are kept besides, packed into bit planes: counting equal bits
and correcting for chance agreement estimates the similarity of two documents,
and hopeless candidates are dropped before any text is read. The others are
confirmed on their full sets.

Large groups stay cheap. Equal sets count once. The smallest member of a band's
bucket is its center; each document is compared with the center that it meets
in most bands. Members of a bucket that this leaves in different groups are
compared with each other if they share one of their rarest shingles. Texts are compared in portions of bounded
size, so a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.arrays import Words, mix, slices
from attrition.plans.common import write_table
from attrition.session import run_folder
from attrition.sources.tables import read_table

HASHES, BAND_ROWS, BANDS = 256, 5, 25
#: Four to five standard errors of the estimate; candidates further below the threshold are dropped unread.
SLACK = 0.13
#: Shingles that one task compares at once.
PORTION = 2_000_000

_RNG = np.random.default_rng(611953)
_FLIP = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)
_TIMES = _RNG.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, ((short[i : i + 1024, None] ^ _FLIP) * _TIMES).min(axis=0), out=least)
    return least


def _sketches(df: DataFrame, shingle: int) -> DataFrame:
    """Per row: the size of its shingle set, a 128-bit hash of the set, the packed low bits and the band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.repeat(np.arange(BANDS, dtype=np.uint64), BAND_ROWS)
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, limits = Words(rows.column("text")).shingles(shingle)
                sets = [np.unique(hashes[a:b]) for a, b in zip(limits[:-1], limits[1:])]
                least = np.array([minima(s) for s in sets]).reshape(len(sets), HASHES)
                planes = [np.packbits(least >> np.uint32(k) & np.uint32(1), axis=1).view(np.int64) for k in (0, 1)]
                keyed = mix(least[:, : BANDS * BAND_ROWS].astype(np.uint64) + (band << np.uint64(32)))
                keys = mix(np.add.reduceat(keyed * np.uint64(3), np.arange(0, len(band), BAND_ROWS), axis=1)) if sets else keyed
                lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                        lists(np.concatenate(planes, axis=1)),
                        lists(keys.view(np.int64)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
                )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bits array<bigint>, bands array<bigint>"
    return df.mapInArrow(sketch, schema)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets by their packed low bits, corrected for minima that agree by chance."""
    half = HASHES // 64
    differ = sum(
        F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))).bitwiseOR(F.get(a, F.lit(i + half)).bitwiseXOR(F.get(b, F.lit(i + half)))))
        for i in range(half)
    )
    return (1 - differ / HASHES - 0.25) / 0.75


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int, asked_path: str) -> DataFrame:
    """The pairs ``(center, member)`` that are similar enough on their full shingle sets.

    The members of a center are dealt into portions by their total size; the
    center's text goes once to each portion. The ids come from a written table:
    Spark then knows its size before the join, and reads the texts without
    shuffling those that nobody asks for if the ids are few.
    """
    sized = pairs.join(sets.select(F.col("rep").alias("member"), "n_shingles"), "member")
    total = sized.groupBy("center").agg(F.sum("n_shingles").alias("total"))
    portion = F.pmod(F.xxhash64("member"), F.ceil(F.col("total") / PORTION)).alias("portion")
    dealt = sized.join(total, "center").select("center", portion, "member")
    asked = write_table(dealt.union(dealt.select("center", "portion", F.col("center").alias("member")).distinct()), asked_path)
    read = asked.join(texts.withColumnRenamed("doc_id", "member"), "member")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        hashes, limits = Words(rows.column("text").combine_chunks()).shingles(shingle)
        members = rows.column("member").to_numpy()
        at = int(np.flatnonzero(members == key[0].as_py())[0])
        center = np.unique(hashes[limits[at] : limits[at + 1]])
        found = []
        for i, member in enumerate(members):
            other = np.unique(hashes[limits[i] : limits[i + 1]])
            place = np.minimum(np.searchsorted(center, other), len(center) - 1)
            common = int((center[place] == other).sum())
            if i != at and 100 * common >= percent * (len(center) + len(other) - common):
                found.append(int(member))
        return pa.table({"a": pa.array([key[0].as_py()] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})

    return read.groupBy("center", "portion").applyInArrow(compare, "a bigint, b bigint")


def _sharing_rare(near: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of documents of different groups that could still be similar enough.

    Order the shingles of each set from rare to frequent. Two sets that share
    ``percent`` of their union also share one of their first
    ``n - ceil(n * percent / 100) + 1`` shingles (Chaudhuri et al., 2006), and it
    stands so early that enough shingles follow (Xiao et al., 2008). Copies
    that were each changed in their own way begin with shingles of their own,
    so even a large group of them gives few pairs.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, limits = Words(rows.column("text")).shingles(shingle)
                for i in range(len(rows)):
                    one = np.unique(hashes[limits[i] : limits[i + 1]])
                    same = [pa.array(np.full(len(one), rows.column(c)[i].as_py())) for c in ("rep", "component")]
                    size = pa.array(np.full(len(one), len(one)))
                    yield pa.RecordBatch.from_arrays([*same, size, pa.array(one.view(np.int64))], ["rep", "component", "n", "shingle"])

    read = near.join(texts, near.rep == texts.doc_id).select("rep", "component", "text").distinct()
    sets = read.mapInArrow(explode, "rep bigint, component bigint, n bigint, shingle bigint")
    counted = sets.withColumn("often", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    order = F.row_number().over(Window.partitionBy("rep").orderBy("often", "shingle"))
    first = counted.withColumn("place", order).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    first = first.where("often > 1").select("rep", "component", "n", "shingle", "place")
    a, b = first.alias("a"), first.alias("b")
    both = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.rep") < F.col("b.rep"))
        & (F.col("a.component") != F.col("b.component"))
        # If this is the first shingle that they share, they share at most those from here on.
        & ((100 + percent) * (1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))) >= percent * (F.col("a.n") + F.col("b.n")))
    )
    return a.join(b, both).select(F.col("a.rep").alias("center"), F.col("b.rep").alias("member")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node that can be reached.

    Each step takes the smallest label among the neighbours, then the label of
    that label, so long chains shrink quickly. Steps are written to ``folder``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = write_table(both, f"{folder}/edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    step = 0
    while True:
        labels = write_table(labels, f"{folder}/labels-{step}")
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("lower"))
        if lower.where("lower < component").isEmpty():
            return labels
        of = labels.select(F.col("node").alias("lower"), F.col("component").alias("further"))
        labels = lower.join(of, "lower").select("node", F.least("lower", "further").alias("component"))
        step += 1


def near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or by others.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id of its group) and ``kept`` (whether it is that document).
    Words are split at ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. A null, empty or blank text has
    none and stays alone. A row without an id stays alone too, with a null
    group, and is kept. Repeated rows get the same result. Other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = write_table(_sketches(texts, shingle), f"{folder}/sketches")
    key = ["n_shingles", "set_a", "set_b"]
    sets = write_table(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("rep"), F.first("bits").alias("bits"), F.first("bands").alias("bands")),
        f"{folder}/sets",
    )
    members = sets.select("rep", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("rep").alias("center"), F.max("rep").alias("other")).where("center < other")
    bits = lambda name: sets.select(F.col("rep").alias(name), F.col("bits").alias(f"{name}_bits"))

    met = members.join(shared, "band").where("rep <> center").groupBy("rep", "center").agg(F.count(F.lit(1)).alias("n"))
    pairs = met.groupBy(F.col("rep").alias("member")).agg(F.max_by("center", F.struct("n", "center")).alias("center"))
    rated = lambda some: some.join(bits("center"), "center").join(bits("member"), "member").select(
        "center", "member", estimated_similarity(F.col("center_bits"), F.col("member_bits")).alias("likely")
    )
    pairs = rated(pairs).where(F.col("likely") >= percent / 100 - SLACK)
    links = write_table(_confirmed(pairs.select("center", "member"), sets, texts, shingle, percent, f"{folder}/asked-0"), f"{folder}/links-0")

    groups = components(links, f"{folder}/groups-0")

    # Buckets whose members are still in several groups.
    grouped = members.join(groups, members.rep == groups.node, "left").select("band", "rep", F.coalesce("component", "rep").alias("component"))
    split = grouped.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band")
    near = write_table(grouped.join(split, "band").select("rep", "component").distinct(), f"{folder}/near")
    rest = write_table(_sharing_rare(near, texts, shingle, percent), f"{folder}/rest")
    last = write_table(_confirmed(rest, sets, texts, shingle, percent, f"{folder}/asked-1"), f"{folder}/links-1")
    if not last.isEmpty():
        groups = components(links.union(last), f"{folder}/groups-1")

    found = sets.join(groups, sets.rep == groups.node, "left").select(*key, F.coalesce("component", "rep").alias("component_id"))
    result = sketches.select("doc_id", *key).join(found, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % of the union in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
