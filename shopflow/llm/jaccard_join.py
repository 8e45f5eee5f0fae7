"""Similarity join of texts by the Jaccard similarity of their word shingles.

Two texts are linked when the sets of their distinct five-word runs have a similarity of at least
``percent`` / 100.  No link between different texts is lost:

1. Every text becomes a set of shingle fingerprints; equal sets are one node from here on.
2. Of two similar sets, the first ``n - ceil(percent n / 100) + 1`` shingles of each, in any order
   that is the same for all texts, share at least one.  These keys decide which texts meet.  Very
   frequent shingles come last in that order, so common passages seldom become keys.
3. All texts that share a key are brought together at the key's least node, in blocks of bounded
   size; a large gathering is split into pairs of blocks.
4. In a block, an R-tree over group-count vectors (`count_tree`) finds the pairs whose possible
   overlap is large enough.  Only texts in such pairs are fetched; the pairs are then verified on
   the full sets, unless both are already connected.
5. The verified links are reduced to connected components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bitmap import build_bitmap, may_hold, pack, unpack
from shopflow.llm.components import components
from shopflow.llm.count_tree import CountTree, count_trees, group_counts, pack_counts, unpack_counts
from shopflow.llm.shingles import shingle_sets
from shopflow.session import new_work_dir

PERCENT = 80
SLOTS_LOG2 = 20
BLOCK_SHINGLES = 2_000_000


def _slots(members: np.ndarray) -> np.ndarray:
    return (members & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64)


def _node(members: np.ndarray) -> tuple[int, int]:
    """A set's 128-bit fingerprint as two signed 64-bit integers."""
    digest = hashlib.blake2b(members.tobytes(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def frequent_slots(texts: DataFrame) -> DataFrame:
    """Shingle frequencies over all texts in a table of fixed size: (slot, texts).

    Only slots well above a task's mean are reported; the others count as zero.  The figures order
    the keys and have no influence on which links are found.
    """
    def count(batches):
        total = np.zeros(1 << SLOTS_LOG2, np.int64)
        for batch in batches:
            for members in shingle_sets(batch.column(0)):
                np.add.at(total, _slots(members), 1)
        slot = np.flatnonzero(total > 16 + 4 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "texts"])

    return (texts.select("text").mapInArrow(count, "slot long, texts long")
            .groupBy("slot").agg(F.sum("texts").alias("texts")))


def _profiles(texts: DataFrame, weights, percent: int) -> DataFrame:
    """Per text: id, set size and set fingerprint; for the first text of a set in a task also its
    group counts and keys."""
    def profile(batches):
        seen: set = set()
        weight = weights.value
        for batch in batches:
            sizes, nodes, checks, counts, keys = [], [], [], [], []
            for members in shingle_sets(batch.column(1)):
                n = len(members)
                node = _node(members) if n else (None, None)
                sizes.append(n)
                nodes.append(node[0])
                checks.append(node[1])
                if not n or node in seen:
                    counts.append(None)
                    keys.append(None)
                    continue
                seen.add(node)
                prefix = n + percent * n // -100 + 1
                load = weight[_slots(members)]
                rare = np.flatnonzero(load == 0)[:prefix]
                if len(rare) < prefix:
                    rare = np.argsort(load, kind="stable")[:prefix]
                counts.append(pack_counts(group_counts(members)))
                keys.append(members[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(checks, pa.int64()), pa.array(counts, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "size", "node", "check", "counts", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        profile, f"id {kind}, size long, node long, check long, counts binary, keys array<long>")


def _gatherings(profiles: DataFrame) -> DataFrame:
    """Which nodes meet where: (hub, node, size) for every key held by more than one node."""
    keyed = (profiles.where("keys is not null")
             .select(F.explode("keys").alias("key"), "node", "size"))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub <> last").select("key", "hub"))
    return keyed.join(shared, "key").select("hub", "node", "size").distinct()


def _blocks(gatherings: DataFrame) -> DataFrame:
    """Deal the nodes of each gathering to pairs of blocks: (hub, block, node)."""
    parts = gatherings.groupBy("hub").agg(
        F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: (other != F.col("own")) | (F.col("parts") == 1))
    pairs = F.transform(others, lambda other: F.least("own", other).cast("long") * F.lit(1 << 31) + F.greatest("own", other))
    return gatherings.join(parts, "hub").withColumn("own", own).select("hub", "node", F.explode(pairs).alias("block"))


def _possible(blocks: DataFrame, percent: int) -> DataFrame:
    """The rows (hub, block, node) whose set may be similar to another one in its block."""
    def search(rows: pa.Table) -> pa.Table:
        counts = [unpack_counts(c) for c in rows["counts"].to_pylist()]
        keep = np.zeros(len(counts), bool)
        for at, tree in count_trees(counts, percent):
            keep[at] |= [len(tree.partners(i)) > 1 for i in range(len(at))]
        return rows.select(["hub", "block", "node"]).filter(pa.array(keep))

    return blocks.groupBy("hub", "block").applyInArrow(search, "hub long, block long, node long")


def _texts_of(texts: DataFrame, wanted) -> DataFrame:
    """The text of every wanted node: (node, check, text), repeated at most once per task."""
    def pick(batches):
        bits, seen = unpack(wanted.value), set()
        for batch in batches:
            rows, nodes, checks = [], [], []
            for i, members in enumerate(shingle_sets(batch.column(0))):
                if len(members):
                    node = _node(members)
                    if node not in seen and may_hold(bits, np.array(node[:1], np.int64))[0]:
                        seen.add(node)
                        rows.append(i)
                        nodes.append(node[0])
                        checks.append(node[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(checks, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64()))],
                ["node", "check", "text"])

    return (texts.select("text").mapInArrow(pick, "node long, check long, text string")
            .repartition("node").dropDuplicates(["node", "check"]))


def _connect(sets: list[np.ndarray], tree: CountTree, label: np.ndarray) -> None:
    """Give the sets of each similar pair that the tree finds the same label, in place."""
    percent, postings = tree.percent, None
    rank = np.empty(len(sets), np.int64)
    rank[tree.order] = np.arange(len(sets))
    for i in tree.order.tolist():
        near = tree.partners(i)
        near = near[(rank[near] < rank[i]) & (label[near] != label[i])]
        if not len(near):
            continue
        if len(near) <= 4:
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near.tolist()])
        else:
            if postings is None:
                flat = np.concatenate(sets)
                by = np.argsort(flat, kind="stable")
                postings = flat[by], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[by]
            low = np.searchsorted(postings[0], sets[i], "left")
            count = np.searchsorted(postings[0], sets[i], "right") - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            shared = np.bincount(postings[1][at], minlength=len(sets))[near]
        linked = near[100 * shared >= percent * (tree.sizes[i] + tree.sizes[near] - shared)]
        if len(linked):
            label[np.isin(label, label[linked])] = label[i]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets so that two have the same label when a chain of similar pairs connects them."""
    label = np.arange(len(sets))
    for at, tree in count_trees([group_counts(s) for s in sets], percent):
        own = label[at]
        _connect([sets[i] for i in at], tree, own)
        for before, after in set(zip(label[at].tolist(), own.tolist(), strict=True)):
            label[label == before] = after
    return label


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """Verified links inside each block, as a star per group of connected texts: (a, b)."""
    def join(key: tuple, rows: pa.Table) -> pa.Table:
        ids = list(zip(rows["node"].to_pylist(), rows["check"].to_pylist(), strict=True))
        label = similar_sets(list(shingle_sets(rows["text"])), percent)
        a, b = [], []
        for i in np.flatnonzero(label != np.arange(len(label))).tolist():
            a.append("%d %d" % ids[i])
            b.append("%d %d" % ids[label[i]])
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string())})

    return blocks.groupBy("hub", "block").applyInArrow(join, "a string, b string")


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = PERCENT) -> DataFrame:
    """One row per text with its connected component under the similarity join.

    Returns (id, n_shingles, component_id, component): the size of the text's shingle set, the
    least id in its component and the component's own key.  A null or empty text, or one without
    words, has no shingles and is alone with its own id and a null key.  Rows with equal texts are
    linked, also when ids repeat or are null; the least id ignores nulls.  Other columns of
    ``docs`` are not looked at.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weight = np.zeros(1 << SLOTS_LOG2, np.uint32)
    for row in frequent_slots(texts).toLocalIterator():
        weight[row.slot] = min(row.texts, 2**32 - 1)
    weights = spark.sparkContext.broadcast(weight)

    folder = new_work_dir(spark, "jaccard-groups")
    _profiles(texts, weights, percent).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    _gatherings(profiles).write.parquet(f"{folder}/gatherings")
    gatherings = spark.read.parquet(f"{folder}/gatherings")
    counts = profiles.where("counts is not null").select("node", "counts").dropDuplicates(["node"])
    _possible(_blocks(gatherings).join(counts, "node"), percent).write.parquet(f"{folder}/possible")
    possible = spark.read.parquet(f"{folder}/possible")

    wanted = spark.sparkContext.broadcast(pack(build_bitmap(possible, F.col("node"))))
    roots = components(_links(possible.join(_texts_of(texts, wanted), "node"), percent))

    own = F.concat_ws(" ", F.col("node").cast("string"), F.col("check").cast("string"))
    labelled = (profiles.select("id", "size", F.when(F.col("size") > 0, own).alias("set"))
                .join(roots.withColumnRenamed("node", "set"), "set", "left")
                .select("id", "size", F.coalesce("root", "set").alias("component")))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return (labelled.join(least, "component", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"),
                    "component"))
