"""Merkle manifest of a dataset: a digest of every row, of every group and of the whole, with proofs.

The rows of a group are the leaves of a tree, in which every three neighbours have one parent; the
roots of the groups are the leaves of one more tree.  A proof lists what a row's digest must be joined
with, level by level, to give the root again, so a single row can be verified without the others.

A row's position in its group, written in base three, is its way through the tree.  Trees are built in
blocks of 729 neighbours: within a block the digits are grouped away one after the other, each grouping
nesting the nodes below as structs, and one transform over the nested structs emits the proofs of the
whole block.  Only blocks, not rows, are joined with the proofs of the levels above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.positions import with_positions
from shopflow.llm.stored import stored

BRANCHES = 3
BLOCK_LEVELS = 6
STEP = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of fields as text, each with its length in bytes before it, and '-' for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hashes(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["hash"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, at, hash, item) into blocks (tree, block, hash, lone, below).

    A node that is the first of its level and has one node below stands for that one (``lone``): then
    the level below had reached a single node already.
    """
    rows = (nodes.withColumn("block", F.expr(f"at div {BRANCHES ** BLOCK_LEVELS}")).repartition("tree", "block")
            .select("tree", "block", "at", F.struct((F.col("at") % BRANCHES).alias("digit"), "hash", "item").alias("node")))
    for _ in range(BLOCK_LEVELS):
        rows = (rows.groupBy("tree", "block", F.expr(f"at div {BRANCHES}").alias("at"))
                .agg(F.array_sort(F.collect_list("node")).alias("below"))
                .withColumn("lone", (F.col("at") == 0) & (F.size("below") == 1))
                .withColumn("hash", F.when(F.col("lone"), F.col("below")[0]["hash"]).otherwise(F.sha2(_hashes(F.col("below")), 256)))
                .select("tree", "block", "at", "hash", "lone", "below",
                        F.struct((F.col("at") % BRANCHES).alias("digit"), "hash", "lone", "below").alias("node")))
    return rows.select("tree", "block", "hash", "lone", "below")


def _items(below: Column, lone: Column, above: Column, levels: int) -> Column:
    """All items of a nested block with the proof of each inside the block."""
    def emit(node: Column) -> Column:
        sides = F.struct(_hashes(F.filter(below, lambda n: n["digit"] < node["digit"])).alias("before"),
                         _hashes(F.filter(below, lambda n: n["digit"] > node["digit"])).alias("after"))
        proof = F.concat(F.when(lone, F.array().cast(STEP)).otherwise(F.array(sides)), above)
        if levels == 1:
            return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), proof.alias("proof")))
        return _items(node["below"], node["lone"], proof, levels - 1)

    return F.flatten(F.transform(below, emit))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, from those over ``nodes`` up to one block per tree."""
    tiers = []
    while True:
        tiers.append(stored(_blocks(nodes), "manifest-blocks"))
        if not (tiers[-1].agg(F.max("block")).first()[0] or 0):
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("at"), "hash", F.struct(F.col("block").alias("at")).alias("item"))


def _descend(tiers: list[DataFrame], known: DataFrame) -> DataFrame:
    """Items below the blocks of the topmost tier with whole proofs.

    ``known`` has per block (tree, block) of that tier the ``proof`` above it and ``known``, which is passed on.
    """
    for number in reversed(range(len(tiers))):
        inside = _items(F.col("below"), F.col("lone"), F.array().cast(STEP), BLOCK_LEVELS)
        known = (tiers[number].drop("hash").join(known, ["tree", "block"])
                 .select("tree", "known", F.col("proof").alias("above"), F.explode(inside).alias("leaf"))
                 .select("tree", "known", "leaf.item", "leaf.hash", F.concat("leaf.proof", "above").alias("proof")))
        if number:
            known = known.select("tree", F.col("item.at").alias("block"), "known", "proof")
    return known


def dataset_manifest(rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "source",
                     keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: (id, leaf, subroot, root, proof) and the columns ``keep``.

    ``digest`` is the leaf (see `row_digest`), ``subroot`` that of the row's group and ``root`` that of
    all; `fold` gives the root from a leaf and its proof.  Groups are ordered by value, null first, and
    their rows by id, null first, then digest.  A tree of one leaf is that leaf, so a group of one row
    has the row's digest as its subroot.  Repeated rows are leaves of their own.  An empty table gives
    no rows.  Columns not named here are not looked at.
    """
    leaves = rows.select(F.col(group_col).alias("tree_name"), F.col(id_col).alias("id"), digest.alias("hash"),
                         F.struct(*[c.alias(n) for n, c in (keep or {}).items()] or [F.lit(None).alias("none")]).alias("kept"))
    placed = with_positions(leaves, [F.asc_nulls_first("id"), F.asc("hash")], F.asc_nulls_first("tree_name"))
    groups = _grow(placed.select(F.col("group_at").alias("tree"), "at", "hash", F.struct("id", "kept").alias("item")))
    subroots = groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "hash", F.struct(F.col("tree").alias("at")).alias("item"))
    whole = _grow(subroots)
    top = whole[-1].select("tree", "block", F.array().cast(STEP).alias("proof"), F.col("hash").alias("known"))
    of_groups = _descend(whole, top).select(
        F.col("item.at").alias("tree"), F.lit(0).cast("long").alias("block"), "proof",
        F.struct(F.col("hash").alias("subroot"), F.col("known").alias("root")).alias("known"))
    return _descend(groups, of_groups).select(
        F.col("item.id").alias(id_col), F.col("hash").alias("leaf"), "known.subroot", "known.root", "proof",
        *[F.col("item.kept")[n].alias(n) for n in keep or {}])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
