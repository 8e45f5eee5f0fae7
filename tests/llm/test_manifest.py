"""Merkle manifests against trees built in plain Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shopflow.llm.manifest import dataset_manifest, fold, row_digest

SCHEMA = "doc_id long, source string, text string, root string, at int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Root of a tree with three branches, and per leaf what stands before and after it at each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            low = a // 3 * 3
            proofs[i].append(("".join(nodes[low:a]), "".join(nodes[a + 1:low + 3])))
            at[i] = a // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0], leaf(r[0], r[1], r[2])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own = {n: tree([h for _, h in sorted(groups[n], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for n in names}
    root, above = tree([own[n][0] for n in names])
    out = []
    for n, up in zip(names, above, strict=True):
        members = sorted(groups[n], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        out += [(i, h, own[n][0], root, tuple(p + up)) for (i, h), p in zip(members, own[n][1], strict=True)]
    return sorted(out, key=str)


def manifest_of(rows, spark):
    digest = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), digest)


def row(i, source, text):
    return (i, source, text, "clash", 7)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 2, None: 3, "": 4, "é": 28, "z": 9}, {"hot": 2200, "b": 729, "c": 730}],
                         ids=["one row", "small groups", "several blocks"])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [row(1000 * k + i, name, None if i % 7 == 3 else f"text é {i}\n") for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in manifest_of(rows, spark).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [row(1, "a", "x"), row(1, "a", "x"), row(1, "a", "y"), row(None, "a", None), row(None, None, ""), row(2, None, "long " * 100_000)]
    table = manifest_of(rows, spark).withColumn("folded", fold(F.col("leaf"), F.col("proof")))
    got = table.collect()
    assert len(got) == 6 and all(r.folded == r.root for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root) for r in got), key=str) == [e[:4] for e in expected(rows)]


def test_empty_table_has_no_proofs(spark):
    assert manifest_of([], spark).collect() == []
