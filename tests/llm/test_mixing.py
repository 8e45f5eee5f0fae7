"""Source mixes against their constraints and a plain solution. All texts are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shopflow.llm import mixing

SCHEMA = "doc_id long, source string, text string, target string, size string, block int"


def plain_targets(sizes, weights, most=3):
    """Share the whole by weight; sources above their limit keep it and leave the rest to the others."""
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / max(1, sum(w for s, w in weights.items() if s not in full))
        above = {s for s in sizes if s not in full and weights[s] * level > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= above


def test_sources_get_their_share(spark):
    rng = random.Random(8)
    counts = {"a": 300, "b": 40, "c": 5, None: 60, "é": 80, "Z": 1}
    rows = [(100_000 * k + i, s, " ".join(["w"] * rng.choice([1, 30, 80, 200, 900])), "clash", None, 0)
            for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    rows += [(1, "a", None, "", None, 0), (2, "a", " \n", "", None, 0), (3, "empty", "", "", None, 0), rows[0], (None, "a", "x y", "", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_by_weight(docs.repartition(5), F.col("source_at") % 3 + 1).collect()
    again = mixing.mix_by_weight(docs.repartition(2), F.col("source_at") % 3 + 1).collect()
    assert sorted(got, key=str) == sorted(again, key=str) and len(got) == len(rows)
    order = sorted({r[1] for r in rows}, key=lambda s: (s is None, (s or "").encode()))
    sizes = {s: sum(len((r[2] or "").split()) for r in rows if r[1] == s) for s in order}
    targets = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    for s in order:
        mine = [r for r in got if r.source == s]
        assert {r.source_size for r in mine} == {sizes[s]} and mine[0].target == pytest.approx(targets[s])
        assert all(0 <= r.copies <= 3 for r in mine)
        assert sum(r.size * r.copies for r in mine) == pytest.approx(targets[s], rel=0.02, abs=100)


def test_balanced_rates_meet_targets_with_priors_and_limit(spark):
    rng = random.Random(2)
    cells = [(s, rng.choice([0.0, 0.1, 1.0, 2.5, 9.0]), rng.randrange(1, 1000)) for s in ("a", "b", "c", None) for _ in range(30)]
    total = {s: sum(z for n, p, z in cells if n == s and p) for s in ("a", "b", "c", None)}
    targets = {"a": 0.01 * total["a"], "b": 2.9 * total["b"], "c": 50.0 * total["c"], None: 1.0 * total[None]}
    solved = mixing.balance(spark.createDataFrame(cells, "source string, prior double, size long"),
                            spark.createDataFrame(list(targets.items()), "source string, target double"))
    for source, tilt in solved.collect():
        words = sum(z * min(3.0, p * math.exp(tilt)) for n, p, z in cells if n == source)
        assert words == pytest.approx(min(targets[source], 3 * total[source]), rel=1e-8)


def test_empty_table(spark):
    assert mixing.mix_by_weight(spark.createDataFrame([], SCHEMA), F.lit(1)).collect() == []
