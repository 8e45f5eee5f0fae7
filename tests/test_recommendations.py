"""Product recommendations against plain versions. Visits, clicks and orders are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from shopflow.operators import recommendations as R
from tests.helpers import rows


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(4)
    busy = {("busy", p) for p in range(60)}
    return sorted(busy | {(f"d{rng.randrange(25)}", rng.randrange(60)) for _ in range(220)})


@pytest.mark.parametrize("per_block", [1, 7, 1000])
def test_pairs_do_not_depend_on_blocks(spark, visits, per_block):
    seen, expected = defaultdict(set), defaultdict(int)
    for device, product in visits:
        seen[device].add(product)
    for products in seen.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] += 1
    df = spark.createDataFrame([(d, p, 0) for d, p in visits], "device_id string, product_id long, audience long")
    got = {(r["a"]["product_id"], r["b"]["product_id"]): r["shared"] for r in rows(R.product_pairs(df, per_block))}
    assert got == expected


def test_most_similar_products_with_exact_ties(spark, visits):
    audience = defaultdict(set)
    for device, product in visits:
        if device != "d3":
            audience[product].add(device)
    expected = {}
    for a, mine in audience.items():
        others = [(-Fraction(len(mine & theirs) ** 2, len(theirs)), b) for b, theirs in audience.items() if b != a and mine & theirs]
        expected |= {(a, i + 1): b for i, (_, b) in enumerate(sorted(others)[:4])}
    odd = [(None, 1), ("d1", None), *visits[:5]]
    mentions = spark.createDataFrame([*visits, *odd], "device_id string, product_id long")
    got = rows(R.similar_products(mentions, spark.createDataFrame([("d3",)], "device_id string"), n=4))
    assert {(r["product_id"], r["rank"]): r["recommended_id"] for r in got} == expected
    assert all(0 < r["similarity"] <= 1 for r in got)


@pytest.mark.parametrize("bucket_seconds", [1, 10, 10_000])
def test_latest_click_before_a_line(spark, bucket_seconds):
    rng, start = random.Random(8), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    clicks = [(rng.choice("ab"), rng.randrange(3), rng.randrange(60), 0, i, i) for i in range(40)]
    lines = [(i, 0, rng.choice(["a", "b", None]), rng.choice([0, 1, 2, None]), rng.randrange(60)) for i in range(80)]
    expected = {}
    for order, _, device, product, t in lines:
        before = [c[2:5] for c in clicks if c[:2] == (device, product) and c[2] <= t]
        expected[order] = max(before)[2] if before else None
    given = spark.createDataFrame([(d, p, (at(t), part, o, pos)) for d, p, t, part, o, pos in clicks],
                                  "device_id string, product_id long, click struct<t: timestamp, partition: int, offset: long, position: int>")
    asked = spark.createDataFrame([(o, pos, d, p, at(t)) for o, pos, d, p, t in lines],
                                  "order_id int, pos int, device_id string, product_id int, event_time timestamp")
    got = {r["order_id"]: r["click"] and r["click"]["offset"] for r in rows(R.clicked_before(asked, given, bucket_seconds))}
    assert got == expected
