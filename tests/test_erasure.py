"""Erasing customers from Bronze. Customers and their contacts are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import erasure, events as E, sales as S
from shopflow.session import new_work_dir
from shopflow.sources import storage
from shopflow.sources.bronze import Bronze
from tests.helpers import messages_df, rows

ITEM = {"cart_products": [{"product_id": 1, "amount": 1, "price": "5,00", "currency": "EUR"}]}
EVENTS = [
    {"user_id_db": "asked", "device_id": "d1", "ip": "1.1.1.1", "order_id": 1, **ITEM},
    {"device_id": "d1", "email_address": " Anna@Mail.example "},
    {"email_address": "anna@mail.example", "device_id": "d2", "ip": "2.2.2.2"},
    {"device_id": "d2", "user_id_db": "second login", "current_url": "https://shop.example/"},
    {"user_id_db": "other", "device_id": "D1", "email_address": " ", "ip": "1.1.1.1", "order_id": 2, **ITEM},
    {"email_address": " ", "ip": "1.1.1.1"}, {"device_id": "asked"}, {},
]


@pytest.fixture
def bronze(spark):
    table = Bronze(spark, new_work_dir(spark, "bronze"))
    for part in (EVENTS[:4], EVENTS[4:]):
        log = messages_df(spark, [json.dumps(e) for e in part]).coalesce(1)
        table.append(E.clean_events(E.parse_events(log)))
    return table


def test_linked_events_are_erased_and_other_files_stay(spark, bronze):
    requests, before, files = spark.createDataFrame([("asked",), ("unknown",), (None,)], "user_id_db string"), rows(bronze.read()), bronze.files()
    figures = rows(S.sales_overview(S.order_lines(bronze.read())))
    assert bronze.erase(requests) == []
    after = rows(bronze.read())
    assert [r["erased"] for r in sorted(after, key=lambda r: r["erased"])] == [False] * 4 + [True] * 4
    assert all(r[c] is None for r in after if r["erased"] for c in ("device_id", "user_id_db", "email_address", "ip"))
    assert [r for r in after if not r["erased"]] == [r for r in before if r["device_id"] in ("D1", "asked") or r["device_id"] is None and not r["user_id_db"]]
    assert {r["current_url"] for r in after} == {None, "https://shop.example/"}
    kept = [f for f in files if f in bronze.files()]
    assert len(kept) == 1
    gone = [f for f in files if f not in kept]
    assert gone and not any(storage.exists(spark, os.path.join(bronze.root, f)) for f in gone)
    assert [r["revenue"] for r in rows(S.sales_overview(S.order_lines(bronze.read())))] == [r["revenue"] for r in figures]
    now = bronze.files()
    assert bronze.erase(requests) == [] and bronze.files() == now


def test_files_of_others_are_named_but_not_deleted(spark, bronze):
    left = Bronze(spark, bronze.root).erase(spark.createDataFrame([("asked",)], "user_id_db string"))
    assert left and all(storage.exists(spark, f) for f in left)
    assert bronze.read().where("erased").count() == 4


def test_links_are_compared_by_short_digests(bronze):
    links = erasure.Links()
    sizes = bronze.read().select(F.explode(links.of_event()).alias("node"), links.person().alias("person")).select(F.octet_length("node"), F.octet_length("person"))
    assert {tuple(r) for r in sizes.distinct().collect()} == {(16, 16)}
