"""Message gaps and the jobs on customers. Payloads and offsets are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from shopflow import schemas
from shopflow.operators import audit, customers as C, events as E
from shopflow.plans import agents, behaviour, customers, events, sales
from tests.helpers import messages_df, rows


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_gaps_are_found_across_blocks(spark, block):
    rng, start = random.Random(6), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    kept = {("t", p): sorted(rng.sample(range(5, 90), n)) for p, n in enumerate([1, 12, 40, 85])}
    log = [(None, None, t, p, o, start + dt.timedelta(seconds=o), 0) for (t, p), offsets in kept.items() for o in offsets]
    got = {(r["topic"], r["partition"]): r for r in rows(audit.offset_gaps(spark.createDataFrame(log, schemas.MESSAGES).repartition(3), block))}
    for part, offsets in kept.items():
        gaps = [(b - a - 1, -a) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
        longest = max(gaps, default=(0, None))
        r = got.pop(part)
        assert (r["first_offset"], r["last_offset"], r["messages"]) == (offsets[0], offsets[-1], len(offsets))
        assert (r["missing"], r["gaps"], r["longest_gap"]) == (sum(g for g, _ in gaps), len(gaps), longest[0])
        assert r["messages"] + r["missing"] == r["last_offset"] - r["first_offset"] + 1
        time = r["last_before_gap"]
        assert (time is None) == (not gaps) and (time is None or time.astimezone(dt.timezone.utc) == start + dt.timedelta(seconds=-longest[1]))
    assert not got


def test_sources_add_up_to_the_overview(spark, root):
    overview = {r["currency"]: (r["orders"], r["revenue"]) for r in rows(sales.gold_sales_overview(spark, root))}
    by_source = rows(customers.revenue_by_source(spark, root))
    for currency, total in overview.items():
        mine = [r for r in by_source if r["currency"] == currency]
        assert (sum(r["orders"] for r in mine), sum(r["revenue"] for r in mine)) == total
    assert len({r["source"] for r in by_source}) > 1


def test_order_counts_for_the_site_that_opened_its_visit(spark):
    def event(t, **fields):
        return json.dumps({"device_id": "d", "time_stamp": 1_000_000 + t, "current_url": "https://Shop.example/a", **fields})

    order = {"order_id": 1, "cart_products": [{"product_id": 1, "amount": 2, "price": "5,00", "currency": "EUR"}]}
    log = [event(0, referrer_url="https://search.example/?q"), event(1700, referrer_url="https://shop.example/x"),
           event(3400, **order), event(9000, referrer_url="https://shop.example/"), event(9100, **{**order, "order_id": 2}),
           event(20_000, **{**order, "order_id": 3, "device_id": None}, referrer_url="https://search.example/")]
    got = rows(C.revenue_by_source(E.clean_events(E.parse_events(messages_df(spark, log)))))
    assert sorted((r["source"] or "", r["orders"], float(r["revenue"])) for r in got) == [("", 2, 20.0), ("search.example", 1, 10.0)]


def test_only_carts_without_a_later_order_are_abandoned(spark):
    cart = {"cart_products": [{"product_id": 0, "amount": 0, "price": "x"}, {"product_id": 7}], "collection": "add_cart"}
    log = [json.dumps(e) for e in (
        {"device_id": "kept", "time_stamp": 10, **cart}, {"device_id": "kept", "time_stamp": 5, "order_id": 1},
        {"device_id": "kept", "time_stamp": 50, "email_address": " A@B.example "}, {"device_id": "kept", "time_stamp": 60, "email_address": " "},
        {"device_id": "ordered", "time_stamp": 10, **cart}, {"device_id": "ordered", "time_stamp": 10, "order_id": 2}, {**cart})]
    got = rows(C.abandoned_carts(E.clean_events(E.parse_events(messages_df(spark, log)))))
    assert sorted((r["device_id"], r["pos"], r["product_id"], r["amount"], r["price"], r["email_address"]) for r in got) == [
        ("kept", 0, 0, 0, "x", "a@b.example"), ("kept", 1, 7, None, None, "a@b.example")]


@pytest.mark.parametrize("job", [sales.approx_top_viewed_products, behaviour.top_search_terms, sales.silver_order_lines, sales.gold_geo_revenue,
                                 behaviour.device_sessions, events.late_events, agents.user_agent_dim, agents.ua_rows, customers.customer_dim],
                         ids=lambda job: job.__name__)
def test_each_payload_is_parsed_once_per_scan(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == plan.count("shop_messages.parquet") > 0
