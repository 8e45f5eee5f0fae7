import json

import pytest
from pyspark.sql import functions as F

from shopflow.operators import events as E
from shopflow.operators import mentions as M
from shopflow.sources import tables
from tests import brute
from tests.helpers import messages_df, rows


def test_cleaning_edge_cases(spark):
    # payloads made up for the test, one deliberately not JSON
    payloads = [
        '{"ip":"","order_id":0,"is_paypal":false,"key_search":" "}',
        '{"option":[null,{},{"alloy":""},{"category id":"5"}]}',
        '{"cart_products":[{"price":"","option":[{"option_label":""}]}]}',
        '{"cart_products":[null,{"amount":0,"option":[]}]}',
        '{"utm_source":"mail","product_id":12}',
        "not json",
    ]
    ev = E.clean_events(E.parse_events(messages_df(spark, payloads))).orderBy("offset")
    got = [json.loads(r.j) for r in ev.select(F.to_json(F.struct(*ev.columns[3:])).alias("j")).collect()]
    assert got == [
        {"is_paypal": False, "key_search": " ", "order_id": 0},
        {"option": [{"category id": "5"}]},
        {},
        {"cart_products": [{"amount": 0}]},
        {"product_id": "12"},
        {},
    ]


def test_cleaning_is_idempotent(spark, root):
    parsed = E.parse_events(tables.messages(spark, root))
    once = E.clean_events(parsed)
    twice = E.clean_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _plain(v):
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def test_clean_events_match_plain_python(spark, root):
    expected = {(m["partition"], m["offset"]): m["clean"] for m in brute.messages(root)}
    got = rows(E.clean_events(E.parse_events(tables.messages(spark, root))))
    assert len(got) == len(expected)
    for r in got:
        key = (r.pop("partition"), r.pop("offset"))
        r.pop("timestamp")
        assert _plain(r) == expected[key], key


def test_quarantine_reasons(spark):
    # payloads made up for the test, many deliberately corrupted or mistyped
    payloads = [None, "", "not json", '[{"a":1}]', '{"api_version":', '{"order_id":"12"}',
                '{"cart_products":[{"product_id":"7"}]}', '{"time_stamp":1772419210000}',
                '{"utm_source":"mail"}', '{"option":{}}', '{"cart_products":[1]}',
                '{"price":12,"store_id":{"a":1},"unknown":1}', '{"order_id":12}']
    got = {r.offset: r.reason for r in E.quarantine(messages_df(spark, payloads)).collect()}
    assert got == {0: "empty", 1: "empty", 2: "invalid", 3: "invalid", 4: "invalid", 5: "type", 6: "type",
                   7: "type", 8: "type", 9: "type", 10: "type"}


def test_parse_with_reasons_agrees_with_parse_and_quarantine(spark, root):
    msgs = tables.messages(spark, root)
    combined = E.parse_with_reasons(msgs)
    plain = E.parse_events(msgs)
    assert combined.drop("_reason", "_raw").exceptAll(plain).count() == 0
    q = E.quarantine(msgs)
    assert (combined.where("_reason is not null").select("partition", "offset", F.col("_reason").alias("reason"))
            .exceptAll(q.select("partition", "offset", "reason")).count() == 0)
    assert combined.where("_reason is not null").count() == q.count()


def test_mentions_and_discovery_match_plain_python(spark, root):
    msgs = brute.messages(root)
    clean = E.clean_events(E.parse_events(tables.messages(spark, root)))
    men = M.product_mentions(clean)
    exp = sorted((m["partition"], m["offset"], m["pos"], m["product_id_text"], m["product_id"], m["current_url"])
                 for m in brute.mentions(msgs))
    got = sorted((r.partition, r.offset, r.pos, r.product_id_text, r.product_id, r.current_url) for r in men.collect())
    assert got == exp
    disc = {r.product_id: r.current_url for r in M.discover_products(men).collect()}
    assert disc == brute.discovery(msgs)


# events made up for the test
@pytest.mark.parametrize("case,expected", [
    (['{"cart_products":[{"product_id":1},{"product_id":2}],"product_id":"9","current_url":"a"}'], {(1, "a"), (2, "a")}),
    (['{"cart_products":[{"amount":1}],"product_id":"9","current_url":"a"}'], set()),
    (['{"cart_products":[{"price":""}],"product_id":"9","current_url":"a"}'], {(9, "a")}),
    (['{"cart_products":[{"product_id":0}],"current_url":"a"}'], set()),
    (['{"product_id":"0","current_url":"a"}'], {(0, "a")}),
    (['{"product_id":"5","current_url":""}'], set()),
    (['{"product_id":"7","current_url":"a"}', '{"product_id":"7","current_url":"b"}'], {(7, "b")}),
    (['{"cart_products":[{"product_id":7}],"current_url":"a"}', '{"product_id":"7","current_url":"b"}'], {(7, "b")}),
    (['{"product_id":"sku-x","current_url":"a"}', '{"product_id":" 12","current_url":"a"}'], set()),
])
def test_discovery_edge_cases(spark, case, expected):
    clean = E.clean_events(E.parse_events(messages_df(spark, case)))
    got = {(r.product_id, r.current_url) for r in M.discover_products(M.product_mentions(clean)).collect()}
    assert got == expected


def test_quarantine_accepts_exactly_one_strict_json_object(spark):
    # payloads made up for the test
    invalid = ['{"ip":"a"} x', '{"ip":"a"}{"ip":"b"}', '{"ip":"a"},{"ip":"b"}', '{"ip":"a"}]', '{"ip":"a"}] }', "   ",
               "{'ip':'a'}", '{"price":NaN}', '{"ip":"a\tb"}', "[{}]", "null", "not json", '{"ip":', b'{"ip":"\xff"}']
    sound = ["{}", ' {"ip":"a"}\n', '{"unknown":[1,{"x":null}]}']
    payloads = [None, "", *invalid, '{"time_stamp":"7"}', *sound]
    got = {r.offset: r.reason for r in E.quarantine(messages_df(spark, payloads)).collect()}
    expected = ["empty", "empty", *["invalid"] * len(invalid), "type"]
    assert got == dict(enumerate(expected))
