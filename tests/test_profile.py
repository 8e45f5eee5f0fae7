"""Fields of raw payloads. All payloads are made up for the tests."""

import json

from shopflow.operators import profile as P
from tests.helpers import messages_df, rows


def test_paths_and_types_at_any_depth():
    payload = b'{"a": [[1, "x"], {"b.c": null}, []], "A": true, " a": {"": 1e999}, "a": {"b": {}}, "n": ' + b"9" * 5000 + b"}"
    assert P.payload_fields(payload) == {
        ("a", "list"), ("a[]", "list"), ("a[][]", "number"), ("a[][]", "text"), ("a[]", "object"), ("a[].b.c", "null"),
        ("A", "boolean"), (" a", "object"), (" a.", "number"), ("a", "object"), ("a.b", "object"), ("n", "number")}


def test_payloads_that_are_not_one_object_are_skipped():
    for payload in (None, b"", b"{}", b"[]", b"1", b'{"a": 1} {}', b'{"a": NaN}', b"{'a': 1}", b'{"a": "\xff"}', b'{"a": ' + b"[" * 200_000,
                    b'\xef\xbb\xbf{"a": 1}', '{"a": 1}'.encode("utf-16")):
        assert P.payload_fields(payload) == set()
    assert P.payload_fields(b'{"\\ud800": 1}') == {("?", "number")}


def test_profile_counts_messages(spark):
    item = {"cart_products": [{"price": "1"}, {"price": 2}, {"price": "3"}], "new": 1}
    log = messages_df(spark, [json.dumps(item), "x", json.dumps(item), json.dumps({"new": None})])
    got = {(r["path"], r["type"]): (r["messages"], r["declared"], r["first_seen"].second, r["last_seen"].second) for r in rows(P.field_profile(log))}
    assert got == {("cart_products", "list"): (2, True, 0, 2), ("cart_products[]", "object"): (2, True, 0, 2),
                   ("cart_products[].price", "text"): (2, True, 0, 2), ("cart_products[].price", "number"): (2, True, 0, 2),
                   ("new", "number"): (2, False, 0, 2), ("new", "null"): (1, False, 3, 3)}
    assert P.field_profile(log.limit(0)).isEmpty()
