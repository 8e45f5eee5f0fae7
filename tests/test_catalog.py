from shopflow import schemas
from shopflow.operators import catalog as C
from shopflow.sources import tables
from tests import brute
from tests.helpers import rows


def test_pending_rows(spark):
    cat = spark.createDataFrame([(1, "a", None, None), (2, None, False, None), (3, "", False, None),
                                 (4, "b", True, "N"), (1, "a", None, None)], schemas.CATALOG)
    assert sorted(map(tuple, C.pending(cat).collect())) == [(1, "a"), (1, "a"), (3, "")]


def test_pending_round_matches_plain_python(spark, root):
    cat = brute.read(root, "product_catalog")
    pend = [(r["product_id"], r["current_url"]) for r in cat
            if not r["is_crawl"] and r["current_url"] is not None]
    got = [tuple(r) for r in C.pending_round(tables.catalog(spark, root), 50).collect()]
    assert sorted(got) == sorted(pend)[:50]


def test_merge_rules(spark):
    # catalog rows and lookup results made up for the test
    cat = spark.createDataFrame([(1, "a", False, None), (1, "b", True, "Old"), (2, "c", None, None),
                                 (3, "d", True, "Keep")], schemas.CATALOG)
    results = spark.createDataFrame([(1, "a", "", True), (1, "a", "Ring", True), (9, "z", "X", True),
                                     (3, "d", "", True)], "product_id long, current_url string, product_name string, is_crawl boolean")
    merged = sorted(map(tuple, C.merge_names(cat, results).collect()), key=str)
    assert merged == sorted([(1, "a", True, "Ring"), (1, "b", True, "Ring"), (2, "c", None, None),
                             (3, "d", True, "")], key=str)
    again = C.merge_names(C.merge_names(cat, results), results)
    assert sorted(map(tuple, again.collect()), key=str) == merged


def _neg(s):
    return [-ord(c) for c in s] + [1]


def test_current_products_and_coverage(spark, root):
    cat = brute.read(root, "product_catalog")
    per = {}
    for r in cat:
        p = per.setdefault(r["product_id"], {"names": [], "crawled": False, "urls": set(), "rows": 0, "pending": False})
        if r["product_name"]:
            p["names"].append(r["product_name"])
        p["crawled"] |= bool(r["is_crawl"])
        if r["current_url"] is not None:
            p["urls"].add(r["current_url"])
        p["rows"] += 1
        p["pending"] |= (not r["is_crawl"]) and r["current_url"] is not None
    got = {r["product_id"]: r for r in rows(C.current_products(tables.catalog(spark, root)))}
    for pid, p in per.items():
        g = got[pid]
        assert (g["product_name"], g["crawled"], g["urls"], g["rows"]) == \
            (max(p["names"]) if p["names"] else None, p["crawled"], len(p["urls"]), p["rows"])
    cov = rows(C.name_coverage(tables.catalog(spark, root)))[0]
    assert cov == {"products": len(per), "named": sum(1 for p in per.values() if p["names"]),
                   "empty": sum(1 for p in per.values() if p["crawled"] and not p["names"]),
                   "pending": sum(1 for p in per.values() if p["pending"])}


def test_unfetched_urls(spark, root):
    fetched = {r["url"] for r in brute.read(root, "page_responses")}
    exp = {}
    for r in brute.read(root, "product_catalog"):
        if not r["is_crawl"] and r["current_url"] is not None and r["current_url"] not in fetched:
            exp.setdefault(r["current_url"], set()).add(r["product_id"])
    got = {r.current_url: r.products for r in C.unfetched_urls(tables.catalog(spark, root), tables.page_responses(spark, root)).collect()}
    assert got == {u: len(p) for u, p in exp.items()}


def test_title_cases(spark):
    # page bodies made up for the test
    pages = [
        '<h1 class="x page-title"><span class="base"> A &amp; <b>B</b> </span></h1>',
        '<h1 class="page-title"><div><span class="base">A</span></div></h1>',
        '<h1 class="page-title-2"><span class="base">A</span></h1>',
        '<h1 class="page-title"><span class="base">First</span></h1><h1 class="page-title"><span class="base">Second</span></h1>',
        "<!-- <h1 class='page-title'><span class='base'>Old</span></h1> --><script>x='<h1 class=\"page-title\"><span class=\"base\">S</span></h1>'</script>"
        "<h1 class='page-title'><span class='base'>&#39;Q&quot; &#x41;</span></h1>",
        None,
    ]
    df = spark.createDataFrame([(f"u{i}", 1, 200, None, h) for i, h in enumerate(pages)], schemas.PAGE_RESPONSES)
    got = {r.url: r.title for r in C.page_titles(df).collect()}
    assert got == {"u0": "A & B", "u1": "", "u2": "", "u3": "First", "u4": "'Q\" A", "u5": ""}


def test_outcome_of_a_tied_attempt_does_not_depend_on_row_order(spark):
    from shopflow.operators.catalog import page_outcomes
    rows = [("u", 1, 404, None, "<p>"), ("u", 1, 200, None, "<p>")]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "url string, attempt int, status int, fetched_at timestamp, html string").coalesce(1)
        assert page_outcomes(df).first().status == 200


def _day(fetch):
    return fetch["fetched_at"].date()


def test_page_versions_hold_until_the_next_one(spark):
    # fetches made up for the test
    import datetime as dt
    page = '<h1 class="page-title"><span class="base">{}</span></h1>'
    days = [dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc) for d in (1, 8, 20)]
    fetches = [("u", 1, 200, days[0], page.format("A")), ("u", 1, 500, days[1], None), ("u", 2, 200, days[1], page.format("B")),
               ("u", 1, 404, days[2], None), ("v", 1, 200, days[1], page.format("C"))]
    got = {(r.url, r.fetched_on.day): (r.valid_until and r.valid_until.day, r.name)
           for r in C.page_history(spark.createDataFrame(fetches, schemas.PAGE_RESPONSES)).collect()}
    assert got == {("u", 1): (8, "A"), ("u", 8): (20, "B"), ("u", 20): (None, ""), ("v", 8): (None, "C")}
