from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.functions.price import parse_price
from shopflow.plans import sales as jobs
from tests import brute
from tests.helpers import rows


def test_price_parsing(spark):
    cases = ["1.234,50", "1 234,50", "1,234.50", "1’234.50", "249", "12,5", "1.234", ".50", "12.", "", None,
             "abc", "1,2,3.45", "99999999999999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "p string").select("p", parse_price(F.col("p")).alias("v"))
    got = {r.p: r.v for r in df.collect()}
    assert got == {c: brute.parse_price(c) for c in cases}
    assert got["1.234,50"] == Decimal("1234.50") and got["249"] == Decimal("249.00")


def test_order_lines_match_plain_python(spark, root):
    exp = {(l["order_id"], l["pos"]): l for l in brute.order_lines(brute.messages(root))}
    got = {(r["order_id"], r["pos"]): r for r in rows(jobs.silver_order_lines(spark, root))}
    assert got.keys() == exp.keys()
    for k, g in got.items():
        e = exp[k]
        for c in ["partition", "offset", "order_date", "customer", "store_id", "product_id", "amount", "currency",
                  "price", "revenue", "is_paypal"]:
            assert g[c] == e[c], (k, c)


def _money(v):
    return Decimal(v).quantize(Decimal("0.01"))


def test_daily_sales_match_plain_python(spark, root):
    lines = brute.order_lines(brute.messages(root))
    agg = defaultdict(lambda: [Decimal(0), set(), 0])
    for l in lines:
        for key in ((l["currency"], l["order_date"]), (l["currency"], None)):
            a = agg[key]
            a[0] += l["revenue"] or 0
            a[1].add(l["order_id"])
            a[2] += l["amount"] or 0
    exp = {k: (_money(v[0]), len(v[1]), v[2]) for k, v in agg.items()}
    got = {(r.currency, r.order_date): (r.revenue, r.orders, r.units) for r in jobs.gold_daily_sales(spark, root).collect()}
    assert got == exp


def test_order_totals_and_quantiles(spark, root):
    lines = brute.order_lines(brute.messages(root))
    per = defaultdict(list)
    for l in lines:
        per[l["order_id"]].append(l)
    got = {r["order_id"]: r for r in rows(jobs.order_totals(spark, root))}
    assert got.keys() == per.keys()
    for oid, ls in per.items():
        g = got[oid]
        curs = {l["currency"] for l in ls if l["currency"] is not None}
        assert g["lines"] == len(ls)
        assert g["units"] == sum(l["amount"] or 0 for l in ls)
        assert g["revenue"] == _money(sum((l["revenue"] or 0) for l in ls))
        assert g["currency"] == (min(curs) if curs else None)
        assert g["mixed_currency"] == (len(curs) > 1)
    by_cur = defaultdict(list)
    for g in got.values():
        by_cur[g["currency"]].append(float(g["revenue"]))
    for r in jobs.approx_order_value_quantiles(spark, root).collect():
        vals = sorted(by_cur[r.currency])
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= max(0.01 * n, 1)


def test_geo_levels_sum_to_total(spark, root):
    df = jobs.gold_geo_revenue(spark, root)
    totals = {r.currency: r.revenue for r in df.where("level = 0").collect()}
    for lvl in (1, 2, 3):
        sums = {r.currency: r.s for r in df.where(f"level = {lvl}").groupBy("currency").agg(F.sum("revenue").alias("s")).collect()}
        assert sums == totals


def test_enriched_keeps_row_count(spark, root):
    assert jobs.silver_enriched(spark, root).count() == jobs.silver_order_lines(spark, root).count()


def test_co_purchase_pairs_match_plain_python(spark, root):
    lines = brute.order_lines(brute.messages(root))
    per = defaultdict(set)
    for l in lines:
        if l["product_id"] is not None:
            per[l["order_id"]].add(l["product_id"])
    pairs = defaultdict(int)
    for ids in per.values():
        s = sorted(ids)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    exp = {k: v for k, v in pairs.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.orders for r in jobs.co_purchase_pairs(spark, root).collect()}
    assert got == exp


def test_new_customers_law(spark, root):
    df = jobs.gold_new_customers(spark, root)
    lines = brute.order_lines(brute.messages(root))
    assert df.agg(F.sum("new_customers")).first()[0] == len({l["customer"] for l in lines if l["customer"] is not None})


def test_price_report_law(spark, root):
    for r in jobs.price_parse_report(spark, root).collect():
        assert r.missing + r.unreadable <= r.lines
