import re
from collections import defaultdict
from datetime import timezone

from pyspark.sql import functions as F

from shopflow.operators import behaviour as BH
from shopflow.plans import behaviour as jobs
from shopflow.plans import events as event_jobs
from tests import brute
from tests.helpers import messages_df, rows


def test_sessions_match_plain_python(spark, root):
    exp = brute.sessions(brute.messages(root))
    got = {(r["device_id"], r["session_index"]): [r["start"], r["end"], r["events"], r["orders"]]
           for r in rows(jobs.device_sessions(spark, root))}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        g = got[k]
        assert [g[0].replace(tzinfo=timezone.utc) if g[0].tzinfo is None else g[0],
                g[1].replace(tzinfo=timezone.utc) if g[1].tzinfo is None else g[1], g[2], g[3]] == v, k


def test_session_gap_edges(spark):
    # one made-up device: gaps of exactly 1800 s stay in the visit, 1801 s open a new one
    times = [0, 1800, 3600, 5401, 5401, 9000]
    payloads = ['{"device_id":"d","time_stamp":%d}' % (1772400000 + t) for t in times]
    out = BH.sessions(event_jobs.E.clean_events(event_jobs.E.parse_events(messages_df(spark, payloads))))
    got = sorted((r.session_index, r.events) for r in out.collect())
    assert got == [(1, 3), (2, 2), (3, 1)]


def test_identity_graph_matches_union_find(spark, root):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for m in brute.messages(root):
        e = m["clean"]
        d = e["device_id"]
        if d is None:
            continue
        parent.setdefault(d, d)
        keys = []
        if e["user_id_db"] is not None:
            keys.append("u:" + e["user_id_db"])
        if e["email_address"] is not None and brute.strip(e["email_address"]).lower():
            keys.append("e:" + brute.strip(e["email_address"]).lower())
        for k in keys:
            if k in owner:
                union(owner[k], d)
            else:
                owner[k] = d
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    exp = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r["device_id"]: (r["identity"], r["devices"]) for r in rows(jobs.customer_identity_graph(spark, root))}
    assert got == exp


def test_search_terms_match_plain_python(spark, root):
    counts, devices = defaultdict(int), defaultdict(set)
    for m in brute.messages(root):
        e = m["clean"]
        if e["key_search"] is None:
            continue
        term = re.sub("[" + re.escape(brute.WS) + "]+", " ", e["key_search"]).strip(brute.WS).lower()
        if not term:
            continue
        counts[term] += 1
        if e["device_id"] is not None:
            devices[term].add(e["device_id"])
    ranked = sorted(counts, key=lambda t: (-counts[t], t))[:20]
    exp = [(i + 1, t, counts[t], len(devices[t])) for i, t in enumerate(ranked)]
    got = [(r.rank, r.term, r.searches, r.devices) for r in jobs.top_search_terms(spark, root).orderBy("rank").collect()]
    assert got == exp


def test_referrer_host(spark):
    cases = {"https://www.Example.com/x?q=1": "www.example.com", "http://a.b:8080/": "a.b", "ftp://x/": None,
             "": None, None: None, "https://user@host.io/p": "host.io", "not a url": None, "HTTPS://UP.COM": "up.com"}
    df = spark.createDataFrame([(k,) for k in cases], "u string").select("u", BH.referrer_host(F.col("u")).alias("h"))
    assert {r.u: r.h for r in df.collect()} == cases


def test_counts_law(spark, root):
    total = event_jobs.tables.messages(spark, root).count()
    assert event_jobs.event_counts_daily(spark, root).agg(F.sum("events")).first()[0] == total


def test_identity_graph_long_chain(spark):
    # made-up devices d00..d63 where neighbours share a login id, plus one lone device
    payloads = []
    for i in range(63):
        payloads.append('{"device_id":"d%02d","user_id_db":"u%d"}' % (i, i))
        payloads.append('{"device_id":"d%02d","user_id_db":"u%d"}' % (i + 1, i))
    payloads.append('{"device_id":"zz","email_address":" Solo@Example.com "}')
    payloads.append('{"device_id":"zy","email_address":"solo@example.com"}')
    clean = event_jobs.E.clean_events(event_jobs.E.parse_events(messages_df(spark, payloads)))
    got = {r.device_id: (r.identity, r.devices) for r in BH.identity_groups(clean).collect()}
    assert got == {**{"d%02d" % i: ("d00", 64) for i in range(64)}, "zy": ("zy", 2), "zz": ("zy", 2)}


def test_days_do_not_depend_on_the_session_time_zone(spark):
    from shopflow.functions.days import utc_day
    moments = spark.range(0, 20).selectExpr("timestamp_seconds(id * 10000 + 1772400000) as at")
    expected = [r.day for r in moments.select(utc_day("at").alias("day")).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.day for r in moments.select(utc_day("at").alias("day")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
