import os
import random
import tempfile

from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.functions.ip import ipv4_to_number
from shopflow.operators import geo as G
from shopflow.plans import geo as geo_jobs
from shopflow.sources import tables
from tests import brute
from tests.helpers import rows


def ranges_df(spark, spans):
    """A range table made up for the test from (start, end, name) triples."""
    data = [(a, b, f"C{i}", f"Country {name}", f"R{name}", f"City {name}", float(i), -float(i))
            for i, (a, b, name) in enumerate(spans)]
    return spark.createDataFrame(data, schemas.IP_RANGES)


def locate_names(spark, ranges, ips, strict):
    addr = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    out = G.geolocate(addr, ranges, "ip", strict=strict)
    return sorted((r.ip, r.city) for r in out.collect())


def test_small_range_cases(spark):
    ranges = ranges_df(spark, [(10, 19, "A"), (20, 29, "B"), (40, 40, "C")])
    ips = ["0.0.0.9", "0.0.0.30", "0.0.0.41", "0.0.0.11", "0.0.0.19", "0.0.0.10", "0.0.0.20", "0.0.0.40",
           "01.2.3.4", "1.2.3", "256.1.1.1", "2001:db8::1", "0.0.0.11"]
    default = dict(locate_names(spark, ranges, ips, False))
    strict = dict(locate_names(spark, ranges, ips, True))
    assert [default[i] for i in ["0.0.0.9", "0.0.0.30", "0.0.0.41"]] == [None] * 3
    assert [default[i] for i in ["0.0.0.11", "0.0.0.19", "0.0.0.10", "0.0.0.20", "0.0.0.40"]] == \
        ["City A", "City A", "City A", "City B", "City C"]
    assert [strict[i] for i in ["0.0.0.11", "0.0.0.19", "0.0.0.10", "0.0.0.20", "0.0.0.40"]] == \
        ["City A", "City A", None, None, None]
    assert all(default[i] is None for i in ["01.2.3.4", "1.2.3", "256.1.1.1", "2001:db8::1"])
    assert len(locate_names(spark, ranges, ips, False)) == len(ips)


def test_overlaps_and_wide_ranges(spark):
    # outer range spans many buckets; a nested range cuts it; equal starts keep the larger end
    spans = [(0, 10_000_000, "Outer"), (200_000, 300_000, "Inner"), (5_000_000, 5_000_010, "Small"),
             (5_000_000, 5_000_005, "Shorter")]
    ranges = ranges_df(spark, spans)
    idx = brute.RangeIndex(rows(ranges))
    nums = [0, 1, 150_000, 199_999, 200_000, 250_000, 300_000, 300_001, 4_999_999, 5_000_000, 5_000_008,
            5_000_011, 9_999_999, 10_000_000, 10_000_001]
    ips = [f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}" for n in nums]
    for strict in (False, True):
        got = dict(locate_names(spark, ranges, ips, strict))
        exp = {ip: (idx.find(n, strict) or {}).get("city_name") for ip, n in zip(ips, nums)}
        assert got == exp, strict


def test_ip_to_number_matches_plain_python(spark, root):
    got = rows(geo_jobs.ip_to_number(spark, root))
    lines = [brute.strip(r["value"]) for r in brute.read(root, "ip_lines")]
    exp = sorted((ip, brute.ip_number(ip)) for ip in lines if ip)
    assert sorted((r["ip"], r["number"]) for r in got) == exp


def test_geolocate_matches_plain_python(spark, root):
    idx = brute.RangeIndex(brute.read(root, "ip_ranges"))
    ips = [brute.strip(r["value"]) for r in brute.read(root, "ip_lines")]
    ips = [ip for ip in ips if ip]
    for strict, job in ((False, geo_jobs.geolocate), (True, geo_jobs.geolocate_strict)):
        got = sorted((r["ip"],) + tuple(r[c] for c in geo_jobs.LOCATION_COLUMNS) for r in rows(job(spark, root)))
        exp = sorted((ip,) + brute.located(idx.find(brute.ip_number(ip), strict)) for ip in ips)
        assert got == exp, strict


def test_event_locations_match_plain_python(spark, root):
    idx = brute.RangeIndex(brute.read(root, "ip_ranges"))
    exp = sorted((m["partition"], m["offset"]) + brute.located(
        idx.find(brute.ip_number(brute.strip(m["clean"]["ip"]) if m["clean"]["ip"] is not None else None)))
        for m in brute.messages(root))
    got = sorted((r["partition"], r["offset"]) + tuple(r[c] for c in geo_jobs.LOCATION_COLUMNS)
                 for r in rows(geo_jobs.event_locations(spark, root)))
    assert got == exp


def test_clipped_ranges_are_disjoint_and_locate_the_same(spark, root):
    clipped = sorted(rows(G.clip_ranges(tables.ip_ranges(spark, root))), key=lambda r: r["ip_from"])
    for a, b in zip(clipped, clipped[1:]):
        assert a["ip_to"] < b["ip_from"]
    raw = [r for r in brute.read(root, "ip_ranges") if r["ip_from"] <= r["ip_to"]]
    idx, cidx = brute.RangeIndex(raw), brute.RangeIndex(clipped)
    probes = sorted({r["ip_from"] + d for r in raw for d in (-1, 0, 1)} | {r["ip_to"] + d for r in raw for d in (-1, 0, 1)})
    for x in probes:
        assert brute.located(idx.find(x)) == brute.located(cidx.find(x))


def test_range_problems(spark):
    ranges = ranges_df(spark, [(10, 5, "rev"), (-1, 3, "neg"), (100, 200, "a"), (100, 150, "b"), (150, 160, "c"),
                               (300, 400, "d"), (350, 360, "e"), (500, 600, "ok"), (4294967290, 4294967299, "big")])
    got = {r.city_name: r.problem for r in G.range_problems(ranges).collect()}
    assert got == {"City rev": "reversed", "City neg": "outside", "City a": "same_start", "City b": "same_start",
                   "City c": "overlap", "City d": "overlap", "City e": "overlap", "City ok": None,
                   "City big": "outside"}


def test_range_join_is_not_a_nested_loop(spark):
    ranges = ranges_df(spark, [(10, 19, "A")])
    addr = spark.createDataFrame([("0.0.0.11",)], "ip string")
    plan = G.geolocate(addr, ranges, "ip")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_csv_roundtrip_keeps_nulls_and_text(spark):
    data = [("1.1.1.1", "NA", "None", "null", 1.5, -2.0), ("2.2.2.2", None, None, None, None, None),
            ("3.3.3.3", "Côte d'Ivoire, \"X\"", "-", "", 0.0, 0.0)]
    df = spark.createDataFrame(data, schemas.LOCATIONS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    geo_jobs.export_locations(df, path)
    back = geo_jobs.export_locations(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    headers = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert all(h.startswith("ip,country,region,city,latitude,longitude") for h in headers)


def test_number_expression_rejects_bad_forms(spark):
    cases = ["1.2.3.4", "0.0.0.0", "255.255.255.255", "1.2.3.4\n", " 1.2.3.4", "+1.2.3.4", "1.2.3.04",
             "::ffff:1.2.3.4", "1.2.3.4.5", "1..3.4"]
    df = spark.createDataFrame([(c,) for c in cases], "ip string").select("ip", ipv4_to_number(F.col("ip")).alias("n"))
    assert {r.ip: r.n for r in df.collect()} == {c: brute.ip_number(c) for c in cases}


def test_shuffle_join_path_matches_broadcast_path(spark, root):
    addr = geo_jobs.address_list(tables.ip_lines(spark, root))
    ranges = tables.ip_ranges(spark, root)
    small = G.geolocate(addr, ranges, "ip", broadcast_rows=None)
    forced = G.geolocate(addr, ranges, "ip", broadcast_rows=G.DEFAULT_BROADCAST_ROWS)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert small.exceptAll(forced).count() == 0 and forced.exceptAll(small).count() == 0


def test_csv_keeps_padding_line_breaks_and_quotes(spark):
    from shopflow import schemas
    from shopflow.session import new_work_dir
    from shopflow.sources import sinks
    texts = [" padded ", "two\nlines", 'a "quoted" name', "back\\slash", "", None, "a, b"]
    text_at = [i for i, f in enumerate(schemas.LOCATIONS.fields) if f.dataType == schemas.S]
    rows = [tuple(t if i in text_at else None for i in range(len(schemas.LOCATIONS.fields))) for t in texts]
    path = f"{new_work_dir(spark, 'csv-text')}/locations"
    sinks.write_locations_csv(spark.createDataFrame(rows, schemas.LOCATIONS), path)
    got = [tuple(r) for r in sinks.read_locations_csv(spark, path).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_changed_places_between_releases(spark):
    """Every address of a few buckets, looked up one by one. The releases are made up for the test."""
    rng, end = random.Random(2), 3 << 16

    def release():
        ranges = [(0, (2 << 16) + 9, "DE", "A", None, "x", 0.0, 0.0), (end - 5, end + 70_000, "DE", "B", "b", "y", 0.0, 0.0), (9, 3, "DE", "C", "c", "c", 0.0, 0.0)]
        for _ in range(12):
            lo = rng.randrange(end)
            ranges.append((lo, lo + rng.choice([0, 3, 90, 70_000]), "DE", rng.choice("AB"), rng.choice([None, "b"]), rng.choice("xy"), 1.0, 1.0))
        return ranges

    def places(ranges):
        clipped = [r for r in G.clip_ranges(spark.createDataFrame(ranges, schemas.IP_RANGES)).collect()]
        held = {}
        for r in clipped:
            held |= dict.fromkeys(range(r.ip_from, r.ip_to + 1), (r.country_name, r.region_name, r.city_name))
        return held

    old, new = release(), release()
    before, after, nowhere, expected = places(old), places(new), (None, None, None), []
    for address in range(end + 80_000):
        change = (*before.get(address, nowhere), *after.get(address, nowhere))
        if change[:3] == change[3:]:
            continue
        if expected and expected[-1][1] == address - 1 and expected[-1][2:] == change:
            expected[-1] = (expected[-1][0], address, *change)
        else:
            expected.append((address, address, *change))
    frames = [spark.createDataFrame(r, schemas.IP_RANGES) for r in (old, new + new[:3])]
    assert sorted(tuple(r) for r in G.release_changes(*frames).collect()) == expected
    none = frames[0].limit(0)
    assert G.release_changes(frames[0], frames[0]).isEmpty() and G.release_changes(none, none).isEmpty()
    assert not G.release_changes(none, frames[0]).isEmpty()
