import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.operators import events as E
from shopflow.operators import geo as G
from shopflow.operators import mentions as M
from shopflow.plans import agents as agent_jobs
from shopflow.plans import events as event_jobs
from shopflow.plans import geo as geo_jobs
from shopflow.plans import sales as sales_jobs
from shopflow.plans import streams
from shopflow.sources import sinks, tables
from shopflow.sources.messages import message_file_stream
from shopflow.streaming import ingest as I
from shopflow.streaming import stateful as ST
from tests.landing import land_in_arrival_order


def _landing(spark, root, tmp_path, files=4):
    return land_in_arrival_order(spark, root, str(tmp_path / "landing"), files)


def test_ingest_fan_out(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path)
    paths = I.IngestPaths(str(tmp_path / "sinks"))
    I.run_ingest(spark, message_file_stream(spark, landing, 1), paths, agent_jobs.rules(spark, root))
    staged = sinks.read_batches(spark, paths.staging)
    assert staged.select("batch_id").distinct().count() == 4
    total = tables.messages(spark, root).count()
    assert staged.count() == total
    assert staged.groupBy("partition", "offset").count().where("count > 1").count() == 0
    products = sinks.read_batches(spark, paths.catalog)
    disc = event_jobs.product_discovery(spark, root)
    assert {r.product_id for r in products.select("product_id").distinct().collect()} == \
        {r.product_id for r in disc.select("product_id").collect()}
    mentions = M.product_mentions(E.clean_events(E.parse_events(tables.messages(spark, root))))
    assert products.join(mentions, ["product_id", "current_url"], "left_anti").count() == 0
    agents = sinks.read_batches(spark, paths.agents).drop("batch_id")
    assert agents.exceptAll(agent_jobs.ua_rows(spark, root)).count() == 0
    counts = I.batch_counts(spark, paths).agg(F.sum("events"), F.sum("products"), F.sum("agents")).first()
    assert tuple(counts) == (total, products.count(), agents.count())
    q = sinks.read_batches(spark, paths.quarantine).drop("batch_id")
    assert q.exceptAll(event_jobs.corrupt_messages(spark, root)).count() == 0


def test_new_products_only_once(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path)
    paths = I.IngestPaths(str(tmp_path / "sinks"))
    known = tables.catalog(spark, root).where("product_id % 2 = 0")
    I.run_ingest(spark, message_file_stream(spark, landing, 1), paths, agent_jobs.rules(spark, root), known_catalog=known)
    out = sinks.read_batches(spark, paths.catalog)
    assert out.groupBy("product_id").count().where("count > 1").count() == 0
    disc = event_jobs.product_discovery(spark, root).join(known, "product_id", "left_anti")
    assert {r.product_id for r in out.collect()} == {r.product_id for r in disc.collect()}


def test_stateful_streams_equal_batch_results(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path)
    clean = ST.parsed_clean_stream(message_file_stream(spark, landing, 1))
    out, ck = ST.paths(str(tmp_path), "daily")
    ST.wait(ST.start_first_orders(clean, out, ck))
    daily = ST.daily_sales(spark, out)
    gold = sales_jobs.gold_daily_sales(spark, root).where("order_date is not null")
    assert daily.exceptAll(gold).count() == 0 and gold.exceptAll(daily).count() == 0

    out, ck = ST.paths(str(tmp_path), "dedupe")
    ST.wait(ST.start_distinct_messages(message_file_stream(spark, landing, 1), out, ck))
    firsts = ST.read_distinct_messages(spark, out)
    batch = event_jobs.dedupe_messages(spark, root)
    assert firsts.count() == batch.count()
    msgs = tables.messages(spark, root)
    joined = (batch.join(msgs, ["partition", "offset"]).select("key", "value", F.col("timestamp").alias("first_arrival")))
    assert joined.exceptAll(firsts).count() == 0

    out, ck = ST.paths(str(tmp_path), "geo")
    prepared = G.prepare_ranges(tables.ip_ranges(spark, root)).checkpoint()
    ST.run_to_parquet(ST.locate_events_stream(ST.parsed_clean_stream(message_file_stream(spark, landing, 1)), prepared), out, ck)
    located = spark.read.parquet(out)
    exp = geo_jobs.event_locations(spark, root)
    assert located.exceptAll(exp).count() == 0 and exp.exceptAll(located).count() == 0


def test_windowed_counts_bounds(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path)
    out, ck = ST.paths(str(tmp_path), "win")
    ST.wait(ST.start_windowed_counts(ST.parsed_clean_stream(message_file_stream(spark, landing, 1)), out, ck))
    got = ST.latest_window_counts(spark, out)
    clean = event_jobs.cleaned(spark, root)
    full = (clean.groupBy(F.window(ST.event_time_col(), "10 minutes").alias("w"), "collection").count()
            .select(F.col("w.start").alias("window_start"), "collection", F.col("count").alias("full")))
    key = F.coalesce(F.col("collection"), F.lit("\u0000none"))
    full = full.withColumn("k", key).drop("collection")
    got = got.withColumn("k", key).drop("collection")
    cmp = full.join(got, ["window_start", "k"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    assert cmp.where("events > full").count() == 0
    assert got.join(full, ["window_start", "k"], "left_anti").count() == 0
    # with files in arrival order nothing here is later than the allowance
    assert cmp.where("events < full").count() == 0


def test_export_each_batch_once(spark, tmp_path):
    from shopflow.streaming import export as X
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path, files=3)
    paths = I.IngestPaths(str(tmp_path / "sinks"))
    I.run_ingest(spark, message_file_stream(spark, landing, 1), paths, agent_jobs.rules(spark, root))
    dest = str(tmp_path / "bronze")
    first, batches = X.export_staging(spark, paths.staging, dest, export_id=1, upto_batch=1)
    assert batches == [0, 1]
    left = X.read_staging(spark, paths.staging, dest).select("batch_id").distinct().collect()
    assert [r.batch_id for r in left] == [2]
    second, rest = X.export_staging(spark, paths.staging, dest, export_id=2)
    assert rest == [2]
    assert X.export_staging(spark, paths.staging, dest, export_id=3) == (-1, [])
    assert X.read_staging(spark, paths.staging, dest).isEmpty()
    assert set(schemas.EVENT_FIELDS) <= set(X.read_staging(spark, paths.staging, dest).columns)
    exported = X.read_exports(spark, dest).drop("export_id").select(sinks.read_batches(spark, paths.staging).columns)
    staged = sinks.read_batches(spark, paths.staging)
    assert exported.exceptAll(staged).count() == 0 and staged.exceptAll(exported).count() == 0


def test_file_readers(spark, tmp_path):
    from shopflow.plans.geo import address_list
    from shopflow.sources.files import read_address_lines, read_ranges_csv
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ranges = tables.ip_ranges(spark, root)
    ranges.write.option("header", False).option("escape", '"').csv(str(tmp_path / "ranges"))
    back = read_ranges_csv(spark, str(tmp_path / "ranges")).where("line is null").drop("line")
    assert back.exceptAll(ranges).count() == 0 and ranges.exceptAll(back).count() == 0
    # address lines made up for the test, with padding and a blank line
    (tmp_path / "ips.txt").write_text(" 1.2.3.4\t\n\n10.0.0.1\r\n1.2.3.4\n", encoding="utf-8")
    ips = [r.ip for r in address_list(read_address_lines(spark, str(tmp_path / "ips.txt"))).collect()]
    assert sorted(ips) == ["1.2.3.4", "1.2.3.4", "10.0.0.1"]


def test_range_lines_are_read_exactly_or_reported(spark, tmp_path):
    from shopflow.operators.geo import range_file_report
    from shopflow.sources.files import read_ranges_csv
    # lines made up for the test
    good = {'"1","2","NA","A, ""b"" \\","-","","1.5","-2"': (1, 2, "NA", 'A, "b" \\', "-", None, 1.5, -2.0),
            "5,9,XX,é,,\u3000,-0,3.25": (5, 9, "XX", "é", None, "\u3000", 0.0, 3.25),
            "-7,99999999999,a,b,c,d,1,1": (-7, 99999999999, "a", "b", "c", "d", 1.0, 1.0)}
    bad = ["1,2,a,b,c,d,1", "1,2,a,b,c,d,1,1,", '1,2,a"b,b,c,d,1,1', '1,2,"a"b,b,c,d,1,1', '1,2,"a,b,c,d,1,1', "1.0,2,a,b,c,d,1,1", " 1,2,a,b,c,d,1,1",
           "1,2,a,b,c,d,1.,1", "1,2,a,b,c,d,.5,1", "1,2,a,b,c,d,1e3,1", "99999999999999999999,2,a,b,c,d,1,1", "x" * 20_000, '"' + '""' * 3000 + '"']
    ends = ["\n", "\r\n", "\r"]
    text = "".join(line + ends[i % 3] for i, line in enumerate([*good, "", " \t\u3000", *bad]))
    (tmp_path / "ranges.csv").write_bytes(text.encode("utf-8"))
    got = [tuple(r) for r in range_file_report(read_ranges_csv(spark, str(tmp_path / "ranges.csv"))).collect()]
    assert sorted(r[9] for r in got if r[8] == "unreadable") == sorted(bad)
    assert sorted((r[:8] for r in got if r[9] is None), key=str) == sorted(good.values(), key=str)
    assert {r[0]: r[8] for r in got if r[9] is None} == {1: "overlap", 5: "overlap", -7: "outside"}


def test_kafka_options():
    from shopflow.sources.messages import kafka_options
    plain = kafka_options("b:9092", "shop_events", max_offsets_per_trigger=1000)
    assert plain["subscribe"] == "shop_events" and plain["failOnDataLoss"] == "false"
    assert plain["maxOffsetsPerTrigger"] == "1000" and "kafka.sasl.mechanism" not in plain
    # credentials made up for the test
    sasl = kafka_options("b:9092", "t", security_protocol="SASL_SSL", sasl_mechanism="PLAIN",
                         sasl_jaas_config="example-config")
    assert sasl["kafka.sasl.mechanism"] == "PLAIN" and sasl["kafka.security.protocol"] == "SASL_SSL"


def test_distinct_messages_ignore_row_order(spark, tmp_path):
    t0 = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
    # messages made up for the test: (key, value, partition, offset, seconds after t0)
    first = [(b"a", b"{}", 0, 11, 30), (b"a", b"{}", 0, 10, 5), (None, None, 1, 3, 7), (b"b", b"x", 1, 4, 9)]
    second = [(b"a", b"{}", 0, 12, 900), (None, None, 1, 5, 1000), (b"b", b"y", 1, 6, 1200)]
    dest = str(tmp_path / "in")
    for rows in (first, second):
        data = [(k, v, "shop_events", p, o, t0 + timedelta(seconds=s), 0) for k, v, p, o, s in rows]
        spark.createDataFrame(data, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(dest)
    out, ck = ST.paths(str(tmp_path), "distinct")
    ST.wait(ST.start_distinct_messages(message_file_stream(spark, dest, 1), out, ck))
    got = sorted(((r.key, r.value, int((r.first_arrival.replace(tzinfo=timezone.utc) - t0).total_seconds()))
                  for r in ST.read_distinct_messages(spark, out).collect()), key=str)
    assert got == sorted([(b"a", b"{}", 5), (None, None, 7), (b"b", b"x", 9), (b"b", b"y", 1200)], key=str)


def test_new_agents_only(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    landing = _landing(spark, root, tmp_path, files=3)
    paths = I.IngestPaths(str(tmp_path / "sinks"))
    fn = I.IngestBatch(paths, agent_jobs.rules(spark, root), new_agents_only=True)
    I.start_ingest(message_file_stream(spark, landing, 1), paths, fn.rules, batch_function=fn).awaitTermination()
    out = sinks.read_batches(spark, paths.agents)
    assert out.groupBy("user_agent_raw").count().where("count > 1").count() == 0
    dim = agent_jobs.user_agent_dim(spark, root).drop("events")
    assert out.drop("batch_id", "partition", "offset").exceptAll(dim).count() == 0
    assert out.count() == dim.count()


def _land(spark, dest, files):
    """One file per list of messages (key, value, offset, seconds after noon), made up for the tests."""
    noon = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)
    for rows in files:
        data = [(k, v, "shop_events", 0, o, noon + timedelta(seconds=s), 0) for k, v, o, s in rows]
        spark.createDataFrame(data, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(dest)
    return noon


def test_distinct_messages_when_the_original_is_read_later(spark, tmp_path):
    dest = str(tmp_path / "in")
    _land(spark, dest, [[(b"a", b"{}", 2, 60)], [(b"a", b"{}", 1, -120)], [(b"a", b"{}", 3, 90)]])
    out, ck = ST.paths(str(tmp_path), "distinct")
    ST.wait(ST.start_distinct_messages(message_file_stream(spark, dest, 1), out, ck))
    got = ST.read_distinct_messages(spark, out).select("key", F.unix_seconds("first_arrival").alias("s")).collect()
    assert [(r.key, r.s) for r in got] == [(b"a", 1772452680)]


def test_daily_sales_count_the_earliest_copy_of_an_order(spark, tmp_path):
    def order(price):
        return ('{"order_id":7,"currency":"EUR","cart_products":[{"product_id":1,"amount":1,"price":"%s"}]}' % price).encode()
    dest = str(tmp_path / "in")
    _land(spark, dest, [[(b"a", order("20.00"), 2, 60)], [(b"a", order("10.00"), 1, -90000)]])
    out, ck = ST.paths(str(tmp_path), "orders")
    ST.wait(ST.start_first_orders(ST.parsed_clean_stream(message_file_stream(spark, dest, 1)), out, ck))
    got = ST.daily_sales(spark, out).collect()
    assert [(r.currency, str(r.order_date), str(r.revenue), r.orders, r.units) for r in got] == [("EUR", "2026-03-01", "10.00", 1, 1)]


def test_sinks_on_storage_that_only_spark_reaches(spark, tmp_path):
    """A mounted path has no local name; sinks, versions and exports must work there all the same."""
    from shopflow.streaming import export as X
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri())
    root = "viewfs://shop/data"
    _land(spark, f"{root}/in", [[(b"a", b"{}", 1, 0)], [(b"a", b"{}", 2, 5)]])
    paths = I.IngestPaths(f"{root}/sinks")
    I.run_ingest(spark, message_file_stream(spark, f"{root}/in", 1), paths, [])
    assert sinks.read_batches(spark, paths.staging).count() == 2
    assert X.export_staging(spark, paths.staging, f"{root}/bronze", export_id=1) == (1, [0, 1])
    assert X.export_staging(spark, paths.staging, f"{root}/bronze", export_id=2) == (-1, [])
    for _ in range(2):
        sinks.write_version(spark.range(3), f"{root}/table")
    assert sinks.versions(spark, f"{root}/table") == [1, 2]
    out, ck = ST.paths(root, "distinct")
    ST.wait(ST.start_distinct_messages(message_file_stream(spark, f"{root}/in", 1), out, ck))
    assert ST.read_distinct_messages(spark, out).count() == 1


def test_no_messages_give_an_empty_staging_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    paths = I.IngestPaths(str(tmp_path / "sinks"))
    I.run_ingest(spark, message_file_stream(spark, str(tmp_path / "in"), 1), paths, [])
    staged = sinks.read_batches(spark, paths.staging)
    assert staged.isEmpty() and set(schemas.EVENT_FIELDS) <= set(staged.columns)


def test_distinct_messages_write_an_hour_together(spark, tmp_path):
    hours = 5
    rows = [(b"k%d" % i, b"{}", i, 60 * i) for i in range(60 * hours)]
    _land(spark, str(tmp_path / "in"), [rows])
    out, ck = ST.paths(str(tmp_path), "distinct")
    ST.wait(ST.start_distinct_messages(message_file_stream(spark, str(tmp_path / "in"), 1), out, ck))
    assert ST.read_distinct_messages(spark, out).count() == len(rows)
    assert len(list((tmp_path / "distinct").glob("hour=*/batch_id=0/*.parquet"))) == hours


def test_streamed_events_are_located_without_a_large_broadcast(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prepared = G.prepare_ranges(tables.ip_ranges(spark, root)).checkpoint()
    landing = _landing(spark, root, tmp_path, files=2)
    clean = ST.parsed_clean_stream(message_file_stream(spark, landing, 1))
    out, ck = ST.paths(str(tmp_path), "located")
    ST.run_to_parquet(ST.locate_events_stream(clean, prepared, broadcast_rows=1), out, ck)
    located, expected = spark.read.parquet(out), geo_jobs.event_locations(spark, root)
    assert located.exceptAll(expected).isEmpty() and expected.exceptAll(located).isEmpty()
    plan = ST.locate_events_stream(ST.parsed_clean_stream(tables.messages(spark, root)), prepared, broadcast_rows=1)
    assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["stream_geolocate", "stream_daily_sales", "stream_event_counts_windowed", "stream_new_products", "batch_counts", "bronze_export", "stream_products", "stream_ingest", "stream_user_agents"])
def test_small_files_share_a_micro_batch(spark, tmp_path, monkeypatch, query):
    for name in ("agent_rules", "ip_ranges", "product_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))
    _land(spark, str(tmp_path / "shop_messages.parquet"), [[(b"a", b"{}", i, i)] for i in range(3)])
    monkeypatch.setattr(streams, "new_work_dir", lambda spark, name: str(tmp_path / "work"))
    getattr(streams, query)(spark, str(tmp_path))
    assert len(list(tmp_path.glob("work/_checkpoint*/sources/0/[0-9]*"))) == 1


@pytest.mark.parametrize("query, fields", [
    ("stream_daily_sales", {"order_id", "time_stamp", "user_id_db", "device_id", "store_id", "currency", "is_paypal", "cart_products"}),
    ("stream_event_counts_windowed", {"time_stamp", "collection"}),
    ("stream_new_products", {"cart_products", "product_id", "current_url"}),
    ("stream_products", {"cart_products", "product_id", "current_url"}),
    ("stream_user_agents", {"user_agent"}),
    ("batch_counts", set(schemas.EVENT_FIELDS)),
])
def test_streams_parse_once_and_only_what_they_need(spark, tmp_path, monkeypatch, query, fields):
    for name in ("agent_rules", "product_catalog"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))
    event = b'{"collection":"view_item","user_agent":"a","product_id":"987654321","current_url":"u"}'  # made up for the test
    _land(spark, str(tmp_path / "shop_messages.parquet"), [[(b"a", event, 1, 0)]])
    parse, parsed, held = E.parse_events, [], []
    monkeypatch.setattr(E, "parse_events", lambda *a, **k: parsed.append(parse(*a, **k)) or parsed[-1])
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *a: held.append(df) or df)
    rows = getattr(streams, query)(spark, str(tmp_path)).collect()
    assert [set(df.columns) & set(schemas.EVENT_FIELDS) for df in parsed] == [fields]
    assert not held
    if query == "batch_counts":
        assert [tuple(r) for r in rows] == [(0, 1, 1, 1)]


def test_known_products_are_not_broadcast(spark):
    new = I.unknown_products(spark.createDataFrame([(1,), (2,)], "product_id long"), spark.createDataFrame([(2,)], "product_id long"))
    assert [r.product_id for r in new.collect()] == [1]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
