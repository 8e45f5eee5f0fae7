import ipaddress

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shopflow.functions.ip import ipv4_to_number
from shopflow.operators import events as E
from shopflow.operators import mentions as M
from shopflow.plans import agents, events
from shopflow.sources import tables


def _stdlib_number(text):
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    return int(addr) if addr.version == 4 else None


octet = st.one_of(st.integers(0, 255).map(str), st.sampled_from(["01", "256", "-1", "", " 1", "1 ", "00"]))
dotted = st.lists(octet, min_size=3, max_size=5).map(".".join)
texts = st.one_of(dotted, st.text(alphabet="0123456789.:abcdef ", max_size=16))


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_ipv4_number_equals_standard_library(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string").select("ip", ipv4_to_number(F.col("ip")).alias("n"))
    assert {r.ip: r.n for r in df.collect()} == {v: _stdlib_number(v) for v in values}


def test_discovery_does_not_depend_on_partitioning(spark, root):
    clean = E.clean_events(E.parse_events(tables.messages(spark, root)))
    base = M.discover_products(M.product_mentions(clean))
    for n in (1, 3, 17):
        again = M.discover_products(M.product_mentions(clean.repartition(n)))
        assert again.exceptAll(base).count() == 0 and base.exceptAll(again).count() == 0
