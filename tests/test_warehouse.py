"""The warehouse against the single jobs that return the same tables."""

import pytest

from shopflow.plans import agents, events, sales, warehouse
from shopflow.session import new_work_dir
from shopflow.sources import tables


@pytest.fixture(scope="module")
def built(spark, root):
    path = new_work_dir(spark, "warehouse-test")
    warehouse.build(spark, root, path)
    return root, path


def same(a, b):
    assert a.columns == b.columns
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name,job", [
    ("bronze_events", events.clean_events), ("user_agent_dim", agents.user_agent_dim), ("silver_order_lines", sales.silver_order_lines),
    ("gold_daily_sales", sales.gold_daily_sales), ("gold_sales_overview", sales.gold_sales_overview),
    ("gold_new_customers", sales.gold_new_customers), ("gold_geo_revenue", sales.gold_geo_revenue),
    ("gold_option_preference", sales.gold_option_preference), ("gold_device_revenue", sales.gold_device_revenue)])
def test_tables_equal_their_jobs(spark, built, name, job):
    root, path = built
    assert same(warehouse.read(spark, path, name), job(spark, root))


def test_a_second_build_replaces_the_first(spark, built):
    root, path = built
    before = sorted(map(tuple, warehouse.table_sizes(spark, path).collect()))
    warehouse.build(spark, root, path)
    assert sorted(map(tuple, warehouse.table_sizes(spark, path).collect())) == before
    sizes = dict(before)
    assert len(sizes) == 12 and sizes["bronze_events"] == tables.messages(spark, root).count()
    assert sizes["silver_enriched"] == sizes["silver_order_lines"] == warehouse.read(spark, path, "silver_enriched").count()
