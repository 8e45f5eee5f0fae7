"""The warehouse that is loaded day by day."""

import pytest

from shopflow.plans import daily_load as D, sales
from shopflow.session import new_work_dir
from shopflow.sources import tables
from tests.conftest import data_root
from tests.helpers import rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    root = data_root(request.param)
    warehouse, messages = D.DailyWarehouse(spark, new_work_dir(spark, "daily")), tables.messages(spark, root)
    for day in D.arrival_days(messages):
        assert warehouse.load(messages, day)
    return root, warehouse, messages


def test_loads_add_up_to_the_whole_log(spark, loaded):
    root, warehouse, messages = loaded
    whole = sales.gold_daily_sales(spark, root).where("order_date IS NOT NULL")
    got = warehouse.daily_sales()
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()
    lines = sales.silver_order_lines(spark, root)
    silver = warehouse.read("silver_order_lines", lines.schema)
    assert silver.exceptAll(lines).isEmpty() and lines.exceptAll(silver).isEmpty()
    assert warehouse.read("bronze_events", "offset bigint").count() == messages.count()


def test_repeated_load_changes_nothing_and_order_is_kept(loaded):
    _, warehouse, messages = loaded
    loads, before = warehouse.loads(), rows(warehouse.daily_sales())
    days = D.arrival_days(messages)
    assert not warehouse.load(messages, days[-1])
    assert warehouse.loads() == loads and len(rows(warehouse.daily_sales())) == len(before)
    with pytest.raises(ValueError, match="already loaded"):
        warehouse.load(messages, days[0].replace(year=days[0].year - 1))
