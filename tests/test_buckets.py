"""Tables in key buckets, and the catalog built in them. Rows are made up for the tests."""

import datetime as dt

import pytest

from shopflow.plans import events
from shopflow.session import new_work_dir
from shopflow.sources import tables
from shopflow.sources.buckets import BucketTable


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], "id long, name string").schema
    return BucketTable(spark, new_work_dir(spark, "buckets-test"), schema, "id", buckets=16)


def test_only_changed_buckets_are_written(spark, table):
    assert table.read().collect() == [] and table.upsert(table.read()) is None
    first = table.upsert(spark.createDataFrame([(i, "a") for i in range(200)] + [(3, "again")], table.schema))
    before = table.folders()
    second = table.upsert(spark.createDataFrame([(3, "b"), (900, "c")], table.schema))
    after = table.folders()
    changed = {b for b in after if after[b] != before.get(b)}
    assert changed == set(table.touched(spark.createDataFrame([(3, ""), (900, "")], table.schema))) and len(changed) <= 2
    assert sorted(map(tuple, table.read().collect())) == [(i, "b" if i == 3 else "a") for i in range(200)] + [(900, "c")]
    assert table.read(version=first).count() == 201 and table.versions() == [first, second]
    assert {r.id for r in table.read(table.touched(table.read().where("id = 900"))).collect()} >= {900}


def test_rows_outside_the_replaced_buckets_are_refused(spark, table):
    rows = spark.createDataFrame([(i, "a") for i in range(50)], table.schema)
    with pytest.raises(ValueError, match="not replaced"):
        table.replace(rows, table.touched(rows)[:1])
    assert table.versions() == []
