"""A warehouse that is loaded one arrival day at a time.

A load writes the tables of its day to a folder of its own and is then entered in the list of loads, a
versioned table. Readers go by that list, so a load counts as a whole or not at all, a failed one can be
repeated, and repeating one that is in the list changes nothing. No load rewrites what others wrote:

* ``bronze_events``: the day's cleaned events;
* ``silver_orders``: the orders that no earlier load has seen, each as its first message;
* ``silver_order_lines``: the lines of these orders;
* ``gold_daily_sales``: the new figures of those sales days alone that the load changed.

Messages are loaded in the order of their arrival, so the first copy of an order is final once it is
loaded. Each order thus counts in one load only, and sales figures can be added up.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.days import utc_day
from shopflow.operators import events as E, sales as S
from shopflow.plans import sales
from shopflow.session import new_work_dir
from shopflow.sources import sinks, tables

SALES = "load_date date, currency string, order_date date, revenue decimal(18,2), orders bigint, units bigint, restated boolean"
FIGURES = ["revenue", "orders", "units"]


class DailyWarehouse:
    """The warehouse in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def loads(self) -> dict[date, str]:
        """The folder of each loaded day."""
        store = os.path.join(self.root, "loads")
        if not sinks.versions(self.spark, store):
            return {}
        return {r.load_date: r.folder for r in sinks.read_latest_version(self.spark, store).collect()}

    def read(self, table: str, schema: str, loads: dict[date, str] | None = None) -> DataFrame:
        """The rows that all loads wrote to a table, with the columns of ``schema``."""
        folders = (self.loads() if loads is None else loads).values()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.root, "tables", f, table) for f in folders])

    def daily_sales(self, loads: dict[date, str] | None = None) -> DataFrame:
        """Revenue, orders and units per currency and day as of the latest load."""
        latest = F.max_by(F.struct(*FIGURES), "load_date")
        return (self.read("gold_daily_sales", SALES, loads).groupBy("currency", "order_date").agg(latest.alias("latest"))
                .select("currency", "order_date", "latest.*"))

    def load(self, messages: DataFrame, day: date) -> bool:
        """Load the messages that arrived on a UTC day; returns False if that was done before."""
        loads = self.loads()
        if day in loads:
            return False
        if loads and day < max(loads):
            raise ValueError(f"{day} comes before {max(loads)}, which is already loaded")
        folder = uuid.uuid4().hex

        def write(table: str, df: DataFrame) -> DataFrame:
            path = os.path.join(self.root, "tables", folder, table)
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        start = datetime.combine(day, time(), timezone.utc)
        arrived = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + timedelta(days=1))))
        events = write("bronze_events", E.clean_events(E.parse_events(arrived)))
        known = self.read("silver_orders", "order_id int", loads)
        orders = write("silver_orders", S.first_copy_of_orders(events).join(known, "order_id", "left_anti"))
        lines = write("silver_order_lines", S.lines_of_orders(orders).select(*S.SILVER_COLUMNS))
        added = S.daily_sales(lines).where(F.col("order_date").isNotNull()).alias("added")
        before = self.daily_sales(loads).alias("before")
        same_day = F.col("added.currency").eqNullSafe(F.col("before.currency")) & (F.col("added.order_date") == F.col("before.order_date"))
        restated = F.col("before.order_date").isNotNull()
        figures = [(F.col(f"added.{c}") + F.coalesce(f"before.{c}", F.lit(0))).cast(added.schema[c].dataType).alias(c) for c in FIGURES]
        write("gold_daily_sales", added.join(before, same_day, "left").select(
            F.lit(day).alias("load_date"), "added.currency", "added.order_date", *figures, restated.alias("restated")))
        entries = self.spark.createDataFrame(sorted({**loads, day: folder}.items()), "load_date date, folder string")
        sinks.write_version(entries.coalesce(1), os.path.join(self.root, "loads"))
        return True


def arrival_days(messages: DataFrame) -> list[date]:
    return [r.day for r in messages.select(utc_day("timestamp").alias("day")).distinct().orderBy("day").collect()]


def warehouse_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the message log day by day; returns the daily sales figures that each load added or restated."""
    warehouse, messages = DailyWarehouse(spark, new_work_dir(spark, "daily-warehouse")), tables.messages(spark, root)
    for day in arrival_days(messages):
        warehouse.load(messages, day)
    return warehouse.read("gold_daily_sales", SALES)


# DuckDB statement of the result above, over the tables registered as views.

LOADED_SALES_SQL = f"""
WITH {sales._ORDER_LINES_CTE},
added AS (SELECT CAST(timezone('UTC', o."timestamp") AS DATE) AS load_date, l.currency, l.order_date, COALESCE(sum(l.revenue), 0) AS revenue,
                 count(DISTINCT l.order_id) AS orders, COALESCE(sum(l.amount), 0) AS units
          FROM lines l JOIN o USING (order_id) GROUP BY ALL)
SELECT load_date, currency, order_date, CAST(sum(revenue) OVER w AS DECIMAL(18,2)) AS revenue, CAST(sum(orders) OVER w AS BIGINT) AS orders,
       CAST(sum(units) OVER w AS BIGINT) AS units, row_number() OVER w > 1 AS restated
FROM added WINDOW w AS (PARTITION BY currency, order_date ORDER BY load_date)
"""
