"""The whole flow from raw messages to reporting tables in one job.

A build writes twelve tables to a folder of its own and publishes them together at the end, so that a
reader never sees tables of two builds and a failed build changes nothing. Payloads are parsed once, for
the Bronze events; order lines are enriched once, and all Silver and Gold tables come from them.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow import schemas
from shopflow.operators import agents as A, catalog as C, events as E, mentions as M, sales as S
from shopflow.plans.agents import rules
from shopflow.plans.sales import enrich
from shopflow.session import new_work_dir
from shopflow.sources import sinks, tables

TABLES = ["bronze_events", "catalog", "user_agent_dim", "silver_order_lines", "silver_enriched", "gold_daily_sales", "gold_sales_overview",
          "gold_new_customers", "gold_geo_revenue", "gold_top_products", "gold_option_preference", "gold_device_revenue"]


def grown_catalog(catalog: DataFrame, clean: DataFrame, responses: DataFrame) -> DataFrame:
    """The catalog with all products that events mention and the names that stored pages tell."""
    columns = [f.name for f in schemas.CATALOG.fields]
    found = M.discover_products(M.product_mentions(clean))
    grown = catalog.select(columns).unionByName(found.join(catalog.select("product_id").distinct(), "product_id", "left_anti").select(columns))
    return C.merge_names(grown, C.resolve_names(C.pending(grown), C.page_outcomes(responses)))


def build(spark: SparkSession, root: str, warehouse: str) -> None:
    """Build all tables from the raw ones in ``root`` and publish them in ``warehouse``."""
    name = uuid.uuid4().hex
    place = os.path.join(warehouse, "tables", name)

    def write(table: str, df: DataFrame) -> DataFrame:
        path = os.path.join(place, table)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    agent_rules = rules(spark, root)
    events = write("bronze_events", E.clean_events(E.parse_events(tables.messages(spark, root))))
    catalog = write("catalog", grown_catalog(tables.catalog(spark, root), events, tables.page_responses(spark, root)))
    write("user_agent_dim", A.agent_dimension(events, agent_rules))
    lines = write("order_lines", enrich(S.order_lines(events, detailed=True), catalog, tables.ip_ranges(spark, root), agent_rules))
    write("silver_order_lines", lines.select(*S.SILVER_COLUMNS))
    write("silver_enriched", lines.select(*S.ENRICHED_COLUMNS))
    write("gold_daily_sales", S.daily_sales(lines))
    write("gold_sales_overview", S.sales_overview(lines))
    write("gold_new_customers", S.new_customers(lines))
    write("gold_geo_revenue", S.geo_revenue(lines))
    write("gold_top_products", S.top_products(lines, C.current_products(catalog)))
    write("gold_option_preference", S.option_preference(lines))
    write("gold_device_revenue", S.device_revenue(lines))
    sinks.write_version(spark.createDataFrame([(name,)], "build string"), os.path.join(warehouse, "published"))


def read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A table of the build published last."""
    name = sinks.read_latest_version(spark, os.path.join(warehouse, "published")).first().build
    return spark.read.parquet(os.path.join(warehouse, "tables", name, table))


def table_sizes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows of every published table."""
    counts = [read(spark, warehouse, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in TABLES]
    return reduce(DataFrame.union, counts)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from the raw tables and report the rows of every table."""
    warehouse = new_work_dir(spark, "warehouse")
    build(spark, root, warehouse)
    return table_sizes(spark, warehouse)
