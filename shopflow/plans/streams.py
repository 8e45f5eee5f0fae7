"""Streaming jobs over the message log, run until all available messages are consumed.

Each job reads the ``shop_messages`` table as a file stream (micro-batches of `BATCH_BYTES`), writes
its sinks under a fresh folder of the session's checkpoint folder and returns what the sinks
hold at the end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import geo as G
from shopflow.operators import sales as S
from shopflow.plans import agents, duck, events
from shopflow.schemas import AGENT_ATTRIBUTES
from shopflow.session import new_work_dir
from shopflow.sources import sinks, tables
from shopflow.sources.messages import message_file_stream
from shopflow.streaming import ingest as I
from shopflow.streaming import stateful as ST


# Every micro-batch has fixed costs: its jobs, commits and state snapshots, and whatever static table it
# is joined with. A bound in bytes keeps these in proportion to the messages, however small their files
# are, and fills the cores of a cluster without keeping more than this much input at once.
BATCH_BYTES = 256 << 20


def message_stream(spark: SparkSession, root: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return message_file_stream(spark, tables.table_path(root, "shop_messages"), max_bytes_per_trigger=max_bytes_per_trigger)


def ingest(spark: SparkSession, root: str, name: str, fill: tuple[str, ...], new_only: bool = False) -> I.IngestPaths:
    paths = I.IngestPaths(new_work_dir(spark, name))
    known = tables.catalog(spark, root) if new_only else None
    I.run_ingest(spark, message_stream(spark, root), paths, agents.rules(spark, root), known_catalog=known, fill=fill)
    return paths


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged events after ingesting the whole message log."""
    return sinks.read_batches(spark, ingest(spark, root, "ingest", ("staging",)).staging)


def stream_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows appended per micro-batch by the ingestion stream."""
    out = sinks.read_batches(spark, ingest(spark, root, "stream-products", ("catalog",)).catalog)
    return out.select(F.col("batch_id").cast("bigint"), "product_id", "current_url", "is_crawl", "product_name")


def stream_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Agent rows appended by the ingestion stream."""
    out = sinks.read_batches(spark, ingest(spark, root, "stream-agents", ("agents",)).agents)
    return out.select("partition", "offset", "user_agent_id", "user_agent_raw", *AGENT_ATTRIBUTES)


def stream_new_products(spark: SparkSession, root: str) -> DataFrame:
    """Products appended to the catalog only when it does not hold them yet."""
    out = sinks.read_batches(spark, ingest(spark, root, "stream-new-products", ("catalog",), new_only=True).catalog)
    return out.select("product_id", "current_url", "is_crawl", "product_name")


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows staged and appended per micro-batch of the ingestion stream."""
    return I.batch_counts(spark, ingest(spark, root, "batch-counts", ("catalog", "staging", "agents")))


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per currency kept up to date by the stream."""
    work = new_work_dir(spark, "stream-daily-sales")
    out, ckpt = ST.paths(work, "daily_sales")
    ST.wait(ST.start_first_orders(ST.parsed_clean_stream(message_stream(spark, root), *S.LINE_FIELDS), out, ckpt))
    return ST.daily_sales(spark, out)


def stream_event_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Events per 10-minute event-time window and collection, one hour allowed for lateness."""
    work = new_work_dir(spark, "stream-windows")
    out, ckpt = ST.paths(work, "windows")
    ST.wait(ST.start_windowed_counts(ST.parsed_clean_stream(message_stream(spark, root), "time_stamp", "collection"), out, ckpt))
    return ST.latest_window_counts(spark, out)


def stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message passed on once by the stream."""
    work = new_work_dir(spark, "stream-dedupe")
    out, ckpt = ST.paths(work, "distinct")
    ST.wait(ST.start_distinct_messages(message_stream(spark, root), out, ckpt))
    return ST.read_distinct_messages(spark, out)


def stream_geolocate(spark: SparkSession, root: str) -> DataFrame:
    """Every streamed event located in the static range table."""
    work = new_work_dir(spark, "stream-geo")
    out, ckpt = ST.paths(work, "located")
    # The static side is prepared once and checkpointed, not recomputed in every micro-batch.
    prepared = G.prepare_ranges(tables.ip_ranges(spark, root)).checkpoint()
    located = ST.locate_events_stream(ST.parsed_clean_stream(message_stream(spark, root)), prepared)
    ST.run_to_parquet(located, out, ckpt)
    return spark.read.parquet(out)


def bronze_export(spark: SparkSession, root: str) -> DataFrame:
    """Staged events after ingestion, exported once to immutable Parquet exports and read back."""
    from shopflow.streaming import export as X
    paths = ingest(spark, root, "bronze", ("staging",))
    dest = os.path.join(paths.root, "bronze")
    X.export_staging(spark, paths.staging, dest)
    X.export_staging(spark, paths.staging, dest)
    return X.read_exports(spark, dest)


# DuckDB statements of stream results that do not depend on batch boundaries.

DISTINCT_MESSAGES_SQL = """
SELECT "key", "value", timezone('UTC', "timestamp") AS first_arrival FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY "timestamp", "partition", "offset") AS rn
  FROM shop_messages)
WHERE rn = 1
"""

NEW_PRODUCTS_SQL = f"""
WITH d AS ({events.DISCOVERED_PRODUCTS_SQL})
SELECT * FROM d WHERE product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
"""

# With the whole table as one micro-batch nothing is late, so every window holds its full count.
WINDOW_COUNTS_SQL = f"""
WITH {duck.MESSAGES_CTE},
ev AS (SELECT "timestamp", {duck.integer("time_stamp")} AS ts, {duck.clean_text("collection")} AS collection FROM msg),
w AS (SELECT make_timestamp(CAST(floor(epoch_us({duck.event_time()}) / 600000000) AS BIGINT) * 600000000) AS window_start,
             collection FROM ev)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, collection, count(*) AS events
FROM w GROUP BY ALL
"""

# The table read as one file is one micro-batch (batch 0), so these are fixed for it.
SINGLE_BATCH_PRODUCTS_SQL = f"""
WITH d AS ({events.DISCOVERED_PRODUCTS_SQL})
SELECT CAST(0 AS BIGINT) AS batch_id, product_id, current_url, is_crawl, product_name FROM d
"""

SINGLE_BATCH_COUNTS_SQL = f"""
SELECT CAST(0 AS BIGINT) AS batch_id,
       (SELECT count(*) FROM shop_messages) AS events,
       (SELECT count(*) FROM ({events.DISCOVERED_PRODUCTS_SQL})) AS products,
       (SELECT count(*) FROM ({agents.AGENT_ROWS_SQL})) AS agents
"""
