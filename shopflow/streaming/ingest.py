"""The ingestion stream: one micro-batch is parsed once and fanned out to four sinks.

Products and agents need few event fields, so they read these columns of the batch from staging, or parse
no other fields if staging is not filled.

Sinks, each a folder of ``batch_id=N`` sub-folders:

* ``staging``: every message as a cleaned event (none dropped), with its partition, offset and
  arrival time;
* ``catalog``: one catalog row per product mentioned in the batch (last mention's URL);
* ``agents``: one agent row per message with a user agent;
* ``quarantine``: messages whose payload is empty, invalid or mistyped.

A batch's folders are replaced when the batch is replayed after a failure, and the query's
checkpoint records which batches are done, so a restart neither loses nor doubles a batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shopflow import schemas
from shopflow.operators import agents as A
from shopflow.operators import events as E
from shopflow.operators import mentions as M
from shopflow.session import ensure_checkpoint_dir
from shopflow.sources import sinks
from shopflow.sources.buckets import BucketTable


# Ids of known products with the micro-batch that added them, and the number of their buckets.
KNOWN_PRODUCTS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("batch_id", T.LongType())])
KNOWN_BUCKETS = 64

SINKS = ("catalog", "staging", "agents", "quarantine")

# What the folder of one staged batch holds.
STAGED_BATCH = T.StructType([f for f in schemas.STAGED.fields if f.name != "batch_id"])


def unknown_products(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose product is not known. The known ones are never broadcast, as every micro-batch would
    send them through the driver again."""
    return rows.join(known.hint("merge"), "product_id", "left_anti")


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "staging")

    @property
    def catalog(self) -> str:
        return os.path.join(self.root, "catalog")

    @property
    def known_products(self) -> str:
        return os.path.join(self.root, "_known_products")

    @property
    def agents(self) -> str:
        return os.path.join(self.root, "agents")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


class IngestBatch:
    """The ``foreachBatch`` function of the ingestion stream.

    ``known_catalog`` switches product appends to new products only: rows whose id is in it or
    in an earlier batch's appends are left out. Known ids lie in buckets with the batch that added
    them (none for the catalog), and a batch reads only the buckets of its own products, so the cost
    of a batch does not grow with the number of batches before it. A replayed batch does not count
    its own ids as known and so keeps its products. ``new_agents_only`` leaves out agent rows of
    earlier batches, one per distinct agent string. ``fill`` names the sinks to write.
    """

    def __init__(self, paths: IngestPaths, rules: list[A.Rule], known_catalog: DataFrame | None = None,
                 new_agents_only: bool = False, fill: tuple[str, ...] = SINKS):
        self.paths = paths
        self.rules = rules
        self.known_catalog = known_catalog
        self.new_agents_only = new_agents_only
        self.fill = fill

    def known_products(self, spark: SparkSession) -> BucketTable:
        """The index of known product ids, filled from the catalog when it is new."""
        index = BucketTable(spark, self.paths.known_products, KNOWN_PRODUCTS, "product_id", KNOWN_BUCKETS)
        if not index.versions():
            ids = self.known_catalog.where(F.col("product_id").isNotNull()).select("product_id", F.lit(None).cast("long").alias("batch_id"))
            index.replace(ids.distinct(), list(range(KNOWN_BUCKETS)))
        return index

    def products(self, clean: DataFrame, batch_id: int) -> DataFrame:
        rows = M.discover_products(M.product_mentions(clean))
        if self.known_catalog is None:
            return rows
        spark = clean.sparkSession
        ensure_checkpoint_dir(spark)
        rows, index = rows.checkpoint(), self.known_products(spark)
        buckets = index.touched(rows)
        known = index.read(buckets)
        earlier = known.where(F.col("batch_id").isNull() | (F.col("batch_id") < batch_id)).select("product_id")
        new = unknown_products(rows, earlier).checkpoint()
        added = unknown_products(new.select("product_id", F.lit(batch_id).cast("long").alias("batch_id")), known).checkpoint()
        changed = index.touched(added)
        index.replace(index.read(changed).unionByName(added), changed)
        return new

    def write_staging(self, parsed: DataFrame, batch_id: int) -> None:
        staged = E.clean_events(parsed.drop("_reason", "_raw"))
        sinks.write_batch(staged, self.paths.staging, batch_id)

    def write_products(self, parsed: DataFrame, batch_id: int) -> None:
        clean = E.clean_events(parsed.drop("_reason", "_raw"))
        sinks.write_batch(self.products(clean, batch_id), self.paths.catalog, batch_id)

    def write_agents(self, parsed: DataFrame, batch_id: int) -> None:
        rows = A.agent_rows(A.classify(parsed, self.rules))
        if self.new_agents_only:
            # One row per agent string not appended by an earlier batch (never compared with the
            # current batch, so a replay keeps its own rows).
            rows = rows.dropDuplicates(["user_agent_id", "user_agent_raw"])
            earlier = sinks.read_batches(parsed.sparkSession, self.paths.agents)
            if earlier is not None:
                seen = earlier.where(F.col("batch_id") < batch_id).select("user_agent_raw").distinct()
                rows = rows.join(seen, "user_agent_raw", "left_anti")
        sinks.write_batch(rows, self.paths.agents, batch_id)

    def write_quarantine(self, parsed: DataFrame, batch_id: int) -> None:
        sinks.write_batch(E.rejected(parsed), self.paths.quarantine, batch_id)

    def write_parsed(self, messages: DataFrame, batch_id: int) -> None:
        """Fill the sinks that need whole events."""
        parsed = E.parse_with_reasons(messages) if "quarantine" in self.fill else E.parse_events(messages)
        if {"staging", "quarantine"} <= set(self.fill):
            parsed = parsed.persist()
        try:
            if "staging" in self.fill:
                self.write_staging(parsed, batch_id)
            if "quarantine" in self.fill:
                self.write_quarantine(parsed, batch_id)
        finally:
            parsed.unpersist()

    def events(self, messages: DataFrame, batch_id: int, fields: tuple[str, ...]) -> DataFrame:
        """The batch's events with at least the named fields, read from staging if it is filled."""
        if "staging" not in self.fill:
            return E.parse_events(messages, fields=fields)
        return messages.sparkSession.read.schema(STAGED_BATCH).parquet(sinks.batch_path(self.paths.staging, batch_id))

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        if {"staging", "quarantine"} & set(self.fill):
            self.write_parsed(messages, batch_id)
        if "catalog" in self.fill:
            self.write_products(self.events(messages, batch_id, M.EVENT_FIELDS), batch_id)
        if "agents" in self.fill:
            self.write_agents(self.events(messages, batch_id, ("user_agent",)), batch_id)


def start_ingest(messages: DataFrame, paths: IngestPaths, rules: list[A.Rule],
                 known_catalog: DataFrame | None = None, available_now: bool = True,
                 processing_time: str | None = None, batch_function=None):
    """Start the ingestion stream over a streaming DataFrame of messages.

    ``available_now`` processes what is there and stops (for scheduled runs); otherwise
    ``processing_time`` sets the trigger interval. ``batch_function`` replaces the default
    ``IngestBatch`` (for example to wrap it with monitoring).
    """
    fn = batch_function or IngestBatch(paths, rules, known_catalog)
    writer = messages.writeStream.foreachBatch(fn).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, messages: DataFrame, paths: IngestPaths, rules: list[A.Rule],
               known_catalog: DataFrame | None = None, fill: tuple[str, ...] = SINKS) -> None:
    """Run the ingestion stream until everything available is consumed.

    If no message has ever arrived, every sink holds an empty batch 0, which gives it its columns
    and which the first real batch replaces.
    """
    batch = IngestBatch(paths, rules, known_catalog, fill=fill)
    q = start_ingest(messages, paths, rules, available_now=True, batch_function=batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if sinks.read_batches(spark, os.path.join(paths.root, fill[-1])) is None:
        batch(spark.createDataFrame([], schemas.MESSAGES), 0)


def batch_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows staged, catalog rows appended and agent rows appended per micro-batch."""
    out = sinks.read_batches(spark, paths.staging).groupBy("batch_id").agg(F.count(F.lit(1)).alias("events"))
    for name, path in (("products", paths.catalog), ("agents", paths.agents)):
        counts = sinks.read_batches(spark, path).groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "batch_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out.select(F.col("batch_id").cast("bigint"), "events", "products", "agents")
