"""Stateful streams: running daily sales, windowed event counts, re-send removal, geolocation.

State is bounded wherever the result allows it: message re-sends are compared only with the
arrival hours their allowance reaches, and event-time windows are finalised and evicted once
the lateness allowance has passed. Daily sales must count an order once however late a copy
arrives, so they keep the earliest message of every order (use the RocksDB state store at scale).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopflow.functions.text import strip_unicode
from shopflow.operators import events as E
from shopflow.operators import geo as G
from shopflow.operators import sales as S
from shopflow.operators.behaviour import event_time_col
from shopflow.sources import sinks, storage

def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def start_first_orders(clean: DataFrame, out_root: str, checkpoint: str):
    """Keep the earliest message of every order; each micro-batch writes the orders it changed.

    A copy may arrive any time later, so the state keeps one row per order id and has no watermark
    (which would also drop the rows of a lagging topic partition).
    """
    def publish(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, out_root, batch_id)

    return (S.first_copy_of_orders(clean).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_sales(spark: SparkSession, out_root: str) -> DataFrame:
    """Revenue, orders and units per currency and day from the orders kept by the stream.

    The latest update of an order replaces its earlier ones, so a copy that arrives late but was
    sent earlier moves the order to the day it belongs to.
    """
    updates = sinks.read_batches(spark, out_root)
    fields = [c for c in updates.columns if c not in ("order_id", "batch_id")]
    orders = (updates.groupBy("order_id").agg(F.max_by(F.struct(*fields), "batch_id").alias("m"))
              .select("order_id", "m.*"))
    return S.daily_sales(S.lines_of_orders(orders)).where(F.col("order_date").isNotNull())


def start_windowed_counts(clean: DataFrame, out_root: str, checkpoint: str,
                          window: str = "10 minutes", allowed_lateness_seconds: int = 3600):
    """Events per event-time window and collection, finalised once the allowance has passed.

    Spark drops an event when its time is at or below the watermark; the watermark delay is one
    second longer than the allowance so that an event exactly at the allowance still counts.
    Each micro-batch writes the windows it changed; the latest row per window is its count.
    """
    counts = (clean.select(event_time_col().alias("event_time"), "collection")
              .withWatermark("event_time", f"{allowed_lateness_seconds + 1} seconds")
              .groupBy(F.window("event_time", window).alias("w"), "collection")
              .agg(F.count(F.lit(1)).alias("events")))

    def publish(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                    "collection", "events"), out_root, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Final count per window and collection from the per-batch updates."""
    updates = sinks.read_batches(spark, out_root)
    w = Window.partitionBy("window_start", "collection").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("window_start", "window_end", "collection", "events"))


class DistinctMessages:
    """``foreachBatch`` function passing on each distinct message (same key and value bytes) once.

    Inside a micro-batch the earliest copy of each message is found with ``min_by`` (so the
    order rows arrive in does not matter). Copies arrive within ``allowance_seconds`` of the
    first, so a batch is compared only with messages already passed on in the arrival hours the
    allowance reaches on either side; the output is partitioned by arrival hour and only those hour
    folders are read. An hour's messages are brought together before they are written, so that a batch
    adds about one file per hour and not one per hour and task. A copy read later but sent earlier is written as a correction;
    ``read_distinct_messages`` keeps the earliest. Copies are recognised by key and a SHA-256 digest
    of the value, so the comparison never moves payloads. A replayed batch rewrites its own folders.
    """

    def __init__(self, out_root: str, allowance_seconds: int = 3600):
        self.out_root = out_root
        self.allowance = allowance_seconds

    def _passed_on(self, spark: SparkSession, lo_hour: int, hi_hour: int, batch_id: int) -> DataFrame | None:
        hours = [name for name in storage.names(spark, self.out_root)
                 if name.startswith("hour=") and lo_hour <= int(name[5:]) <= hi_hour]
        if not hours:
            return None
        seen = spark.read.option("basePath", self.out_root).parquet(*[os.path.join(self.out_root, h) for h in hours])
        return seen.where(F.col("batch_id") != batch_id).select("key", "digest", "first_arrival")

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        firsts = (messages.select("key", "value", "timestamp", "partition", "offset",
                                  F.sha2(F.col("value"), 256).alias("digest"))
                  .groupBy("key", "digest")
                  .agg(F.min_by(F.struct("value", "timestamp"), F.struct("timestamp", "partition", "offset")).alias("m"))
                  .select("key", "digest", F.col("m.value").alias("value"), F.col("m.timestamp").alias("first_arrival"))
                  .persist())
        try:
            span = firsts.agg(F.min(F.unix_seconds("first_arrival")), F.max(F.unix_seconds("first_arrival"))).first()
            seen = None if span[0] is None else self._passed_on(spark, (span[0] - self.allowance) // 3600, (span[1] + self.allowance) // 3600, batch_id)
            new = firsts
            if seen is not None:
                cond = (firsts["key"].eqNullSafe(seen["key"]) & firsts["digest"].eqNullSafe(seen["digest"])
                        & (seen["first_arrival"] <= firsts["first_arrival"]))
                new = firsts.join(seen, cond, "left_anti")
            out = new.select("key", "value", "first_arrival", "digest",
                             F.floor(F.unix_seconds("first_arrival") / 3600).alias("hour"),
                             F.lit(batch_id).alias("batch_id"))
            (out.hint("rebalance", F.col("hour")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "batch_id").parquet(self.out_root))
        finally:
            firsts.unpersist()


def start_distinct_messages(messages: DataFrame, out_root: str, checkpoint: str, allowance_seconds: int = 3600):
    """Run ``DistinctMessages`` over a message stream until everything available is consumed."""
    return (messages.writeStream.foreachBatch(DistinctMessages(out_root, allowance_seconds))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_distinct_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """Each message once with its earliest arrival, whatever corrections the stream wrote."""
    passed_on = spark.read.schema("key binary, value binary, first_arrival timestamp, digest string").parquet(out_root)
    return (passed_on.groupBy("key", "digest")
            .agg(F.min_by("value", "first_arrival").alias("value"), F.min("first_arrival").alias("first_arrival"))
            .select("key", "value", "first_arrival"))


# A broadcast passes through the driver again in every micro-batch, so only range tables up to this many
# rows (a few MB) are broadcast to a stream.
STREAM_BROADCAST_ROWS = 100_000


def locate_events_stream(clean: DataFrame, prepared_ranges: DataFrame, broadcast_rows: int = STREAM_BROADCAST_ROWS) -> DataFrame:
    """Locate every streamed event in a static, prepared range table.

    A table of more than ``broadcast_rows`` rows is joined by a shuffle on the address bucket.
    """
    from shopflow.functions.ip import ipv4_to_number
    numbered = clean.select("partition", "offset", ipv4_to_number(strip_unicode(F.col("ip"))).alias("_n"))
    rows = prepared_ranges.count()
    located = G.locate(numbered, "_n", prepared_ranges, broadcast_rows if rows <= broadcast_rows else None, row_bound=rows)
    return located.select("partition", "offset", "country", "region", "city", "latitude", "longitude")


def run_to_parquet(df: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder (exactly once through the file sink's log) and wait."""
    q = (df.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    _await(q)


def wait(q) -> None:
    _await(q)


def parsed_clean_stream(messages: DataFrame, *fields: str) -> DataFrame:
    """Cleaned events with the named event fields, by default all."""
    return E.clean_events(E.parse_events(messages, fields=fields or None))


def paths(root: str, name: str) -> tuple[str, str]:
    return os.path.join(root, name), os.path.join(root, "_checkpoint_" + name)
