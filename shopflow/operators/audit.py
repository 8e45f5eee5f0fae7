"""Audit of the message log: which offsets never arrived?

The stream source tolerates lost data, so losses only show as gaps in the offsets of a topic partition.
A topic has few partitions and each may hold billions of messages, so no step sorts a whole partition:
offsets are compared with their neighbours inside blocks of fixed length, and the summaries of the
blocks, one row each, are then stitched together at their borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OFFSETS_PER_BLOCK = 1 << 20


def _gap(offset: Column, before: Column) -> Column:
    """A gap after ``before`` (offset, time), null if there is none. Longer ones are greater, then earlier ones."""
    length = offset - before["offset"] - 1
    return F.when(length > 0, F.struct(length.alias("length"), (-before["offset"]).alias("at"), before["time"].alias("time")))


def offset_gaps(messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Missing offsets per topic and partition.

    Returns (topic, partition, first_offset, last_offset, messages, missing, gaps, longest_gap,
    last_before_gap). An offset is missing when it lies between the least and the greatest one present;
    ``last_before_gap`` is the arrival of the message before the longest gap, the first of equally long ones.
    """
    part, this = ["topic", "partition"], F.struct("offset", F.col("timestamp").alias("time"))
    rows = messages.select(*part, "offset", this.alias("this"), F.expr(f"offset div {int(offsets_per_block)}").alias("block"))
    inside = Window.partitionBy(*part, "block").orderBy("offset")
    blocks = (rows.withColumn("gap", _gap(F.col("offset"), F.lag("this").over(inside)))
              .groupBy(*part, "block")
              .agg(F.min("offset").alias("first"), F.max("this").alias("last"), F.count(F.lit(1)).alias("messages"),
                   F.sum("gap.length").alias("missing"), F.count("gap").alias("gaps"), F.max("gap").alias("longest")))
    across = Window.partitionBy(*part).orderBy("block")
    return (blocks.withColumn("gap", _gap(F.col("first"), F.lag("last").over(across)))
            .groupBy(*part)
            .agg(F.min("first").alias("first_offset"), F.max("last.offset").alias("last_offset"), F.sum("messages").alias("messages"),
                 (F.coalesce(F.sum("missing"), F.lit(0)) + F.coalesce(F.sum("gap.length"), F.lit(0))).alias("missing"),
                 (F.sum("gaps") + F.count("gap")).alias("gaps"),
                 F.greatest(F.max("longest"), F.max("gap")).alias("worst"))
            .select(*part, "first_offset", "last_offset", "messages", "missing", "gaps",
                    F.coalesce("worst.length", F.lit(0)).alias("longest_gap"), F.col("worst.time").alias("last_before_gap")))
