"""Positions of rows in their groups, however large a group is.

A window function would sort each group in one task.  Here Spark sorts the whole table by ranges of
group and order, so that a large group spreads over many partitions; each partition numbers its own
rows, and one row per partition tells how far the group that it begins with had come before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.stored import stored


def _number_runs(batches):
    """Adds to each row its partition, the run of equal groups that holds it and its position there."""
    part, run, at, last = TaskContext.get().partitionId(), -1, 0, None
    for batch in batches:
        group = batch.column(0)
        if not len(group):
            continue
        codes = group.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        begins = np.empty(len(codes), bool)
        begins[0] = run < 0 or group[0].as_py() != last
        np.not_equal(codes[1:], codes[:-1], out=begins[1:])
        rows = np.arange(len(codes))
        first = np.maximum.accumulate(np.where(begins, rows, -at))
        runs, places = run + np.cumsum(begins), rows - first
        run, at, last = int(runs[-1]), int(places[-1]) + 1, group[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(codes), part, np.int32)), pa.array(runs.astype(np.int64)), pa.array(places)],
            [*batch.schema.names, "part", "run", "place"])


def with_positions(df: DataFrame, order: list[Column], group_order: Column) -> DataFrame:
    """``df`` without its first column, the group, but with ``group_at`` and ``at``.

    ``group_at`` is the group's position among the groups, sorted by ``group_order``, and ``at`` the
    row's position in its group, sorted by ``order``; both begin at 0.  Null is a group like any other.
    No column may be named part, run or place.
    """
    spark, group = df.sparkSession, df.columns[0]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    runs = stored(df.repartitionByRange(group_order, *order).sortWithinPartitions(group_order, *order)
                  .mapInArrow(_number_runs, f"{kinds}, part int, run long, place long"), "positions")
    ends = (runs.groupBy("part").agg(F.min_by(group, "run").alias("first"), F.max_by(group, "run").alias("last"),
                                     F.max(F.struct("run", "place")).alias("end")).orderBy("part").collect())
    earlier, groups, rows, before = [], 0, 0, None
    for r in ends:
        goes_on = groups > 0 and r["first"] == before
        groups, rows = groups - goes_on, rows if goes_on else 0
        earlier.append((r.part, groups, rows))
        rows = r.end.place + 1 + (rows if r.end.run == 0 else 0)
        groups, before = groups + r.end.run + 1, r["last"]
    offsets = spark.createDataFrame(earlier, "part int, groups_before long, rows_before long")
    others = [c for c in df.columns if c != group]
    return runs.join(F.broadcast(offsets), "part").select(
        *others, (F.col("groups_before") + F.col("run")).alias("group_at"),
        (F.col("place") + F.when(F.col("run") == 0, F.col("rows_before")).otherwise(0)).alias("at"))
