"""Export of staged events to immutable Parquet exports, and what is left in staging.

Every export writes the staged batches that no earlier export holds to
``dest/export_id=<id>/batch_id=<N>``. A batch counts as exported, and is thereby released from
staging, once its export has committed; a failed export releases nothing and is simply repeated.
Release is a matter of reading: ``read_staging`` leaves out exported batches, so one that is being
written or replayed meanwhile is never lost. Their files can expire by the storage's own rules.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shopflow import schemas
from shopflow.sources import sinks, storage

EXPORT = "export_id="


def exported_batches(spark: SparkSession, dest: str) -> set[int]:
    """Batch ids contained in a committed export."""
    folders = [os.path.join(dest, f"{EXPORT}{n}") for n in sinks.committed(spark, dest, EXPORT)]
    return {int(name.removeprefix(sinks.BATCH)) for folder in folders
            for name in storage.names(spark, folder) if name.startswith(sinks.BATCH)}


def export_staging(spark: SparkSession, staging: str, dest: str, export_id: int | None = None,
                   upto_batch: int | None = None) -> tuple[int, list[int]]:
    """Export committed staged batches not exported before; returns (export id, batch ids).

    ``upto_batch`` leaves out batches above it, for example the one a running stream may still
    replay. The export id defaults to the current time in milliseconds; one that a committed export
    has is refused.
    """
    done = exported_batches(spark, dest)
    todo = [b for b in sinks.committed(spark, staging, sinks.BATCH)
            if b not in done and (upto_batch is None or b <= upto_batch)]
    if not todo:
        return -1, []
    export_id = int(time.time() * 1000) if export_id is None else int(export_id)
    if export_id in sinks.committed(spark, dest, EXPORT):
        raise ValueError(f"export {export_id} exists")
    rows = sinks.read_batches(spark, staging, schemas.STAGED).where(F.col("batch_id").isin(todo))
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(os.path.join(dest, f"{EXPORT}{export_id}"))
    return export_id, todo


def read_exports(spark: SparkSession, dest: str) -> DataFrame:
    """All exported events with their ``export_id`` and ``batch_id``; a table with all columns also without exports."""
    folders = [os.path.join(dest, f"{EXPORT}{n}") for n in sinks.committed(spark, dest, EXPORT)]
    schema = T.StructType([*schemas.STAGED.fields, T.StructField("export_id", T.LongType())])
    return spark.read.schema(schema).option("basePath", dest).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_staging(spark: SparkSession, staging: str, dest: str) -> DataFrame:
    """Staged events that no export holds yet; a table with all columns also when none are left or none came yet."""
    done = sorted(exported_batches(spark, dest))
    return sinks.read_batches(spark, staging, schemas.STAGED).where(~F.col("batch_id").isin(done))
