"""Landing files for stream tests: the message table split into files in arrival order."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.sources import tables


def land_in_arrival_order(spark, root: str, dest: str, files: int) -> str:
    """Write ``files`` Parquet files, one time slice each, oldest first, so that a file stream
    (which takes files in modification-time order) sees messages in arrival order."""
    msgs = tables.messages(spark, root)
    t = F.unix_micros("timestamp")
    cuts = msgs.select(F.percentile_approx(t, [i / files for i in range(1, files)], 10000)).first()[0]
    bounds = [None] + list(cuts) + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        (msgs.where(cond).coalesce(1).sortWithinPartitions("timestamp", "partition", "offset")
         .write.mode("append").parquet(dest))
    return dest
