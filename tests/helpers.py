"""Small helpers shared by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shopflow import schemas


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def messages_df(spark: SparkSession, payloads: list, start=datetime(2026, 3, 2, tzinfo=timezone.utc)):
    """A message table in the topic's layout built from payload texts (None for a null payload).

    The payloads are made up for the tests.
    """
    data = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        data.append((b"k%d" % i, value, "shop_events", 0, i, start.replace(second=i % 60, minute=i // 60), 0))
    return spark.createDataFrame(data, schemas.MESSAGES)
