"""Write an intermediate table to the shared folder, so that later steps read it instead of repeating its work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
