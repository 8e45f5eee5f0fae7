"""Select whole rows of a table by id and text, where neither alone need identify a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def keep_once(docs: DataFrame, keepers: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``keepers`` (id, text_key), each once even if repeated there.

    ``keepers`` may name a document several times, once per repeated row.  All columns of ``docs``
    are returned, whatever their names.
    """
    named = keepers.select("id", "text_key").groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("repeats"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), text_key(F.col(text_col)).alias("text_key"))
    kept = rows.join(named, (rows["text_key"] == named["text_key"]) & rows["own_id"].eqNullSafe(named["id"])).select(
        "row", "own_id", rows["text_key"].alias("key"), "repeats")
    again = kept.where("repeats > 1").dropDuplicates(["own_id", "key"])
    return kept.where("repeats = 1").select("row.*").union(again.select("row.*"))
