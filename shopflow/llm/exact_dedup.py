"""Exact de-duplication: group equal texts and decide which row stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import ensure_checkpoint_dir


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts.

    Returns (id, keep_id, group_size, kept, text_sha256).  Texts are grouped by a 128-bit hash;
    then the bytes inside each group of two or more are compared, as the least and the greatest
    text of a group are equal only if all are.  The rare groups with a collision are grouped again
    by the text itself.  Both aggregations combine map-side, so a text with very many copies costs
    one row per task.

    ``keep`` names the id that stays, 'smallest' or 'largest'.  A null text counts as empty.  Null
    ids never stay while their group has another; where all are null, keep_id is null and all rows
    are kept.  Rows that repeat both id and text are one document, and are kept or dropped together.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    ensure_checkpoint_dir(docs.sparkSession)
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = texts.withColumn("hash", digest(F.col("text")))
    figures = [pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    ids = hashed.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    groups = ids.groupBy("hash").agg(*figures)

    repeated = groups.where("group_size > 1").select("hash")
    colliding = (hashed.join(repeated, "hash", "left_semi").groupBy("hash")
                 .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
                 .where("least <> greatest").select("hash"))
    colliding = colliding.checkpoint()
    plain = ids.join(groups.join(colliding, "hash", "left_anti"), "hash")
    if not colliding.isEmpty():
        mixed = hashed.join(colliding, "hash", "left_semi")
        exact = mixed.groupBy("hash", "text").agg(*figures)
        plain = plain.unionByName(mixed.join(exact, ["hash", "text"])
                                  .select("id", "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return plain.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
