"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and encode it.

``STAGES`` lists the stages in order.  Each is a function of (spark, docs, root), where ``docs`` has
the columns of the documents table and ``root`` is the folder of the tables; all but the last return
rows of ``docs`` with these columns.  ``run`` writes the result of each stage as Parquet and reads it
again for the next, so that a lost executor repeats at most one stage.

An empty table passes through all stages.  Null texts are kept as empty documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from shopflow.llm.jobs import TOKENIZER, in_fold
from shopflow.llm.mixing import n_words
from shopflow.llm.rows import keep_once, text_key
from shopflow.llm.shingles import SHINGLE_WORDS
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    labels = read_table(spark, root, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id; repeated rows count once."""
    groups = exact_dedup.exact_groups(docs).where("kept")
    return keep_once(docs, groups.select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("text_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each connected group of similar ones."""
    named = docs.select(F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("document"), "text")
    groups = jaccard_join.jaccard_groups(named, id_col="document").where("document = component_id")
    return keep_once(docs, groups.select(F.col("document.doc_id").alias("id"), F.col("document.text_key").alias("text_key")))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least one shingle.

    Shorter items are everyday phrases, which would empty the corpus; `contained_items` reports them too.
    """
    items = read_table(spark, root, "benchmark").where(n_words(F.col("text")) >= SHINGLE_WORDS)
    leaks = decontamination.contained_items(docs, items).select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("text_key"))
    return rows.join(leaks, "text_key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
