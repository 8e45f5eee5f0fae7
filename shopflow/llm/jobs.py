"""Corpus jobs: each applies one operator to a whole table of a corpus folder.

Tables are Parquet files in the folder ``root``: documents (doc_id, text), labels (doc_id, quality,
toxic), benchmark (item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (bpe, decontamination, exact_dedup, html_text, jaccard_join, manifest, mixing, pseudonyms, quality, toxicity,
                          url_filter, vector_codes, warc)
from shopflow.session import ensure_checkpoint_dir, new_work_dir
from shopflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether an id belongs to the given one of ``folds`` parts, by the CRC-32 of its text."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in documents, one row per document and item."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs, held_out = read_table(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    return _predictions(quality.quality_scores(docs, model), held_out, 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    docs, held_out = read_table(spark, root, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    return _predictions(toxicity.toxicity_scores(docs, model), held_out, toxicity.THRESHOLD)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of their decoding.

    The tokenizer file lies in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = bpe.encode_and_decode(read_table(spark, root, "documents"), path)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents, of which the latest (largest id) stays."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"), keep="largest")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder, read the archives back and list their records."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "action string, rule string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = html_text.extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def pseudonymous_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms.

    ``key`` is the secret that links values across runs and tables. Without one, values are linked within
    this run only, by a random key that nobody knows.
    """
    return pseudonyms.pseudonymize(read_table(spark, root, "documents"), key or secrets.token_hex(32))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of documents whose five-word shingles have a Jaccard similarity of 0.8."""
    return jaccard_join.jaccard_groups(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix takes from every document when the sources weigh one, two and three in turn."""
    ensure_checkpoint_dir(spark)
    mixed = mixing.mix_by_weight(read_table(spark, root, "documents"), F.col("source_at") % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of all that share its label."""
    ensure_checkpoint_dir(spark)
    coded, books = vector_codes.vector_codes(read_table(spark, root, "embeddings"), keep="label")
    by_label = coded.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a copy in which half of them lost their line breaks."""
    def leaf(text: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = manifest.dataset_manifest(read_table(spark, root, "documents"), leaf(F.col("text")), keep={"found": leaf(tampered)})
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                          manifest.fold(F.col("found"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
