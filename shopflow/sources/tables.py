"""Batch readers of the shop's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["shop_messages", "product_catalog", "page_responses", "ip_ranges", "ip_lines", "agent_rules",
          "page_refetches"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The message log of the event topic."""
    return read_table(spark, root, "shop_messages")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def page_responses(spark: SparkSession, root: str) -> DataFrame:
    """Recorded page fetches."""
    return read_table(spark, root, "page_responses")


def page_refetches(spark: SparkSession, root: str) -> DataFrame:
    """Page fetches repeated on later days."""
    return read_table(spark, root, "page_refetches")


def ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_ranges")


def ip_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_lines")


def agent_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_rules")
