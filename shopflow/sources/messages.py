"""Streaming sources of the event topic.

In production the topic is read with Spark's Kafka source. Offline, the same message layout
(key, value, topic, partition, offset, timestamp, timestampType) is read from Parquet files as a
file stream; each new file is one unit of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow import schemas


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream messages from Parquet files in Kafka layout.

    ``path`` is a folder that receives files, or one file (then only that file of its folder is
    read). ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds the size of a micro-batch,
    which holds one file at least. A micro-batch has fixed costs, so with many small files a bound in
    bytes is the better one.
    """
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str, security_protocol: str | None = None,
                  sasl_mechanism: str | None = None, sasl_jaas_config: str | None = None,
                  max_offsets_per_trigger: int | None = None, starting_offsets: str = "latest") -> dict:
    """Options for Spark's Kafka source: one topic, tolerant of data loss, SASL when asked.

    Credentials are passed in by the caller; nothing is read from the environment.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
        if security_protocol.upper().startswith("SASL"):
            if sasl_mechanism:
                opts["kafka.sasl.mechanism"] = sasl_mechanism
            if sasl_jaas_config:
                opts["kafka.sasl.jaas.config"] = sasl_jaas_config
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def message_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Stream messages from Kafka (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()
