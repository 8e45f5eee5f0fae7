"""Write web pages as dictionary-compressed WARC archives and read them back.

The archives follow the WARC-in-Zstandard convention: a leading skippable frame embeds a Zstandard
dictionary built from archived records, and every record is a frame of its own.  Files are written
and read by Spark's text source, so any storage that Spark reaches will do.  Its line separator is
an empty skippable frame, which decompressors ignore; it lets Spark split large archives between
records when reading.

Of pages with equal payloads one is stored as a response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from datetime import datetime, timezone
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
DICTIONARY_BYTES = 1 << 16
SAMPLE_RECORDS = 500
SAMPLE_CHARS = 20_000
_NO_ID = 1 << 64


def _record_id(page_id: int | None) -> str:
    """A record URN that holds the page id; pages without an id share one marked value."""
    return f"<urn:uuid:{UUID(int=_NO_ID if page_id is None else page_id % (1 << 64))}>"


def _page_id(record_id: str) -> int | None:
    value = UUID(record_id[10:-1]).int
    return None if value == _NO_ID else value - (value >> 63 << 64)


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if is_revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if is_revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields of a record, its payload (None for a revisit) and the payload's length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"fields": fields, "payload": None if fields["WARC-Type"] == "revisit" else payload, "payload_bytes": length}


def compress(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """One frame; should its bytes hold the separator, the record is cut into frames that do not."""
    frame = compressor.compress(record)
    if SEPARATOR.encode() not in frame:
        return frame
    half = len(record) // 2
    return compress(compressor, record[:half]) + compress(compressor, record[half:])


def decompress(dictionary: zstandard.ZstdCompressionDict, frames: bytes) -> bytes:
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(frames, read_across_frames=True)
    return reader.read()


def _dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary built from a bounded sample of the records, chosen by a hash of the page id."""
    sample = (pages.where(F.length("payload") <= SAMPLE_CHARS).select("id", "url", "payload")
              .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_RECORDS).toLocalIterator())
    records = [format_record(r.id, r.url, r.payload.encode("utf-8", "replace"), None, False, date) for r in sample]
    records = [r for r in records if SEPARATOR.encode() not in r]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        dictionary = b"".join(records)[-DICTIONARY_BYTES:]
    # The leading frame must not hold the separator either, or it would be read in two pieces.
    return dictionary if dictionary and SEPARATOR.encode() not in dictionary else b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages whose payloads are equal and have at least ``least_revisit_bytes`` bytes, the one with
    the largest id is the response and the others revisit it.  Pages that repeat this id, or have
    none where the whole group has none, are responses as well.  A null html is an empty payload.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= least_revisit_bytes, F.sha2("payload", 256)))
    first = (rows.where("same is not null").groupBy("same").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    rows = rows.join(first, "same", "left").select(
        "id", "url", "payload", F.when(F.col("id").eqNullSafe(F.col("refers_to")), None).otherwise(F.col("refers_to")).alias("refers_to"))
    dictionary = spark.sparkContext.broadcast(_dictionary(rows, stamp))

    def archive(batches):
        shared = dictionary.value
        yield pa.RecordBatch.from_arrays([pa.array([DICTIONARY_MAGIC + struct.pack("<I", len(shared)) + shared])], ["record"])
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared), write_checksum=True)
        for batch in batches:
            frames = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = format_record(page_id, url, payload.encode("utf-8", "replace"), refers_to, refers_to is not None, stamp)
                frames.append(compress(compressor, record))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["record"])

    records = rows.mapInArrow(archive, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.

    Returns (page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload); digest
    and length are those of the full payload, also for revisits, whose own payload is null.  A
    response whose payload does not match its digest fails the job.
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    leading = frames.where(is_dictionary).limit(1).collect()
    dictionary = spark.sparkContext.broadcast(bytes(leading[0].frame[8:]) if leading else b"")

    def read(batches):
        shared = zstandard.ZstdCompressionDict(dictionary.value)
        for batch in batches:
            rows = []
            for frame in batch.column(0):
                record = parse_record(decompress(shared, frame.as_py()))
                fields, payload = record["fields"], record["payload"]
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                refers_to = fields.get("WARC-Refers-To")
                rows.append({"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                             "record_type": fields["WARC-Type"], "refers_to": refers_to and _page_id(refers_to),
                             "payload_digest": digest, "payload_bytes": record["payload_bytes"], "payload": payload})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return frames.where(~is_dictionary & (F.length("frame") > 0)).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
