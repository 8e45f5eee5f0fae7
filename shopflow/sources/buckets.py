"""Tables stored in buckets of their key, where a new version rewrites only the buckets that changed.

Every commit writes the new contents of some buckets to a folder of its own and then a manifest, which
names the folder of each bucket. The manifest is a versioned table of one small row per bucket, so a
version exists as a whole or not at all, earlier versions stay readable, and writers never touch the files
that readers use. A reader who knows its keys reads only their buckets.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shopflow.sources import sinks, storage

BUCKET, WRITE = "bucket", "write"


class BucketTable:
    """A table at ``root`` with the given columns, in ``buckets`` buckets of the column ``key``.

    The number of buckets must stay the same for the life of a table. Choose it so that a bucket's rows
    fit one task and a usual change meets few buckets.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets
        self._read_manifests: dict[int, dict[int, str]] = {}  # versions never change

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        return sinks.versions(self.spark, self._manifests)

    @property
    def _manifests(self) -> str:
        return os.path.join(self.root, "versions")

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The commit that wrote each bucket of a version, by default the latest; none before the first one."""
        version = max(self.versions(), default=None) if version is None else version
        if version is None:
            return {}
        if version not in self._read_manifests:
            rows = sinks.read_version(self.spark, self._manifests, version).collect()
            self._read_manifests[version] = {r.bucket: r.write for r in rows}
        return self._read_manifests[version]

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r.bucket for r in rows.select(self.bucket(F.col(self.key)).alias("bucket")).distinct().collect())

    def read(self, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a version, or only those in some of its buckets."""
        folders = self.folders(version)
        paths = [os.path.join(self.root, "data", f"{WRITE}={w}", f"{BUCKET}={b}") for b, w in folders.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: list[int]) -> int | None:
        """Commit a version in which ``buckets`` hold exactly ``rows`` and all others stay as they are.

        ``rows`` may hold no keys of other buckets. Returns the version, or None if there is nothing to replace.
        """
        if not buckets:
            return None
        kept, name = {b: w for b, w in self.folders().items() if b not in buckets}, uuid.uuid4().hex
        folder = os.path.join(self.root, "data", f"{WRITE}={name}")
        (rows.select([f.name for f in self.schema.fields]).withColumn(BUCKET, self.bucket(F.col(self.key)))
         .repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder))
        written = [int(n.removeprefix(f"{BUCKET}=")) for n in storage.names(self.spark, folder) if n.startswith(f"{BUCKET}=")]
        if not set(written) <= set(buckets):
            raise ValueError(f"rows belong to buckets {sorted(set(written) - set(buckets))}, which are not replaced")
        manifest = {**kept, **dict.fromkeys(written, name)}
        rows = self.spark.createDataFrame(sorted(manifest.items()), f"{BUCKET} int, {WRITE} string").coalesce(1)
        version = int(os.path.basename(sinks.write_version(rows, self._manifests)).removeprefix(sinks.VERSION))
        self._read_manifests[version] = manifest
        return version

    def upsert(self, rows: DataFrame) -> int | None:
        """Commit a version in which ``rows`` take the place of all rows with their keys.

        ``rows`` are read several times and should be checkpointed. Keys are never null.
        """
        buckets = self.touched(rows)
        others = self.read(buckets).join(rows.select(self.key).distinct(), self.key, "left_anti")
        return self.replace(others.select(self.schema.names).unionByName(rows.select(self.schema.names)), buckets)
