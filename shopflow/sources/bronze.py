"""Bronze: cleaned events in Parquet files, from which customers can be erased.

The table is a list of files, kept as a versioned table, and readers go by its latest version. Erasing
writes new files for those that hold events of the erased customers, lists them instead, and leaves all
other files as they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow import schemas
from shopflow.operators import erasure as E
from shopflow.session import ensure_checkpoint_dir
from shopflow.sources import sinks, storage


class Bronze:
    """The events in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: set[str] = set()

    def files(self) -> list[str]:
        """The files of the table, relative to its folder."""
        store = os.path.join(self.root, "files")
        if not sinks.versions(self.spark, store):
            return []
        return [r.file for r in sinks.read_latest_version(self.spark, store).orderBy("file").collect()]

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schemas.BRONZE)
        return self.spark.read.schema(schemas.BRONZE).parquet(*[os.path.join(self.root, f) for f in files])

    def read(self) -> DataFrame:
        """All events, with ``erased`` telling whether their personal data were removed."""
        return self._read(self.files())

    def _write(self, events: DataFrame, others: list[str]) -> None:
        folder = os.path.join("events", uuid.uuid4().hex)
        events.select(schemas.BRONZE.names).write.parquet(os.path.join(self.root, folder))
        new = [os.path.join(folder, n) for n in storage.names(self.spark, os.path.join(self.root, folder)) if n.endswith(".parquet")]
        self._written |= set(new)
        listed = self.spark.createDataFrame([(f,) for f in others + new], "file string")
        sinks.write_version(listed.coalesce(1), os.path.join(self.root, "files"))

    def append(self, events: DataFrame) -> None:
        """Add cleaned events."""
        self._write(events.withColumn("erased", F.lit(False)), self.files())

    def erase(self, requests: DataFrame) -> list[str]:
        """Remove the personal data of customers with a requested login id (user_id_db) from all their events.

        Events are theirs if they are linked by device, login id or e-mail address, however indirectly (see
        ``operators.erasure``). Replaced files are deleted if this object wrote them. Others are returned, and
        the erasure is complete once their owner has deleted them. Erasing again changes nothing.
        """
        ensure_checkpoint_dir(self.spark)
        links, files = E.Links(), self.files()
        people = E.people_to_erase(self._read(files), requests, links).checkpoint()
        met = (self._read(files).select(F.col("_metadata.file_name").alias("name"), links.person().alias("person"))
               .join(people, "person", "left_semi").select("name").distinct().collect())
        names = {r.name for r in met}
        replaced = [f for f in files if os.path.basename(f) in names]
        if not replaced:
            return []
        self._write(E.without_personal_data(self._read(replaced), people, links), [f for f in files if f not in replaced])
        for file in self._written.intersection(replaced):
            storage.delete_file(self.spark, os.path.join(self.root, file))
        return [os.path.join(self.root, f) for f in replaced if f not in self._written]
