"""Writers: per-batch folders, versioned tables and CSV exports.

Every writer either replaces exactly one folder it owns (so a replayed micro-batch rewrites its
own output instead of appending twice) or creates a new folder; nothing is appended in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow import schemas
from shopflow.sources import storage

BATCH, VERSION = "batch_id=", "v="


def batch_path(root: str, batch_id: int) -> str:
    return _numbered(root, BATCH, batch_id)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def committed(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers N of the folders ``root/<prefix>N`` whose write has committed.

    Spark's commit protocol writes ``_SUCCESS`` last, which is what makes a folder count.
    """
    numbers = [int(name.removeprefix(prefix)) for name in storage.names(spark, root) if name.startswith(prefix)]
    return sorted(n for n in numbers if storage.exists(spark, _numbered(root, prefix, n) + "/_SUCCESS"))


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_id``.

    Before the first batch this is None, or a table without rows if the ``schema`` is declared.
    """
    if not any(name.startswith(BATCH) for name in storage.names(spark, root)):
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", root)
    return (reader if schema is None else reader.schema(schema)).parquet(os.path.join(root, BATCH + "*"))


def _numbered(root: str, prefix: str, number: int) -> str:
    return os.path.join(root, f"{prefix}{number:06d}" if prefix == VERSION else f"{prefix}{number}")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of a versioned table."""
    return committed(spark, root, VERSION)


def write_version(df: DataFrame, root: str, first: int = 1) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder.

    The first version has the number ``first``.

    Spark cannot overwrite a table it is reading, so each version is a new folder.
    """
    done = versions(df.sparkSession, root)
    path = _numbered(root, VERSION, done[-1] + 1 if done else first)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, number: int) -> DataFrame:
    """One version of a versioned table; earlier ones stay readable."""
    return spark.read.parquet(_numbered(root, VERSION, number))


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    done = versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, done[-1])


def write_locations_csv(df: DataFrame, path: str) -> None:
    """Write located addresses as a CSV folder with one header line per file, replacing the folder.

    Nulls are written as empty unquoted fields and empty strings as quoted "" so that the two
    stay apart; text such as 'NA', 'None' or '-' is written as is.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


# Spark writes an empty string as a quoted "" and a null as an empty field, but reads both back as
# null when nullValue is "". Quoted empties are therefore read as this marker and mapped back.
_EMPTY_MARK = "\u0000empty\u0000"


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a located-address CSV folder back with its header and declared types."""
    from pyspark.sql import functions as F
    df = (spark.read.option("header", True).option("emptyValue", _EMPTY_MARK).option("multiLine", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .schema(schemas.LOCATIONS).csv(path))
    return df.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType == schemas.S else F.col(f.name) for f in schemas.LOCATIONS.fields])
