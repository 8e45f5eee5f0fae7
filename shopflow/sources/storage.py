"""Look into folders on any storage that Spark reaches, through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    files, location = _resolve(spark, path)
    return files.exists(location)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder in order; none if the folder does not exist.

    Any other failure to look into the folder is raised, so it never passes for an empty folder.
    """
    files, location = _resolve(spark, path)
    if not files.exists(location):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(location))


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file, never a folder. Only for files that the caller wrote itself."""
    files, location = _resolve(spark, path)
    if files.exists(location) and not files.delete(location, False):
        raise OSError(f"{path} could not be deleted")
