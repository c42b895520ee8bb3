"""Helpers for directories and small files on any Hadoop file system configured for Spark."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A row group cannot be split across tasks, so it must not exceed the input split size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory in bytes, or 0 if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves identically on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file by writing and renaming a temporary file, so readers never see a partial write."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{location}.open")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, location)[1]):
        raise OSError(f"could not write {location}")


def read_bytes(spark: SparkSession, location: str) -> bytes | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())
