"""Spark session configuration tuned for the jobs. They also run in any other session, but more slowly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set at application startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # An ingest compiles several hundred classes and a stream reuses them in every micro-batch. Cache them all under a
    # single class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values set by the cluster or ``spark-submit`` override these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins are written so that adaptive execution can split a skewed key; allow this even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Statement lines compress to about five bytes each. Based on file size alone, a split would hold far too many
    # rows, and tables with millions of rows would be broadcast.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "4",
    # Pages compress so well that a megabyte of shuffle data takes seconds to parse; do not coalesce such partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# A statement line takes about 5 bytes in a file, 25 in a shuffle and 200 in a sort or a hash table. These limits keep
# each task at about a million lines, which fit in memory.
SPLIT_BYTES = 8 << 20
SHUFFLE_PARTITION_BYTES = 16 << 20
FILE_BYTES_PER_SHUFFLE_PARTITION = 3 << 20


def build_session(
    name: str = "balancete",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set in the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def tune_parallelism(spark: SparkSession, table_bytes: int) -> None:
    """Scale the number of tasks with the size of a table about to be read, keeping rows per task bounded.

    These settings are session-scoped and read at query execution time, so they are not restored. They are only ever
    adjusted towards smaller tasks, and are left unchanged if the table fits in a single split.
    """
    if table_bytes <= SPLIT_BYTES:
        return
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_PARTITION_BYTES,
    }
    for key, max_bytes in size_limits.items():
        if (current := spark.conf.get(key, None)) is None or parse_bytes(
            current
        ) > max_bytes:
            spark.conf.set(key, max_bytes)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = table_bytes // FILE_BYTES_PER_SHUFFLE_PARTITION
    if num_partitions > int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(initial_partitions_key, num_partitions)
