"""Helpers for streaming landing files into a warehouse in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from balancete.session import tune_parallelism, set_defaults
from balancete.sources import files
from balancete.sources.scratch import short_lived_copies
from balancete.sources.tables import Table
from balancete.sources.warehouse import Warehouse

# Maximum input bytes per shuffle task in a micro-batch. A micro-batch always includes at least one file.
BYTES_PER_TASK = 16 << 20

# The partition name that Spark and Hive use for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Without a watermark, state never expires, so it must be stored on disk rather than on the heap. Changelog
# checkpointing stays disabled: with it, Spark 4.1 can fail every retry of a task that was killed while writing state.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Recursively read the Parquet files under ``location`` as a stream with the table's schema.

    Files are read in place regardless of their count or directory layout, and a restart picks up all new files.
    """
    tune_parallelism(spark, files.get_folder_size(spark, location))
    reader = spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=BYTES_PER_TASK
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
        # Disabling partition discovery decouples the checkpoint from the path, so a replay can switch to live input.
        recursiveFileLookup=True,
    )
    stream_df = reader.parquet(location)
    root = urlsplit(files.to_qualified_uri(spark, location)).path
    relative_path = substring_index(col("_metadata.file_path"), root, -1)
    filled_columns = {
        name: coalesce(
            name, _extract_partition_value(relative_path, name).cast(data_type)
        )
        for name, data_type in stream_df.dtypes
    }
    return stream_df.withColumns(filled_columns)


def _extract_partition_value(path: Column, column: str) -> Column:
    """Decode the double percent-encoded ``column=value`` partition value in a file URI, or return null if absent."""
    value = substring_index(substring_index(path, f"/{column}=", -1), "/", 1)
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return when(
        path.contains(f"/{column}=") & ~path.contains(f"/{column}={_NULL_PARTITION}/"),
        value,
    )


def read_table_stream(
    warehouse: Warehouse, table: Table, landing: str | None = None
) -> DataFrame:
    """Read the table as a stream from the ``landing`` directory, defaulting to its source location."""
    return read_landing_stream(
        warehouse.spark, landing or warehouse.source_location(table), table
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and retries the unfinished batch on restart.

    With an ``interval`` such as ``"5 minutes"``, it runs indefinitely. Otherwise it processes available data and stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with short_lived_copies(warehouse.spark):
            process_batch(batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{warehouse.output}/checkpoints/{name}")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )

    # A query copies the session config when it starts, so these settings can be unset afterwards.
    applied_keys = set_defaults(stream_df.sparkSession, _STATE_SETTINGS)
    try:
        return writer.start()
    finally:
        for key in applied_keys:
            stream_df.sparkSession.conf.unset(key)
