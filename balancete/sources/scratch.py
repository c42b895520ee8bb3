"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss.

Each application creates its own subdirectory, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from balancete.session import tune_parallelism
from balancete.sources import files

_ONE_PARTITION_BYTES = 64 << 10

_application_folders: dict[tuple[str, str], str] = {}
_scoped_locations: ContextVar[list[str]] = ContextVar("short_lived")


def _remove_at_exit(spark: SparkSession, new_dir: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, new_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="balancete-")
    _remove_at_exit(spark, checkpoint_dir)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        app_dir = f"{checkpoint_dir}/balancete-{uuid.uuid4().hex}"
        _remove_at_exit(spark, app_dir)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is valid for the lifetime of the application."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch Parquet files and reading it back.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    Those matter when an aggregate is joined back to its large input: a small aggregate can be broadcast, so the input
    is not shuffled. A result of a few kilobytes is coalesced to one partition to avoid shuffling it as well.
    """
    spark = df.sparkSession
    location = scratch_location(spark, prefix)
    _scoped_locations.get([]).append(location)
    df.write.options(**files.PARQUET_OPTIONS).parquet(location)
    size_bytes = files.get_folder_size(spark, location)
    tune_parallelism(spark, size_bytes)
    materialized_df = spark.read.schema(df.schema).parquet(location)
    return (
        materialized_df.coalesce(1)
        if size_bytes <= _ONE_PARTITION_BYTES
        else materialized_df
    )


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote in this block, so streams do not accumulate scratch data."""
    locations: list[str] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            file_system, path = files.resolve_hadoop_path(spark, location)
            file_system.delete(path, True)
