"""Versioned Parquet tables that support safe updates without a table format.

Parquet files are immutable, so each write creates a new version directory that is visible only once committed::

    <source>/<table>.parquet                      the source table, if any
    <output>/<table>/000001-changes/bucket=N      a delta of upserted rows
    <output>/<table>/000002-whole/bucket=N        a full snapshot, which supersedes all earlier versions

An interrupted run therefore leaves the previous version readable, and a daily run writes only its changes. Tables that
are read a few companies or URLs at a time are partitioned into buckets, so those reads can prune the other buckets.
Files are never deleted; versions before the latest snapshot can be expired. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, greatest, lit, rank

from balancete.operators.relational import latest_per_key, null_safe_join, union
from balancete.session import tune_parallelism
from balancete.sources import files
from balancete.sources.scratch import scratch_location
from balancete.sources.tables import Table

# Deltas slow down reads. The next upsert compacts them into a snapshot once their count exceeds FEW_CHANGE_FOLDERS and
# their size reaches MAX_CHANGE_RATIO of the base snapshot, or once their count exceeds MAX_CHANGE_FOLDERS.
FEW_CHANGE_FOLDERS = 8
MAX_CHANGE_FOLDERS = 500
MAX_CHANGE_RATIO = 0.25

# A row's shard (``_lane``) is a hash of the ``bucketed_by`` column. Each bucket holds a set of shards, sorted to enable
# Parquet data skipping. The bucket count is set per version and scales with the cluster that writes it.
NUM_SHARDS = 4096
MIN_BUCKETS = 8
TASKS_PER_BUCKET = 8

_SNAPSHOT = "whole"
_CHANGES = "changes"
_SUMMARY_FILE = "_summary.json"


@dataclass
class _TableVersion:
    """A committed table version. Version 0 refers to the source table."""

    version: int
    location: str
    buckets: int | None = None
    greatest_ids: Mapping[str, int] | None = None


@dataclass
class BucketFilter:
    """A single column of ``bucketed_by`` values used for bucket pruning. Its shards are computed lazily and cached."""

    values: DataFrame

    @cached_property
    def lanes(self) -> list[int]:
        return self.values.agg(collect_set(_lane(*self.values.columns))).first()[0]


class Warehouse:
    """Versioned tables under ``output``, overlaid on a read-only ``source`` directory of ``<table>.parquet`` datasets.

    If ``output`` is omitted, writes go to a new scratch location.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self._output = output and output.rstrip("/")
        self._choosing_output = threading.Lock()
        self._finished: dict[str, _TableVersion] = {}
        self._open_commit: str | None = None

    @property
    def output(self) -> str:
        """The output directory. The scratch fallback is allocated lazily, so reads do not require one."""
        with self._choosing_output:
            if self._output is None:
                self._output = scratch_location(self.spark, "output")
        return self._output

    def source_location(self, table: Table) -> str:
        """Return the table's path in the source directory."""
        return f"{self.source}/{table.name}.parquet"

    def version(self, table: Table) -> int:
        """Return the table's latest committed version number, or 0 if there is none."""
        return max(
            (table_version.version for table_version in self._folders(table)), default=0
        )

    def is_written(self, table: Table) -> bool:
        """Return whether the table has a committed version under ``output``."""
        return self.version(table) > 0

    def read(self, table: Table, within: DataFrame | None = None) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame.

        If ``within`` is given, only matching rows are returned; its columns must be immutable for each key. Buckets are
        pruned if it includes the table's ``bucketed_by`` column.
        """
        can_prune = within is not None and table.bucketed_by in within.columns
        return self._read(
            table,
            BucketFilter(within.select(table.bucketed_by)) if can_prune else None,
            within,
        )

    def read_around(self, table: Table, bucket_filter: BucketFilter) -> DataFrame:
        """Read the current rows matching the filter, plus extra, possibly stale rows that callers must drop by join."""
        return self._read(table, bucket_filter, None)

    def read_children(
        self,
        table: Table,
        parents: DataFrame,
        bucket_filter: BucketFilter | None = None,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current child rows of ``parents``. Callers must join to ``parents`` to drop unrelated rows.

        Changes are merged per parent key, so the merge shares one shuffle with that join. So do the rows appended from
        ``extra_df``, which have a parent key but no key of their own, and may have additional columns.
        """
        versions = self._folders(table)
        shards = _get_selected_shards(bucket_filter, versions)
        base_df = self._scan(table.schema, versions[:1], shards)
        if extra_df is not None:
            base_df = base_df.unionByName(extra_df, allowMissingColumns=True)
        if len(versions) <= 1:
            return base_df
        changes_df = self._scan(
            f"{table.schema}, _version int, _removed boolean", versions[1:], shards
        )
        parent_key = list(table.parent.key)
        # A semi join would be pushed down to both sides of the union, whose partitions Spark 4.1 then fails to align.
        history_df = base_df.unionByName(changes_df, allowMissingColumns=True).join(
            parents.select(parent_key).distinct(), parent_key
        )
        latest_version = F.max("_version").over(
            Window.partitionBy(*parent_key, *table.key)
        )
        current_df = history_df.withColumn("_newest", latest_version).filter(
            "_version <=> _newest AND _removed IS NOT true"
        )
        return current_df.select(base_df.columns)

    def _read(
        self, table: Table, bucket_filter: BucketFilter | None, within: DataFrame | None
    ) -> DataFrame:
        versions = self._folders(table)
        shards = _get_selected_shards(bucket_filter, versions)

        def scan_filtered(
            schema: str, versions_to_scan: Sequence[_TableVersion]
        ) -> DataFrame:
            df = self._scan(schema, versions_to_scan, shards)
            if within is None:
                return df
            return null_safe_join(
                df,
                within,
                [column for column in within.columns if column in table.columns],
                "left_semi",
            )

        base_df = scan_filtered(table.schema, versions[:1])
        if len(versions) <= 1:
            return base_df
        changes_df = scan_filtered(
            f"{table.schema}, _version int, _removed boolean", versions[1:]
        )
        return _apply_changes(table, base_df, changes_df, overlapping=len(versions) > 2)

    def changed_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the rows written after ``version``, or ``None`` if a full snapshot has been written since."""
        newer_versions = [
            table_version
            for table_version in self._folders(table)
            if table_version.version > version
        ]
        return (
            None
            if newer_versions and newer_versions[0].location.endswith(_SNAPSHOT)
            else self._scan(table.schema, newer_versions)
        )

    def greatest_id(self, table: Table, id_column: str) -> int:
        """Return the high-water mark of one of the table's ``ids``, or 0. It is stored in each version's metadata."""
        return self._greatest_ids(table)[id_column]

    def start_empty(self, table: Table) -> None:
        """Initialize the table with an empty snapshot that hides the source rows, unless it has been written before."""
        if not self.is_written(table):
            location = f"{self.output}/{table.name}/{self._next_version(table):06d}-{_SNAPSHOT}"
            metadata = {
                "buckets": MIN_BUCKETS,
                "greatest_ids": dict.fromkeys(table.ids, 0),
            }
            files.write_bytes(
                self.spark, f"{location}/{_SUMMARY_FILE}", json.dumps(metadata).encode()
            )
            files.write_bytes(self.spark, f"{location}/_SUCCESS", b"")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(
            table,
            self._placed(table, df, table.columns),
            self._next_version(table),
            _SNAPSHOT,
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table. Their keys must not already exist."""
        if self._takes_changes(table):
            self.upsert(table, df)
        else:
            self.replace(
                table, self.read(table).unionByName(df.selectExpr(*table.columns))
            )

    def upsert(
        self, table: Table, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same key. The operation is idempotent.

        Existing rows whose keys are in ``clear`` are deleted even if ``df`` has no replacement for them.
        """
        if not self._folders(table):
            self.replace(table, df)
            return
        version = self._next_version(table)
        changes_df = self._placed(
            table, df, [*table.columns, f"{version} AS _version", "false AS _removed"]
        )
        if clear is not None:
            key_columns = [
                *table.key,
                *(table.parent.key if table.parent and table.bucketed_by else ()),
            ]
            tombstones_df = self._placed(
                table,
                clear,
                [*key_columns, f"{version} AS _version", "true AS _removed"],
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if self._takes_changes(table):
            self._write(table, changes_df, version, _CHANGES)
        else:
            self.replace(
                table,
                _apply_changes(table, self.read(table), changes_df, overlapping=False),
            )

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit the block's writes atomically if it exits without an error. Each table may be written at most once."""
        commit_marker = self._open_commit = f"commits/{uuid.uuid4().hex}"
        try:
            yield
        finally:
            self._open_commit = None
        files.write_bytes(self.spark, f"{self.output}/{commit_marker}", b"")

    def _takes_changes(self, table: Table) -> bool:
        """Return whether the next upsert can write a delta instead of a full snapshot."""
        versions = self._folders(table)
        # A snapshot of a landed table would hide source data that arrives later.
        if table.landed:
            return True
        if table.always_whole or not 0 < len(versions) <= MAX_CHANGE_FOLDERS:
            return False
        if len(versions) <= FEW_CHANGE_FOLDERS:
            return True
        base_size, *delta_sizes = (
            files.get_folder_size(self.spark, table_version.location)
            for table_version in versions
        )
        return sum(delta_sizes) < MAX_CHANGE_RATIO * base_size

    def _scan(
        self,
        schema: str,
        versions: Sequence[_TableVersion],
        shards: Sequence[int] | None = None,
    ) -> DataFrame:
        can_prune = shards is not None and all(
            table_version.buckets for table_version in versions
        )
        if can_prune:
            locations = [
                location
                for table_version in versions
                for location in self._bucket_locations(table_version, shards)
            ]
        else:
            locations = [table_version.location for table_version in versions]
        if not locations:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        tune_parallelism(
            self.spark,
            sum(files.get_folder_size(self.spark, location) for location in locations),
        )
        reader = self.spark.read.option("recursiveFileLookup", versions[0].version > 0)
        if not can_prune:
            return reader.schema(schema).parquet(*locations)
        return (
            reader.schema(f"{schema}, _lane int")
            .parquet(*locations)
            .filter(_in_list_sql("_lane", shards))
            .drop("_lane")
        )

    def _bucket_locations(
        self, table_version: _TableVersion, shards: Sequence[int]
    ) -> list[str]:
        bucket_dirs = {f"bucket={shard % table_version.buckets}" for shard in shards}
        return [
            f"{table_version.location}/{name}"
            for name in files.list_names(self.spark, table_version.location)
            if name in bucket_dirs
        ]

    def _placed(self, table: Table, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns``, adding the ``_lane`` shard column if the table is bucketed."""
        if not table.bucketed_by:
            return df.selectExpr(*columns)
        if table.bucketed_by not in df.columns:
            df = null_safe_join(
                df,
                self.read(table.parent).select(*table.parent.key, table.bucketed_by),
                table.parent.key,
            )
        return df.withColumn("_lane", _lane(table.bucketed_by)).selectExpr(
            *columns, "_lane"
        )

    def _write(self, table: Table, df: DataFrame, version: int, kind: str) -> None:
        location = f"{self.output}/{table.name}/{version:06d}-{kind}"
        metadata, observation = {}, Observation()
        if table.bucketed_by:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            metadata["buckets"] = min(
                max(shuffle_partitions // TASKS_PER_BUCKET, MIN_BUCKETS), NUM_SHARDS
            )
            df = df.withColumn("bucket", col("_lane") % metadata["buckets"])
            # Rebalance so that a bucket skewed by one company is split across tasks.
            df = df.hint("rebalance", "bucket").sortWithinPartitions("bucket", "_lane")
        # An upstream system appends to landed tables, so stored high-water marks would go stale.
        track_max_ids = table.ids and not table.landed
        if track_max_ids:
            previous_max_ids = self._greatest_ids(table)
            df = df.observe(
                observation,
                *(
                    greatest(F.max(column), lit(previous_max_ids[column])).alias(column)
                    for column in table.ids
                ),
            )

        writer = df.write.options(**files.PARQUET_OPTIONS)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", not self._open_commit
        )
        writer.partitionBy(["bucket"] if table.bucketed_by else []).parquet(location)
        if track_max_ids:
            metadata["greatest_ids"] = observation.get
        if self._open_commit:
            metadata["commit"] = self._open_commit
        if metadata:
            files.write_bytes(
                self.spark, f"{location}/{_SUMMARY_FILE}", json.dumps(metadata).encode()
            )

    def _greatest_ids(self, table: Table) -> Mapping[str, int]:
        versions = self._folders(table)
        if not versions:
            return dict.fromkeys(table.ids, 0)
        if versions[-1].greatest_ids is None:
            df = union(
                self._scan(table.schema, versions[:1]),
                self._scan(table.schema, versions[1:]),
            )
            max_ids_df = df.selectExpr(
                *(f"greatest(max({column}), 0) AS {column}" for column in table.ids)
            )
            versions[-1].greatest_ids = max_ids_df.first().asDict()
        return versions[-1].greatest_ids

    def _versions(self, table: Table) -> list[tuple[int, str]]:
        """List the number and location of every table version, committed or not, oldest first."""
        if self._output is None:
            return []
        table_dir = f"{self._output}/{table.name}"
        names = [
            name
            for name in files.list_names(self.spark, table_dir)
            if name.endswith((_SNAPSHOT, _CHANGES))
        ]
        return sorted(
            (int(name.partition("-")[0]), f"{table_dir}/{name}") for name in names
        )

    def _next_version(self, table: Table) -> int:
        return max((version for version, _ in self._versions(table)), default=0) + 1

    def _if_finished(self, version: int, location: str) -> _TableVersion | None:
        """Return the version if its ``_SUCCESS`` or transaction commit marker exists, otherwise ``None``.

        A version with no metadata file is read without bucket pruning.
        """
        if location not in self._finished:
            metadata = json.loads(
                files.read_bytes(self.spark, f"{location}/{_SUMMARY_FILE}") or "{}"
            )
            commit_marker = (
                f"{self._output}/{metadata.pop('commit')}"
                if "commit" in metadata
                else f"{location}/_SUCCESS"
            )
            if files.exists(self.spark, commit_marker):
                self._finished[location] = _TableVersion(version, location, **metadata)
        return self._finished.get(location)

    def _folders(self, table: Table) -> list[_TableVersion]:
        """Return the latest committed snapshot, or the source table if there is none, followed by later deltas."""
        versions = []
        for version, location in reversed(self._versions(table)):
            if table_version := self._if_finished(version, location):
                versions.insert(0, table_version)
                if location.endswith(_SNAPSHOT):
                    return versions
        location = self.source_location(table)
        if versions or table.landed or files.exists(self.spark, location):
            return [
                self._finished.setdefault(location, _TableVersion(0, location)),
                *versions,
            ]
        if not files.exists(self.spark, self.source):
            raise FileNotFoundError(f"there is no source folder {self.source}")
        return []


def _lane(column: str) -> Column:
    return expr(f"int(pmod(xxhash64(string({column})), {NUM_SHARDS}))")


def _get_selected_shards(
    bucket_filter: BucketFilter | None, versions: Sequence[_TableVersion]
) -> list[int] | None:
    return (
        bucket_filter.lanes
        if bucket_filter and any(table_version.buckets for table_version in versions)
        else None
    )


def _in_list_sql(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})"


def _apply_changes(
    table: Table, base_df: DataFrame, changes_df: DataFrame, overlapping: bool
) -> DataFrame:
    """Merge changes into the base rows. Set ``overlapping`` if they span several versions, which may share keys."""
    if table.precedence:
        return latest_per_key(
            union(base_df, changes_df.selectExpr(*table.columns)),
            table.key,
            table.precedence,
        )
    unchanged_df = null_safe_join(
        base_df, changes_df.select(*table.key), table.key, "left_anti"
    )
    if overlapping:
        version_window = Window.partitionBy(*table.key).orderBy(desc("_version"))
        changes_df = changes_df.withColumn("_age", rank().over(version_window)).filter(
            "_age = 1"
        )
    return union(
        unchanged_df, changes_df.filter("NOT _removed").selectExpr(*table.columns)
    )
