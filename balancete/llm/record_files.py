"""Read and write files of concatenated records, with a Parquet index of their byte ranges.

Each task streams its records to one file in the output directory and emits ``file``, ``offset`` and ``length`` per
record. A file is renamed to its final name, unique to the task attempt, only once it is complete. Spark commits the
index, so it references exactly one attempt per partition: executor loss or speculative execution cannot corrupt the
dataset.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from balancete.llm.batches import map_batches, sizes_to_offsets, slice_by_size
from balancete.llm.partitioning import get_shuffle_partitions
from balancete.sources import files

# Reading through a gap of up to this many bytes is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
# Size limit for a single read request and for the records a task buffers at once.
MAX_READ_BYTES = 4 << 20

Serializer = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[list[bytes], Sequence]]
]


def write_records(
    df: DataFrame,
    directory: str,
    suffix: str,
    index_schema: str,
    serialize: Serializer,
    header: bytes = b"",
) -> DataFrame:
    """Write one file per non-empty partition and return the index. The directory must not already contain an index.

    ``serialize`` yields serialized records together with one array per field in ``index_schema``.
    """
    spark = df.sparkSession
    uri = files.to_qualified_uri(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_system, path = _resolve_file_system(uri)
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():07d}-{task.taskAttemptId()}{suffix}"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/_{file_name}.open", compression=None
        ) as stream:
            stream.write(header)
            for records, columns in serialize(chain([first_batch], batches)):
                offsets = stream.tell() + sizes_to_offsets(
                    [len(record) for record in records]
                )
                stream.write(b"".join(records))
                yield *columns, [file_name] * len(records), offsets[:-1], np.diff(
                    offsets
                )
        file_system.move(f"{path}/_{file_name}.open", f"{path}/{file_name}")

    index = map_batches(
        df,
        f"{index_schema}, file string, offset bigint, length bigint",
        write_partition,
    )
    index.write.parquet(f"{directory}/index")
    return read_index(spark, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the Parquet index for a directory of record files."""
    return spark.read.parquet(f"{directory}/index")


def read_records(
    index: DataFrame,
    directory: str,
    schema: str,
    parse: Callable[[list[bytes]], Sequence],
    order_by: Sequence[Column | str] = ("file", "offset"),
) -> DataFrame:
    """Read the records listed in ``index``, sorted by ``order_by``, fetching only their byte ranges and small gaps.

    ``parse`` returns one array per field in ``schema``. The ``file`` and ``offset`` columns are appended.
    """
    uri = files.to_qualified_uri(index.sparkSession, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        file_system, path = _resolve_file_system(uri)
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), MAX_READ_BYTES):
                byte_ranges = batch[row_slice]
                yield *parse(
                    _read_byte_ranges(file_system, path, byte_ranges)
                ), byte_ranges["file"], byte_ranges["offset"]

    byte_ranges = index.select("file", "offset", "length").repartitionByRange(
        get_shuffle_partitions(index), *order_by
    )
    return map_batches(
        byte_ranges.sortWithinPartitions(*order_by),
        f"{schema}, file string, offset bigint",
        read_partition,
    )


def coalesce_ranges(starts: Sequence[int], ends: Sequence[int]) -> Iterator[slice]:
    """Coalesce sorted byte ranges, yielding one slice of the input per read request."""
    group_start = 0
    for i in range(1, len(starts)):
        if (
            starts[i] - ends[i - 1] > MAX_GAP_BYTES
            or ends[i] - starts[group_start] > MAX_READ_BYTES
        ):
            yield slice(group_start, i)
            group_start = i
    if starts:
        yield slice(group_start, len(starts))


def _read_byte_ranges(
    file_system: FileSystem, path: str, byte_ranges: pa.RecordBatch
) -> list[bytes]:
    """Read each byte range and return the contents in input order."""
    file_names = byte_ranges["file"].dictionary_encode()
    offsets = byte_ranges["offset"].to_numpy()
    lengths = byte_ranges["length"].to_numpy()
    records = [b""] * len(byte_ranges)
    for file_id, file_name in enumerate(file_names.dictionary.to_pylist()):
        rows = np.flatnonzero(file_names.indices.to_numpy() == file_id)
        rows = rows[np.argsort(offsets[rows])]
        starts = offsets[rows].tolist()
        ends = (offsets[rows] + lengths[rows]).tolist()
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_ranges(starts, ends):
                base_offset = starts[group.start]
                content = file.read_at(ends[group.stop - 1] - base_offset, base_offset)
                for row, start, end in zip(rows[group], starts[group], ends[group]):
                    records[row] = content[start - base_offset : end - base_offset]
    return records


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
