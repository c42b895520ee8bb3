"""Helpers for running NumPy and Arrow code over a column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.llm.columns import with_struct_fields
from balancete.session import set_defaults
from balancete.shipping import ship_package

SLICE_SIZE = 2 << 20

# The JVM and Python hold several copies of each batch and its results. Spark's default limit assumes small rows.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "5m"}


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the half-open ranges, and the index of the range each position belongs to."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
        range_indices,
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a string array from offsets and data bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    fields: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``fields``. ``compute`` maps a slice of ``input_col`` to one array per field.

    Only ``input_col`` is serialized to Python; the other columns stay in the JVM. Sets a small byte limit for Arrow
    batches unless the session already configures one.
    """
    set_defaults(df.sparkSession, _BATCH_SETTINGS)
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_batch(values: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_by_size(get_value_lengths(values), slice_size):
            results.append(
                pa.record_batch(
                    list(compute(values[row_slice])), arrow_schema
                ).to_struct_array()
            )
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return with_struct_fields(df, compute_batch(input_col))


def map_batches(
    df: DataFrame,
    fields: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches. Each result it yields must hold one array per field."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in compute(batches):
            yield pa.record_batch(list(result), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(compute_partition, schema)
