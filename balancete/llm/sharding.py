"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. Adding an
n-th shard moves about 1/n of the rows, all of them into the new shard.

Keys may have any type that Spark can hash, and null is a valid key. Rows with the same key get the same shard but
distinct slots. Text does not affect the shard unless it is the key. Empty input produces no rows and no shard
directories.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when, xxhash64

from balancete.llm.columns import unique_column_name
from balancete.llm.partitioning import (
    join_lookup_adaptive,
    draw_to_bucket,
    seeded_draw,
    get_shuffle_partitions,
)
from balancete.shipping import ship_package
from balancete.sources.scratch import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)
# Each block offset row holds three numbers, so a broadcast of this size is only tens of megabytes.
_MAX_BROADCAST_BLOCKS = 1_000_000


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key.

    Each key jumps forward until its next jump would be out of range, which takes about ln(num_shards) iterations.
    """
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        next_shards = np.floor(
            (shard_ids[active] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        )
        in_range = next_shards < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a zero-based shard column without a shuffle."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(df.sparkSession)

    @arrow_udf("int")
    def compute_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return df.withColumn(name, compute_shard(xxhash64(key)))


def assign_slots(
    documents: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the document's zero-based position within its shard in a seeded order.

    The order is derived from ``doc_id``, falling back to ``text`` when the id is null. Each shard is split into blocks
    that are counted first and then numbered independently, so no task has to process a whole shard, all documents
    with a hot key or all documents with a null id.
    """
    block_col = unique_column_name(documents, "block")
    offset_col = unique_column_name(documents, "first_slot")
    # Nulls do not affect the hash, so when every row has an id the same blocks can be counted without reading text.
    is_null_id = col("doc_id").isNull()
    fallback_key = (
        lit(None)
        if documents.filter(is_null_id).isEmpty()
        else when(is_null_id, col("text"))
    )
    sort_key = seeded_draw(seed, "doc_id", fallback_key)
    blocks_per_shard = -(-8 * get_shuffle_partitions(documents) // max(num_shards, 1))
    sharded = with_shard(documents, num_shards, key).withColumn(
        block_col, draw_to_bucket(sort_key, blocks_per_shard)
    )

    preceding_blocks = (
        Window.partitionBy("shard")
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = sharded.groupBy("shard", block_col).count()
    offsets = counts.select(
        "shard",
        block_col,
        coalesce(F.sum("count").over(preceding_blocks), lit(0)).alias(offset_col),
    )
    sharded = join_lookup_adaptive(
        sharded,
        materialize(offsets, "first-slots"),
        ["shard", block_col],
        sort_key,
        _MAX_BROADCAST_BLOCKS,
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", block_col).orderBy(sort_key, "doc_id", "text")
    )
    return sharded.withColumn("slot", col(offset_col) + row_number - 1).drop(
        block_col, offset_col
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Write the documents with their slots as Parquet under ``path/shard=N``, and return the written table."""
    sharded = assign_slots(documents, num_shards, key, seed)
    sharded.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    return with_shard(
        with_shard(df, num_shards, key), new_num_shards, key, "new_shard"
    ).filter("shard != new_shard")
