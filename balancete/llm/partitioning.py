"""Join and ordering helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from balancete.llm.columns import unique_column_name, unpack

# Broadcast join threshold. A narrow table with this many rows takes a few megabytes.
BROADCAST_ROWS = 20_000

DRAW_RANGE = 1 << 62


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def seeded_draw(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a deterministic pseudorandom integer in ``[0, DRAW_RANGE)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 2)


def draw_to_bucket(draw: Column, num_buckets: int) -> Column:
    """Map a draw to one of ``num_buckets`` equal-width range buckets."""
    return call_function("div", draw, lit(DRAW_RANGE // num_buckets + 1))


def join_lookup(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per join key, using null-safe equality."""
    struct_name = unique_column_name(df, "match")
    packed_lookup = lookup.select(struct(*lookup.columns).alias(struct_name))
    joined = df.join(
        packed_lookup,
        [col(column).eqNullSafe(col(struct_name)[column]) for column in key],
        "left",
    )
    return unpack(
        joined, struct_name, [column for column in lookup.columns if column not in key]
    )


def join_lookup_salted(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Run ``join_lookup`` salted with a hash of ``salt_by`` to spread skewed keys across partitions.

    Lookup rows are replicated only for the salt values observed for their key, so rare keys add no overhead.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df)))
    )
    salted_lookup = join_lookup(salted.select(*key, salt_col).distinct(), lookup, key)
    return join_lookup(salted, salted_lookup, [*key, salt_col]).drop(salt_col)


def join_lookup_adaptive(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Broadcast join a small lookup table, or fall back to a salted join. ``lookup`` is counted, so materialize it first."""
    if lookup.count() <= (max_broadcast_rows or BROADCAST_ROWS):
        return join_lookup(df, broadcast(lookup), key)
    return join_lookup_salted(df, lookup, key, salt_by)
