"""Skew-resistant relational operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

# Number of independent shards for id generation, which spreads row numbering evenly across tasks.
ID_LANES = 1 << 16
ID_SHARD = "_lane"

ROWS_PER_SALT = 1000
LOOKUP_SALTS = 1024

# Groups with more rows than this are treated as skewed and split across tasks.
CROWDED_GROUP_ROWS = 20_000


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles few rows.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {n}")


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Nulls rank lowest."""
    return earliest_per_key(df, key, [desc(column) for column in order_by])


def apply_clustered(
    df: DataFrame,
    cluster_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` after one shuffle on ``cluster_by``. Every key it uses must include those columns.

    Co-located similar rows compress far better in this shuffle and downstream. Skewed groups are distributed
    across tasks by the full key instead; there are few of them, so their keys are broadcast.
    """
    group_sizes = df.groupBy(*cluster_by).agg(count("*").alias("_size"))
    skewed_keys = broadcast(
        group_sizes.filter(col("_size") > CROWDED_GROUP_ROWS).select(*cluster_by)
    )
    clustered = null_safe_join(df, skewed_keys, cluster_by, "left_anti").repartition(
        *cluster_by
    )
    return union(
        transform(clustered),
        transform(null_safe_join(df, skewed_keys, cluster_by, "left_semi")),
    )


def latest_per_key_clustered(
    df: DataFrame,
    cluster_by: Sequence[str],
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply ``latest_per_key`` with the result clustered on ``cluster_by``, a subset of the key."""
    return apply_clustered(
        df, cluster_by, lambda subset: latest_per_key(subset, key, order_by)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, keeping one copy of the join key columns.

    A null-safe join never reuses the partitioning of an upstream aggregate. This lets adaptive execution split a
    hot key across tasks, so also use it to join rows back to their own per-key totals.
    """
    aliases = {column: f"_other_{column}" for column in key}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def left_join_salting_nulls(
    left: DataFrame, right: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join, salting null keys with a hash of ``salt_by`` to avoid skew. Null keys never match."""
    salted = left.withColumn("_spread", when(col(key).isNull(), xxhash64(salt_by)))
    return null_safe_join(
        salted, right.withColumn("_spread", lit(None).cast("bigint")), [key, "_spread"]
    ).drop("_spread")


def salted_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Run a left ``null_safe_join``, salted with a hash of ``salt_by`` to spread each key across tasks.

    Right rows are replicated only to the salts their key has on the left, so a rare key costs nothing extra.
    """
    salted = left.withColumn("_salt", pmod(xxhash64(*salt_by), lit(LOOKUP_SALTS)))
    replicated = null_safe_join(
        salted.select(*key, "_salt").distinct(), right, key, "inner"
    )
    return null_safe_join(salted, replicated, [*key, "_salt"]).drop("_salt")


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], key_count_column: str
) -> DataFrame:
    """Inner join with salting for keys that are skewed on both sides, where even small inputs can be expensive.

    Both sides must have ``key_count_column``, with the same value for every row of a key. A key's left rows are split
    into one salt bucket per ``ROWS_PER_SALT``, and its right rows are replicated to every bucket.
    """
    n_salts = F.expr(f"{key_count_column} div {ROWS_PER_SALT} + 1")
    salted = left.withColumn("_salt", pmod(xxhash64(*left.columns), n_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        key_count_column
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"]).drop("_salt")


def union(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, explode(array(expr)))


def greatest_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id in use, or 0, as a scalar subquery."""
    return df.selectExpr(f"greatest(max({id_column}), 0)").scalar()


def with_new_ids(
    df: DataFrame,
    key: Sequence[str],
    id_column: str,
    last_id: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Assign unique ids above ``last_id`` to distinct rows, deterministically and regardless of partitioning.

    Rows are sharded by a hash of their key, and shard ``n`` owns the id offsets equal to ``n`` modulo ``ID_LANES``.
    Unlike a plain hash these ids cannot collide, and unlike a global row number they need no global sort. A few rows
    may share a key if they differ in ``tiebreakers``; their ids then increase with those columns.
    """
    return (
        with_id_shard(df, key)
        .withColumn(id_column, next_id([*key, *tiebreakers], last_id))
        .drop(ID_SHARD)
    )


def with_id_shard(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the ``ID_SHARD`` column, a hash bucket of the key."""
    return df.withColumn(ID_SHARD, pmod(xxhash64(*key), lit(ID_LANES)))


def next_id(
    order_by: Sequence[str], last_id: int, needs_id: Column | None = None
) -> Column:
    """Return the next id above ``last_id`` in a row's ``ID_SHARD``.

    If ``needs_id`` is given, only rows that satisfy it consume an id.
    """
    window = (
        Window.partitionBy(ID_SHARD)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    index_in_shard = (count("*") if needs_id is None else count_if(needs_id)).over(
        window
    ) - 1
    return index_in_shard * ID_LANES + col(ID_SHARD) + (last_id + 1)


def with_exclusive_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    block: Column,
    value_column: str,
    name: str,
) -> DataFrame:
    """Add the running sum of ``value_column`` per key, sorted by ``order_by`` and excluding the current row.

    ``block`` splits the sort order into ranges and must be non-decreasing in ``order_by``. Rows are summed within
    their block and only block totals are summed across the key, so no task processes a whole key.
    """

    def sum_preceding(
        column: str, partition_by: Sequence[str], sort_column: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(sort_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    block_key = [*key, "_block"]
    with_block = df.withColumn("_block", block)
    block_totals = with_block.groupBy(*block_key).agg(
        F.sum(value_column).alias("_total")
    )
    offsets = block_totals.select(
        *block_key, sum_preceding("_total", key, "_block").alias("_offset")
    )
    local_sums = with_block.withColumn(
        name, sum_preceding(value_column, block_key, order_by)
    )
    return (
        null_safe_join(local_sums, offsets, block_key)
        .withColumn(name, F.expr(f"{name} + _offset"))
        .drop("_block", "_offset")
    )
