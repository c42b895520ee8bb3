"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

The first pass finds candidate neighbours for each location along a Z-order curve. The distance to the k-th nearest
candidate bounds the search radius. The second pass searches that radius on a grid with cells of similar width, so
dense regions use fine cells and outliers use coarse ones. Points with identical coordinates are searched once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from balancete.operators.relational import (
    ROWS_PER_SALT,
    null_safe_join,
    salted_inner_join,
    top_n_per_key,
)
from balancete.sources.scratch import materialize

# Rows to scan in each direction along the Z-order curve. Affects only the search radius, never the result.
_Z_ORDER_WINDOW_RADIUS = 16

# Prevents floating-point error from excluding a neighbour that lies exactly on the radius.
_DISTANCE_TOLERANCE = 1e-9


def find_nearest_neighbours(
    points: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each point as ``place``, ``peer_id`` and ``distance``.

    Ties are broken by the lower id. Coordinates must be between -1 and 1.
    """
    points = materialize(points.select(id_column, *axes), "points")
    # Among duplicate points, only the k lowest ids can be neighbours. Keep one extra, as one may be the query point.
    locations = (
        top_n_per_key(points, axes, [id_column], k + 1)
        .groupBy(*axes)
        .agg(collect_list(id_column).alias("members"))
    )
    locations = materialize(_with_search_radius(locations, axes, k), "locations")

    candidates = _join_within_radius(locations, axes).selectExpr(
        *axes, "distance", "explode(members) AS peer_id"
    )
    top_candidates = (
        top_n_per_key(candidates, axes, ["distance", "peer_id"], k + 1)
        .groupBy(*axes)
        .agg(expr("sort_array(collect_list(struct(distance, peer_id))) AS shortlist"))
    )
    neighbours_sql = (
        f"slice(filter(shortlist, peer -> peer.peer_id != {id_column}), 1, {k})"
    )
    return (
        null_safe_join(points, top_candidates, axes, "inner")
        .selectExpr(id_column, f"posexplode({neighbours_sql}) AS (pos, peer)")
        .selectExpr(id_column, "pos + 1 AS place", "peer.peer_id", "peer.distance")
    )


def euclidean_distance_sql(other: str, axes: Sequence[str]) -> str:
    """Build SQL for the Euclidean distance between a row's point and the point in the struct column ``other``."""
    return f"sqrt({' + '.join(f'({axis} - {other}.{axis}) * ({axis} - {other}.{axis})' for axis in axes)})"


def _z_order_sql(axes: Sequence[str]) -> str:
    """Build SQL for a point's Z-order value by interleaving the leading bits of its coordinates."""
    bits_per_axis = 62 // len(axes)
    scale = (2**bits_per_axis - 1) / 2
    digit_sql = " + ".join(
        f"bit_get(bigint(({axis} + 1) * {scale}d), bit) * {2**i}"
        for i, axis in enumerate(axes)
    )
    return f"aggregate(sequence({bits_per_axis - 1}, 0), 0L, (z, bit) -> z * {2 ** len(axes)} + {digit_sql})"


def _with_search_radius(locations: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add a search ``radius`` that covers at least ``k`` other locations, and the corresponding grid ``level``."""
    partitioned = locations.withColumn(
        "z", expr(_z_order_sql(axes))
    ).repartitionByRange("z", *axes)
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("z", *axes)
        .rowsBetween(-_Z_ORDER_WINDOW_RADIUS, _Z_ORDER_WINDOW_RADIUS)
    )
    with_candidates = partitioned.withColumn(
        "stretch", spark_partition_id()
    ).withColumn("seen", collect_list(struct(*axes)).over(z_order_window))
    distances_sql = (
        f"sort_array(transform(seen, other -> {euclidean_distance_sql('other', axes)}))"
    )
    max_distance = 2 * len(axes) ** 0.5
    with_radius = with_candidates.selectExpr(
        *axes,
        "members",
        f"nvl(get({distances_sql}, {k}), {max_distance}d) + {_DISTANCE_TOLERANCE} AS radius",
    )
    return with_radius.withColumn("level", expr("int(ceil(log2(radius)))"))


def _join_within_radius(locations: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Join each location to all locations in its radius, including itself, with their ``members`` and ``distance``."""
    # Safe to collect: a level is the binary exponent of a radius, so there are a few dozen at most.
    levels = [row.level for row in locations.select("level").distinct().collect()]
    cell_columns = [f"cell_{axis}" for axis in axes]
    candidates = locations.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).selectExpr(
        "level",
        *(f"floor({axis} / pow(2, level)) AS cell_{axis}" for axis in axes),
        f"struct({', '.join(axes)}) AS other",
        "members",
    )
    query_points = locations.drop("members")
    for axis in axes:
        cell_range_sql = f"sequence(floor(({axis} - radius) / pow(2, level)), floor(({axis} + radius) / pow(2, level)))"
        query_points = query_points.selectExpr(
            "*", f"explode({cell_range_sql}) AS cell_{axis}"
        )
    # An outlier searches a coarse cell that may contain nearly all locations, so salt large cells to avoid skew.
    join_key = ["level", *cell_columns]
    cell_counts = candidates.groupBy(*join_key).agg(count("*").alias("crowd"))
    skewed_cells = materialize(
        cell_counts.filter(col("crowd") >= ROWS_PER_SALT), "crowds"
    )
    candidates, query_points = (
        null_safe_join(df, skewed_cells, join_key).fillna(0, ["crowd"])
        for df in (candidates, query_points)
    )
    pairs = salted_inner_join(candidates, query_points, join_key, "crowd")
    return pairs.withColumn(
        "distance", expr(euclidean_distance_sql("other", axes))
    ).filter("distance <= radius")
