"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
logarithmically with component size, and no iteration increases the edge count. Neighbours are aggregated to their
minimum rather than collected, so a skewed key, such as a name shared by a third of the table, adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from balancete.operators.relational import null_safe_join, union
from balancete.sources.scratch import materialize


def find_connected_components(
    df: DataFrame, node_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Group nodes that are linked, directly or transitively, by equal values in the ``join_keys`` columns.

    Returns each node with its component's ``least_member`` and ``group_size``. Isolated nodes are omitted.
    """
    # Linking each node to the minimum node with the same key yields the same components as linking all pairs.
    min_nodes = df.groupBy(*join_keys).agg(F.min(node_col).alias("low"))
    initial_edges = (
        null_safe_join(df, min_nodes, join_keys, "inner")
        .selectExpr(f"{node_col} AS high", "low")
        .filter("high != low")
    )
    edges = contract_to_stars(initial_edges)

    sizes = edges.groupBy("low").agg(expr("count(*) + 1 AS group_size"))
    nodes = union(
        null_safe_join(edges, sizes, ["low"], "inner"),
        sizes.withColumn("high", col("low")),
    )
    return nodes.selectExpr(f"high AS {node_col}", "low AS least_member", "group_size")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges until each component is a star centred on its minimum node."""
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.selectExpr("high", "nvl(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    joined = null_safe_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
