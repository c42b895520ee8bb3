"""Exact robust statistics for groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from balancete.operators.relational import (
    null_safe_join,
    union,
    with_exclusive_running_sum,
)
from balancete.sources.scratch import materialize

# Prevents floating-point error from discarding a value that lies exactly on a clipping bound.
_BOUND_EPSILON = 1e-12


def _value_counts(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*key, column)
        .agg(count("*").alias("n_equal"))
    )


def _with_count_below(counts: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Add ``n_below`` to the output of ``_value_counts``. Blocks widen away from zero to keep their number small."""
    return with_exclusive_running_sum(
        counts,
        key,
        column,
        expr(f"floor(asinh({column}) * 1024)"),
        "n_equal",
        "n_below",
    )


def exact_medians(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` of each group's non-null values.

    Spark's built-in exact median collects a group's values in one task. This instead counts each distinct value,
    accumulates the counts in narrow blocks of the value range, and keeps only the one or two middle values.
    """
    counts = _value_counts(df, key, column)
    group_sizes = counts.groupBy(*key).agg(F.sum("n_equal").alias("n_values"))
    ranked = null_safe_join(
        _with_count_below(counts, key, column), group_sizes, key, "inner"
    )
    middle_values = ranked.filter(
        "n_values BETWEEN 2 * n_below AND 2 * (n_below + n_equal)"
    )
    return middle_values.groupBy(*key, "n_values").agg(avg(column).alias("median"))


def with_global_rank(df: DataFrame, score_column: str) -> DataFrame:
    """Add each row's global rank as ``place``, with 1 for the highest score. Ties share a rank."""
    negated = df.withColumn("_flipped", -col(score_column))
    ranked = _with_count_below(_value_counts(negated, [], "_flipped"), [], "_flipped")
    return null_safe_join(
        negated, ranked.selectExpr("_flipped", "n_below + 1 AS place"), ["_flipped"]
    ).drop("_flipped")


def clip_outliers(
    df: DataFrame, key: Sequence[str], column: str, n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip each group until convergence, dropping values over ``n_sigma`` standard deviations from the mean.

    Returns ``n_values``, ``n_kept``, ``n_clips`` and the ``mean`` and ``deviation`` of the retained values. Each
    iteration is one aggregation over the groups that have not yet converged.
    """
    values = materialize(
        df.selectExpr(*key, f"{column} AS value").filter("value IS NOT NULL"), "values"
    )
    margin = f"deviation * {n_sigma + _BOUND_EPSILON}d"

    def compute_clipped_stats(bounded: DataFrame, n_clips: int) -> DataFrame:
        clipped = bounded.withColumn(
            "kept", expr("if(value < low OR value > high, NULL, value)")
        )
        moments = clipped.groupBy(*key, "low", "high").agg(
            expr("count(value) AS n_values"),
            expr("count(kept) AS n_kept"),
            expr("min(kept) AS smallest"),
            expr("max(kept) AS largest"),
            expr("if(min(kept) = max(kept), min(kept), avg(kept)) AS mean"),
            expr("if(min(kept) = max(kept), 0d, stddev_pop(kept)) AS deviation"),
        )
        # The bounds only tighten, so a discarded value stays excluded.
        tightened = moments.selectExpr(
            "* EXCEPT (low, high)",
            f"greatest(low, mean - {margin}) AS low",
            f"least(high, mean + {margin}) AS high",
        )
        stats = tightened.selectExpr(
            "*", f"{n_clips} AS n_clips", "smallest < low OR largest > high AS open"
        )
        return materialize(stats, "moments")

    iterations = [
        compute_clipped_stats(
            values.selectExpr("*", "double(NULL) AS low", "double(NULL) AS high"), 0
        )
    ]
    while not (
        bounds := iterations[-1].filter("open").select(*key, "low", "high")
    ).isEmpty():
        iterations.append(
            compute_clipped_stats(
                null_safe_join(values, bounds, key, "inner"), len(iterations)
            )
        )
    return (
        union(*iterations)
        .filter("NOT open")
        .select(*key, "n_values", "n_kept", "n_clips", "mean", "deviation")
    )
