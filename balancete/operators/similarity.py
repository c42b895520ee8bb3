"""An exact Jaccard set-similarity self-join that compares only a small fraction of all pairs.

Candidates come from prefix and position filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008) and pass a bitmap filter (Sandes et al., "Bitmap Filter", 2017) before their sets are compared.
None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from balancete.functions.labels import jaccard
from balancete.operators.relational import null_safe_join, salted_inner_join
from balancete.sources.scratch import materialize

# The filters use a slightly lower threshold, so that floating-point error cannot drop a pair exactly on the boundary.
_FILTER_EPSILON = 1e-9


def find_similar_sets(
    sets: DataFrame,
    key: Sequence[str],
    name_column: str,
    tokens_column: str,
    threshold: float,
) -> DataFrame:
    """Find all unique pairs of different sets with the same ``key`` and a similarity of at least ``threshold``.

    ``sets`` has one row per ``key`` and ``name_column``, with an array of distinct tokens in ``tokens_column``. The
    result has the key columns, ``name_a``, ``name_b`` and ``similarity``.
    """
    filter_threshold = threshold - _FILTER_EPSILON
    ordered_sets = materialize(
        _order_tokens_by_frequency(sets, key, name_column, tokens_column), "token-sets"
    )
    # Minimum overlap of a matching pair, as a fraction of the sum of its two set sizes.
    min_overlap = filter_threshold / (1 + filter_threshold)
    probe_prefixes = _explode_prefix_tokens(ordered_sets, key, filter_threshold, "a")
    index_prefixes = _explode_prefix_tokens(ordered_sets, key, 2 * min_overlap, "b")
    candidates = salted_inner_join(
        probe_prefixes, index_prefixes, [*key, "token"], "frequency"
    ).filter(
        f"""(size_b, name_b) < (size_a, name_a)
            AND least(size_a - pos_a, size_b - pos_b) >= {min_overlap}d * (size_a + size_b)
            AND bit_count(bitmap_a ^ bitmap_b) <= {1 - 2 * min_overlap}d * (size_a + size_b)"""
    )
    scored = candidates.withColumn(
        "similarity", jaccard(col("tokens_a"), col("tokens_b"))
    )
    return (
        scored.filter(col("similarity") >= threshold)
        .select(*key, "name_a", "name_b", "similarity")
        .distinct()
    )


def _order_tokens_by_frequency(
    sets: DataFrame, key: Sequence[str], name_column: str, tokens_column: str
) -> DataFrame:
    """Hash each set's tokens, sort them by ascending frequency within the key, and build the set's bitmap."""
    tokens = sets.selectExpr(
        *key,
        f"{name_column} AS name",
        f"explode(transform({tokens_column}, each -> xxhash64(each))) AS token",
    )
    frequencies = tokens.groupBy(*key, "token").agg(count("*").alias("frequency"))
    return (
        null_safe_join(tokens, frequencies, [*key, "token"], "inner")
        .groupBy(*key, "name")
        .agg(
            expr("sort_array(collect_list(struct(frequency, token))) AS entries"),
            expr("bit_xor(shiftleft(1L, int(pmod(token, 64)))) AS bitmap"),
        )
    )


def _explode_prefix_tokens(
    ordered_sets: DataFrame, key: Sequence[str], overlap_ratio: float, suffix: str
) -> DataFrame:
    """Explode each set's prefix, sized so that any set containing ``overlap_ratio`` of it shares a prefix token."""
    prefix_length = f"size(entries) - int(ceil({overlap_ratio}d * size(entries))) + 1"
    return ordered_sets.selectExpr(
        "*", f"posexplode(slice(entries, 1, {prefix_length})) AS (pos, entry)"
    ).selectExpr(
        *key,
        "entry.token",
        "entry.frequency",
        f"name AS name_{suffix}",
        f"pos AS pos_{suffix}",
        f"size(entries) AS size_{suffix}",
        f"bitmap AS bitmap_{suffix}",
        f"entries.token AS tokens_{suffix}",
    )
