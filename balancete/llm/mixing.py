"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

The budget is allocated by weight. A source that would be repeated more than ``max_epochs`` times is capped, and its
excess is redistributed among the other sources until every target is feasible. Each document is then repeated once per
whole epoch of its source. For the fractional epoch, documents are sampled in seeded order until the target is reached,
so the error is at most half a document, regardless of document count or size skew.

Null and empty texts have size 0 and are repeated like any other document. Sources with a total size of 0 or without a
positive weight contribute no rows. A null source is treated as its own group. Duplicate rows are all counted, and rows
with the same ``doc_id`` get the same number of copies. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)

from balancete.llm.columns import text_or_empty, split_words
from balancete.llm.partitioning import (
    join_lookup,
    join_lookup_adaptive,
    draw_to_bucket,
    seeded_draw,
    get_shuffle_partitions,
)
from balancete.operators.relational import with_exclusive_running_sum
from balancete.sources.scratch import materialize


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the target source weights.

    ``weights`` has ``source`` and ``weight`` columns. ``budget`` is the output size as a multiple of the input word count.
    """
    plan = plan_mixture(
        with_size_and_draw(documents, seed), weights, budget, max_epochs
    )
    packed = documents.select("doc_id", "text", "source", struct("*").alias("document"))
    return with_copy_counts(with_size_and_draw(packed, seed), plan).select(
        inline(array_repeat("document", col("copies")))
    )


def with_size_and_draw(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add the word count ``size`` and the sort key ``draw``, a seeded hash of ``doc_id`` (or ``text`` if the ID is null)."""
    draw = seeded_draw(seed, "doc_id", when(col("doc_id").isNull(), col("text")))
    return documents.withColumns(
        {"size": size(split_words(text_or_empty())).cast("bigint"), "draw": draw}
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sort_key = struct(col("source").isNull().alias("unnamed"), "source")
    sources = materialize(documents.select("source").distinct(), "sources").withColumn(
        "order", sort_key
    )
    ranges = sources.repartitionByRange("order").withColumns(
        {"range": spark_partition_id(), "one": lit(1)}
    )
    ranked = with_exclusive_running_sum(
        materialize(ranges, "source-ranges"), [], "order", col("range"), "one", "rank"
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mixture(
    document_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with ``source_size``, ``weight``, ``target``, ``whole_epochs`` and ``last_draw``.

    Documents with ``draw <= last_draw`` get ``whole_epochs + 1`` copies. Multiple weights for a source are summed.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    draws = materialize(
        document_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size")),
        "draws",
    )
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_lookup(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = materialize(
        weighted.withColumn("weight", expr("greatest(nanvl(weight, 0D), 0D)")),
        "source-sizes",
    )

    words_per_weight = _solve_words_per_weight(sources, budget, max_epochs)
    targets = sources.withColumn(
        "target",
        least(col("weight") * words_per_weight, col("source_size") * float(max_epochs)),
    )
    targets = targets.withColumn(
        "whole_epochs", expr("int(nvl(floor(try_divide(target, source_size)), 0))")
    )
    return materialize(
        join_lookup(targets, _find_cutoff_draws(draws, targets), ["source"]), "mixture"
    )


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and add ``copies``, the number of times it appears in the mixture."""
    joined = join_lookup_adaptive(documents, plan, ["source"], "draw")
    return joined.withColumn(
        "copies", expr("whole_epochs + if(draw <= last_draw, 1, 0)")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Solve for the words per unit of weight of uncapped sources. Every iteration but the last caps more sources."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _find_cutoff_draws(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Find, per source, the largest draw among documents whose midpoint falls within the fractional epoch."""
    bucket = draw_to_bucket(col("draw"), get_shuffle_partitions(draws))
    cumulative = with_exclusive_running_sum(
        draws, ["source"], "draw", bucket, "size", "words_before"
    )
    remainders = targets.selectExpr(
        "source", "target - whole_epochs * source_size AS remainder"
    )
    sampled = join_lookup_adaptive(cumulative, remainders, ["source"], "draw").filter(
        "words_before + size / 2 < remainder"
    )
    return sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
