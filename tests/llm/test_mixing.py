"""Tests for source mixing: water-filling against an exact-arithmetic reference, and document resampling."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from balancete.llm import mixing, partitioning
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

WEIGHT_SCHEMA = "source string, weight double"


def reference_water_filling(sizes, weights, budget, max_epochs):
    """Clamp sources to their caps and redistribute the remaining budget until no source exceeds its cap."""
    clamped = {}
    while True:
        remaining_budget = Fraction(budget) * sum(sizes.values()) - sum(
            clamped.values()
        )
        active_weights = {
            source: weights[source] for source in sizes if source not in clamped
        }
        shares = {
            source: remaining_budget * weight / (sum(active_weights.values()) or 1)
            for source, weight in active_weights.items()
        }
        newly_clamped = {
            source: max_epochs * sizes[source]
            for source in active_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_clamped:
            return clamped | shares
        clamped |= newly_clamped


@pytest.mark.parametrize("budget, broadcast_rows", [(0.3, 100), (1.5, 0), (3, 100)])
def test_targets_match_reference_and_are_met_within_half_a_document(
    spark, monkeypatch, budget, broadcast_rows
):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    weights = {"hot": 1, "small": 9, "middle": 4, "unwanted": 0, None: 2, "blank": 5}
    sources = rng.choices(list(weights)[:5], [10, 1, 4, 2, 3], k=300)
    rows = [
        (n, generate_text(rng, rng.randrange(80)), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (300 + n, text, None, "middle") for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "", None, "blank")]
    sizes = Counter({source: 0 for source in weights})
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))

    sized_df = mixing.with_size_and_draw(make_df(spark, DOCUMENT_SCHEMA, rows))
    plan = mixing.plan_mixture(
        sized_df, make_df(spark, WEIGHT_SCHEMA, weights.items()), budget, 2
    )
    mixed_df = mixing.with_copy_counts(sized_df, plan)
    assert not uses_python_udf(mixed_df)
    targets = reference_water_filling(sizes, weights, budget, 2)
    sampled_sizes = Counter()
    for row in mixed_df.collect():
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and 0 <= row.copies <= 2
        )
        sampled_sizes[row.source] += row.size * row.copies
    assert all(abs(sampled_sizes[source] - targets[source]) <= 40 for source in weights)


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [(n, "a b c", None, "web") for n in range(100)]
    )
    weights = make_df(spark, WEIGHT_SCHEMA, [("web", 1.0)])
    baseline = collect_sorted(mixing.mix_sources(documents, weights, 1.5), "doc_id")
    assert len(baseline) == 150 and len(set(baseline)) == 100
    assert (
        collect_sorted(
            mixing.mix_sources(documents.repartition(3), weights, 1.5), "doc_id"
        )
        == baseline
    )
    assert (
        collect_sorted(mixing.mix_sources(documents, weights, 1.5, seed=1), "doc_id")
        != baseline
    )


def test_preserves_duplicate_rows_long_texts_and_conflicting_columns(spark):
    rows = [(1, "a", None, "web")] * 2 + [
        (None, "b " * 200_000, None, "web"),
        (2, "c", None, "no weight"),
    ]
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        ["size", "draw", "copies", "weight", "document"],
    )
    mixed_df = mixing.mix_sources(
        documents, make_df(spark, WEIGHT_SCHEMA, [("web", 1.0)]), budget=9, max_epochs=2
    )
    assert mixed_df.columns == documents.columns
    assert collect_sorted(mixed_df) == sorted(
        collect_sorted(documents.filter("source = 'web'")) * 2, key=repr
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    documents = make_df(
        spark, DOCUMENT_SCHEMA, [(0, None, None, source) for source in sources * 2]
    )
    assert dict(collect_sorted(mixing.cyclic_weights(documents, (5, 2, 1)))) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_empty_input_returns_empty_mix(spark):
    documents = make_df(spark, DOCUMENT_SCHEMA, [])
    assert mixing.mix_sources(
        documents, mixing.cyclic_weights(documents, [1])
    ).isEmpty()
