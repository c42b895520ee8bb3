"""Test the block-max index against brute force and toxicity scoring on held-out texts. All insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from balancete.llm import terms, toxicity
from balancete.llm.block_max import BlockMaxIndex, SparseVector
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int"


def sparse(row):
    return SparseVector(np.flatnonzero(row), row[row > 0])


def make_synthetic_text(rng, is_toxic):
    words = generate_text(rng, rng.randrange(30, 300)).split()
    for _ in range(is_toxic * (len(words) // 50 + 1)):
        insult = rng.choice(
            ["Blarg!", "snork", "grobnik" + "".join(rng.choices("xyzw", k=4))]
        )
        words[rng.randrange(len(words))] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(13)
    return make_documents_df(
        spark, [make_synthetic_text(rng, doc_id % 7 == 0) for doc_id in range(700)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (-1, 1),
    ]
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(corpus, ["toxic"]),
        make_df(spark, LABEL_SCHEMA, labels),
    )


@pytest.mark.parametrize("count", [1, 9, 5000])
def test_index_returns_exact_top_k_with_stable_tie_breaking(count):
    rng = np.random.default_rng(1)
    # Small integer weights make sums exact and ties frequent.
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) * 1.0
        for n in (900, 60)
    )
    index = BlockMaxIndex(list(map(sparse, vectors)), 30, block_size=8)
    for query in queries:
        dot_products = vectors @ query
        expected_ids = sorted(
            np.flatnonzero(dot_products), key=lambda vector_id: -dot_products[vector_id]
        )[:count]
        actual_ids, scores = index.nearest(sparse(query), count)
        assert (
            actual_ids.tolist() == expected_ids
            and scores.tolist() == dot_products[expected_ids].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [sparse(np.array([weight])) for weight in np.linspace(0.1, 1, 6400)], 1
    )
    scored_runs, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda runs, factors: scored_runs.extend(runs) or original_score(runs, factors),
    )
    assert (
        index.nearest(sparse(np.ones(1)), 3)[0].tolist() == [6399, 6398, 6397]
        and len(scored_runs) == 4
    )


def test_terms_are_lowercase_words_and_their_prefixes():
    texts = pa.array(["", "Ärger, ärger—ÄRGERN a1", "!?", "är"])
    frequencies = Counter()
    for batch_terms, doc_counts, _ in terms.document_frequencies(
        texts, np.zeros(4, bool)
    ):
        frequencies.update(dict(zip(batch_terms.to_pylist(), doc_counts)))
    assert frequencies == dict.fromkeys(
        ["ärger", "ärgern", "a1", "är", "ärg*", "ärge*", "ärger*"], 1
    )
    term_counts = terms.count_terms(texts, pa.array(["ärger", "ärg*"]))
    assert list(zip(*term_counts)) == [(1, 0, 2), (1, 1, 3), (1, 2, 1), (3, 2, 1)]


def test_classifies_held_out_texts_with_calibrated_scores_and_evidence(corpus, model):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(
            corpus.filter("doc_id >= 500"), ["score", "Predicted"]
        ),
        model,
    )
    rows = scored_df.collect()
    assert [row.predicted for row in rows] == [int(row.doc_id % 7 == 0) for row in rows]
    assert np.mean([(row.score - row.predicted) ** 2 for row in rows]) < 0.01
    for row in rows:
        assert (
            sum(vote.weight for vote in row.evidence) == pytest.approx(1)
            and row.evidence[0].example_id < 500
        )
        assert not row.predicted or (
            row.evidence[0].example_id % 7 == 0
            and {"blarg", "snork", "gro*"} & {*row.cues}
        )


def test_scores_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 700_000),
        "snork blarg",
        "snork blarg",
    ]
    rows = (
        toxicity.score_toxicity(make_documents_df(spark, texts), model)
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in rows] == [0] * (len(texts) - 2) + [1, 1]
    assert (
        rows[0].evidence == []
        and 0 <= rows[0].score == rows[1].score
        and rows[-1].score == rows[-2].score
    )


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_fits_with_no_labels_or_a_single_class(spark, labels, predicted):
    documents_df = make_documents_df(spark, ["a", "b", "c"])
    fitted_model = toxicity.fit_toxicity_model(
        documents_df, make_df(spark, LABEL_SCHEMA, labels)
    )
    assert (
        collect_sorted(toxicity.score_toxicity(documents_df, fitted_model), "predicted")
        == [(predicted,)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert toxicity.score_toxicity(
        empty_df,
        toxicity.fit_toxicity_model(empty_df, make_df(spark, LABEL_SCHEMA, [])),
    ).isEmpty()
