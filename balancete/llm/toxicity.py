"""Toxicity scoring with k-nearest neighbours (k-NN) over labelled examples, using TF-IDF cosine similarity.

Abusive language is usually a few words in a long text, so similarity over all terms mostly reflects topic. The
vocabulary is therefore limited to terms associated with the toxic label, and all other words map to a single
out-of-vocabulary (OOV) term. Cosine similarity then compares the presence and density of discriminative terms. A
block-max index finds the exact nearest neighbours. Their votes are weighted by inverse distance and converted to a
probability with Platt scaling (Platt, 1999), fitted on the examples' leave-one-out votes.

A null text or one without words has no neighbours and scores the same as a text with no toxic neighbours. Texts are not
truncated. Examples with identical vectors share neighbour slots proportionally; other ties are broken by vector sort
order. Null labels and ids are ignored. A text or id with multiple labels is deduplicated and treated as toxic if any
label is toxic. With no examples, every score is 0. Duplicate documents get identical results, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, log, when

from balancete.llm.batches import (
    SLICE_SIZE,
    map_batches,
    get_value_lengths,
    slice_by_size,
    with_computed_columns,
)
from balancete.llm.block_max import BlockMaxIndex, SparseVector
from balancete.llm.columns import text_or_empty
from balancete.llm.partitioning import seeded_draw
from balancete.llm.terms import count_terms, document_frequencies
from balancete.sources.scratch import materialize

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_SIGNIFICANCE = 10.83
# Minimum ratio of a term's frequency in toxic examples to its frequency in clean examples.
_MIN_LIFT = 8
# Added to every cosine distance so that an exact match gets the largest weight without taking the entire vote.
_DISTANCE_FLOOR = 0.05

_SCORE_FIELDS = (
    "score double, predicted int, cues array<string>, "
    "evidence array<struct<example_id: bigint, cosine: double, toxic_share: double, weight: double>>"
)


@dataclass(frozen=True)
class TermWeights:
    """The vocabulary and its inverse document frequencies. The last ``idf`` entry is for the OOV term."""

    vocabulary: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> list[SparseVector]:
        """Return an L2-normalized TF-IDF vector for each text, using sublinear term frequencies."""
        text_indices, terms, counts = count_terms(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return [
            SparseVector(terms[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model over distinct example vectors, each with its minimum example id and clean/toxic label counts."""

    terms: TermWeights
    index: BlockMaxIndex
    example_ids: np.ndarray
    label_counts: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def judge(self, vector: SparseVector) -> tuple[float, int, list[str], list[tuple]]:
        """Return the score, predicted label, matched vocabulary terms and voting neighbours for a vector."""
        indices, cosines = self.index.nearest(vector, self.neighbours)
        toxic_rates, weights = _compute_neighbour_votes(
            self.label_counts[indices], cosines, self.neighbours
        )
        score = float(_sigmoid(self.slope * (toxic_rates @ weights) + self.intercept))
        vocabulary = self.terms.vocabulary
        cues = [
            vocabulary[term].as_py() for term in vector.terms if term < len(vocabulary)
        ]
        evidence = zip(
            *(
                field[weights > 0].tolist()
                for field in (self.example_ids[indices], cosines, toxic_rates, weights)
            )
        )
        return score, int(score >= 0.5), cues, list(evidence)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least 0.5), ``cues`` and ``evidence``, using only the text.

    ``cues`` lists the vocabulary terms found in the text. ``evidence`` lists the voting examples, nearest first.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Sequence:
        vectors = broadcast_model.value.terms.vectors(texts)
        keys = [vector.key() for vector in vectors]
        predictions = {
            key: broadcast_model.value.judge(vector)
            for key, vector in dict(zip(keys, vectors)).items()
        }
        return list(zip(*(predictions[key] for key in keys)))

    return with_computed_columns(documents, text_or_empty(), _SCORE_FIELDS, score_batch)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 9,
    max_examples: int = 30_000,
    max_terms: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a seeded sample of at most ``max_examples`` documents. This limit and ``max_terms`` bound the size of
    the model, which is broadcast. Document frequencies are computed over all documents.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = materialize(
        _sample(texts, labels, max_examples, seed), "toxicity-examples"
    )
    vocabulary = _select_discriminative_terms(examples, max_terms)
    vectorizer = TermWeights(vocabulary, _compute_idf(texts, vocabulary))

    schema = "terms array<bigint>, weights array<double>"
    table = with_computed_columns(
        examples, col("text"), schema, lambda batch: zip(*vectorizer.vectors(batch))
    ).drop("text")
    table = table.toArrow().sort_by("doc_id")
    vectors = list(
        map(SparseVector, table["terms"].to_numpy(), table["weights"].to_numpy())
    )
    keys = np.array([vector.key() for vector in vectors], object)
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    label_counts = np.bincount(
        2 * group_ids + table["toxic"].to_numpy(), minlength=2 * len(first_indices)
    ).reshape(-1, 2)
    unique_vectors = [vectors[i] for i in first_indices]

    index = BlockMaxIndex(unique_vectors, len(vocabulary) + 1)
    model = ToxicityModel(
        vectorizer,
        index,
        table["doc_id"].to_numpy()[first_indices],
        label_counts,
        n_neighbours,
    )
    return _calibrate_model(model, unique_vectors) if unique_vectors else model


def _sample(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    binary_labels = binary_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = binary_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        seeded_draw(seed, "doc_id"), "doc_id"
    ).limit(max_examples)
    grouped_by_text = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    return grouped_by_text.agg(
        F.min("doc_id").cast("bigint").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the terms that meet the lift and significance thresholds for the toxic label, most significant first."""
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    if n_toxic in (0, n_examples):
        return pa.array([], pa.string())

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for span in slice_by_size(get_value_lengths(batch["text"]), 2 * SLICE_SIZE):
                yield from document_frequencies(
                    batch["text"][span], batch["toxic"][span].to_numpy() == 1
                )

    def g_test_component(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    partial_counts = map_batches(
        examples.select("text", "toxic"),
        "term string, texts int, toxic int",
        count_frequencies,
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_with_term = col("texts")
    toxic_freq = col("toxic")
    toxic_rate = n_toxic / n_examples
    clean_freq = n_with_term - toxic_freq
    n_without_term = n_examples - n_with_term
    g_statistic = (
        g_test_component(toxic_freq, n_with_term * toxic_rate)
        + g_test_component(clean_freq, n_with_term * (1 - toxic_rate))
        + g_test_component(n_toxic - toxic_freq, n_without_term * toxic_rate)
        + g_test_component(
            n_examples - n_toxic - clean_freq, n_without_term * (1 - toxic_rate)
        )
    )
    high_lift = counts.filter(
        toxic_freq / n_toxic >= _MIN_LIFT * clean_freq / (n_examples - n_toxic)
    )
    top_terms = (
        high_lift.filter(g_statistic >= _MIN_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF weights. Each task emits its document frequency per term, followed by its document count."""
    size = len(vocabulary) + 2

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for span in slice_by_size(get_value_lengths(batch["text"]), SLICE_SIZE):
                counts += np.bincount(
                    count_terms(batch["text"][span], vocabulary)[1], minlength=size
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        texts.select("text"), "term bigint, texts bigint", count_frequencies
    )
    frequencies = np.zeros(size)
    for term, total in partial_counts.groupBy("term").sum("texts").collect():
        frequencies[term] = total
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _compute_neighbour_votes(
    label_counts: np.ndarray, cosines: np.ndarray, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's fraction of toxic examples and normalized vote weight. Inputs must be nearest first."""
    example_counts = label_counts.sum(axis=1)
    vote_counts = np.minimum(
        np.maximum(n_neighbours - (np.cumsum(example_counts) - example_counts), 0),
        example_counts,
    )
    weights = vote_counts / (1 - cosines + _DISTANCE_FLOOR)
    return label_counts[:, 1] / np.maximum(example_counts, 1), weights / (
        weights.sum() or 1
    )


def _calibrate_model(
    model: ToxicityModel, vectors: Sequence[SparseVector]
) -> ToxicityModel:
    """Fit the Platt scaling slope and intercept on the examples' leave-one-out votes."""
    samples = []
    for i, vector in enumerate(vectors):
        indices, cosines = model.index.nearest(vector, model.neighbours + 1)
        for label in np.flatnonzero(model.label_counts[i]):
            leave_one_out_counts = model.label_counts[indices]
            leave_one_out_counts[indices == i, label] -= 1
            toxic_rates, weights = _compute_neighbour_votes(
                leave_one_out_counts, cosines, model.neighbours
            )
            samples.append((toxic_rates @ weights, label, model.label_counts[i, label]))
    votes, labels, sample_weights = np.array(samples).T

    n_clean, n_toxic = model.label_counts.sum(axis=0)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(30):
        probs = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T @ (inputs * (sample_weights * probs * (1 - probs))[:, None])
            + ridge
        )
        coefficients += np.linalg.solve(
            hessian,
            inputs.T @ (sample_weights * (targets - probs)) - ridge @ coefficients,
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
