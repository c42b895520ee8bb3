"""Test HNSW vector search against brute-force search."""

import math

import numpy as np
import pytest

from balancete.llm.hnsw import HnswGraph
from balancete.llm.vector_search import build_index, search_index
from balancete.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def build_and_search_index(embeddings_df, queries_df, k=10, **options):
    return search_index(
        materialize(build_index(embeddings_df, **options), "index"),
        queries_df,
        k,
        block_size=25,
    )


def test_recall_with_noise_tight_clusters_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 48))
    clustered = centres[rng.integers(8, size=2000)] + rng.normal(0, 0.01, (2000, 48))
    vectors = np.vstack(
        [rng.normal(size=(2000, 48)), clustered, np.tile(centres[0], (2000, 1))]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(np.float64)
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    results = build_and_search_index(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), shard_size=3000
    ).collect()

    hits = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        hits += len({row.vec_id for row in query_results} & set(expected_ids))
    assert hits / len(results) >= 0.95


def test_graph_layers_shrink_and_have_no_self_loops_or_duplicate_edges():
    rng = np.random.default_rng(3)
    graph = HnswGraph.build(rng.normal(size=(1500, 8)), 6, 32, rng)
    assert (
        graph.layer_sizes[0] == 1500
        and len(graph.layer_sizes) >= 3
        and 200 < graph.layer_sizes[1] < 300
    )
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level)):
            neighbours = row[row >= 0].tolist()
            assert (
                node not in neighbours
                and len(set(neighbours)) == len(neighbours)
                and all(neighbour < size for neighbour in neighbours)
            )
            assert neighbours or size == 1


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_embeddings = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 0]),
        (2, [1, 0]),
        (5, [1, 2]),
        (4, [1, -2]),
    ]
    rows += [(6, [1, 0, 0]), (None, [1, 0])]
    embeddings_df = make_df(
        spark, EMBEDDING_SCHEMA, rows + list(enumerate(invalid_embeddings, 10))
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, ["score", "rank", "query_id", "block", "shard"]
    )
    assert_rows(
        build_and_search_index(
            embeddings_df,
            embeddings_df.filter("vec_id NOT BETWEEN 2 AND 5"),
            shard_size=3,
        ),
        [(1, 1, 2, 0), (1, 2, 3, 0), (1, 3, 4, 2), (1, 4, 5, 2)],
    )


def test_empty_index_or_queries_return_no_rows(spark):
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, [(1, [1.0]), (2, [2.0])])
    empty_df = make_df(spark, EMBEDDING_SCHEMA, [])
    assert (
        build_and_search_index(empty_df, embeddings_df).isEmpty()
        and build_and_search_index(embeddings_df, empty_df).isEmpty()
    )
