"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011).

Vectors get sequential IDs, and consecutive IDs form blocks. Each term's posting list is split into one run per block,
and each run stores its maximum weight. These maxima give an upper bound on the score of any vector in a block. Blocks
are scored in descending order of upper bound, and those that cannot reach the current k-th best score are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from balancete.llm.batches import expand_ranges


class SparseVector(NamedTuple):
    """A sparse vector stored as ascending term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray

    def key(self) -> bytes:
        """Return a key that matches only for equal vectors. Sorting by it groups vectors with a common term prefix."""
        return self.terms.astype(">u4").tobytes() + self.weights.tobytes()


class BlockMaxIndex:
    """An inverted index over sparse vectors, with posting lists stored as flat arrays."""

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 64
    ) -> None:
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        order = np.argsort(terms, kind="stable")
        self._owners = vector_ids[order]
        self._weights = np.concatenate([[], *(vector.weights for vector in vectors)])[
            order
        ]

        self._block_count = len(vectors) // block_size + 1
        run_keys, run_starts = np.unique(
            terms[order] * self._block_count + self._owners // block_size,
            return_index=True,
        )
        run_terms, self._run_blocks = np.divmod(run_keys, self._block_count)
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._run_starts = np.append(run_starts, len(order))
        self._first_runs = np.searchsorted(run_terms, np.arange(term_count + 1))

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and dot products of the top ``k`` vectors sharing a query term. Break ties by lowest ID."""
        runs, term_indices = expand_ranges(
            self._first_runs[query.terms], self._first_runs[query.terms + 1]
        )
        blocks = self._run_blocks[runs]
        query_weights = query.weights[term_indices]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._block_count
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            block_mask = np.zeros(self._block_count, bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            candidate_ids, candidate_scores = self._score(
                runs[run_mask], query_weights[run_mask]
            )
            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate([scores, candidate_scores])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, posting_runs = expand_ranges(
            self._run_starts[runs], self._run_starts[runs + 1]
        )
        scores = np.bincount(
            self._owners[postings],
            query_weights[posting_runs] * self._weights[postings],
        )
        vector_ids = np.flatnonzero(scores > 0)
        return vector_ids, scores[vector_ids]
