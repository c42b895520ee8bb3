"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018), stored in flat arrays.

Node IDs are assigned from the top layer down, so every layer is a prefix of the nodes, node 0 is the entry point, and
a layer's adjacency lists form a 2D array of node IDs padded with -1. Searches and insertions are batched so that the
inner loops are vectorized in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NO_NEIGHBOUR = -1
_QUERY_BATCH_SIZE = 512
_SELECTION_BATCH_SIZE = 64


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph for approximate nearest neighbour search.

    ``layer_sizes`` holds the node count per layer, bottom first, and ``neighbours`` the concatenated adjacency lists.
    A node has up to ``links`` neighbours in the upper layers and twice as many in the bottom layer.
    """

    vectors: np.ndarray
    links: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, links: int, beam_width: int, rng: np.random.Generator
    ) -> HnswGraph:
        """Build the graph. ``vectors`` must be in random order because the first ones form the upper layers."""
        levels = np.sort(rng.geometric(1 - 1 / links, len(vectors)) - 1)[::-1]
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        graph = cls(
            vectors,
            links,
            layer_sizes,
            np.full(
                (layer_sizes.sum() + layer_sizes[0]) * links, _NO_NEIGHBOUR, np.int32
            ),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            level = levels[num_inserted]
            end = min(
                2 * num_inserted, num_inserted + _QUERY_BATCH_SIZE, layer_sizes[level]
            )
            graph._insert(np.arange(num_inserted, end), level, beam_width)
            num_inserted = end
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of a layer's adjacency lists, with one row per node."""
        widths = np.where(
            np.arange(len(self.layer_sizes)) == 0, 2 * self.links, self.links
        )
        start = (self.layer_sizes * widths)[:level].sum()
        return self.neighbours[
            start : start + self.layer_sizes[level] * widths[level]
        ].reshape(-1, widths[level])

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` nodes per query, nearest first and padded with -1, and their squared distances."""
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            nearest = self._entry(batch)
            for level in reversed(range(len(self.layer_sizes))):
                nearest = self._search_layer(
                    level,
                    batch,
                    *nearest,
                    beam_width if level == 0 else min(beam_width, self.links),
                )
            results.append(nearest)
        nodes, distances = zip(*results)
        return np.concatenate(nodes), np.concatenate(distances)

    def _entry(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(queries), 1), np.int32)
        return nodes, self._distances(queries, nodes)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute squared distances from each query to its row of nodes, using infinity for padding."""
        is_node = nodes != _NO_NEIGHBOUR
        differences = self.vectors.take(nodes[is_node], axis=0)
        differences -= np.repeat(queries, is_node.sum(axis=1), axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[is_node] = np.einsum("ij,ij->i", differences, differences)
        return distances

    def _search_layer(
        self,
        level: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search from sorted entry nodes, expanding each query's nearest unexpanded node until none remain."""
        layer = self.layer(level)
        padding = [(0, 0), (0, max(0, beam_width - nodes.shape[1]))]
        nodes = np.pad(nodes[:, :beam_width], padding, constant_values=_NO_NEIGHBOUR)
        distances = np.pad(distances[:, :beam_width], padding, constant_values=np.inf)
        in_frontier = nodes != _NO_NEIGHBOUR
        # Padding entries (-1) index the extra last column, so they never mark a real node as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)

        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            nearest_idx = in_frontier[active].argmax(axis=1)
            in_frontier[active, nearest_idx] = False
            neighbours = layer[nodes[active, nearest_idx]]
            neighbours[visited[active[:, None], neighbours]] = _NO_NEIGHBOUR
            visited[active[:, None], neighbours] = True
            distances[active], nodes[active], in_frontier[active] = _select_k_smallest(
                beam_width,
                np.hstack(
                    [distances[active], self._distances(queries[active], neighbours)]
                ),
                np.hstack([nodes[active], neighbours]),
                np.hstack([in_frontier[active], neighbours != _NO_NEIGHBOUR]),
            )
        return nodes, distances

    def _insert(self, new_nodes: np.ndarray, top_level: int, beam_width: int) -> None:
        """Link a batch of nodes to the existing graph and, since a search cannot reach them yet, to each other."""
        points = self.vectors[new_nodes]
        batch_distances = _pairwise_squared_distances(points[None])[0]
        np.fill_diagonal(batch_distances, np.inf)
        batch_neighbours = new_nodes[
            np.argsort(batch_distances, axis=1)[
                :, : min(self.links, len(new_nodes) - 1)
            ]
        ]

        nearest = self._entry(points)
        for level in reversed(range(len(self.layer_sizes))):
            nearest = self._search_layer(
                level, points, *nearest, beam_width if level <= top_level else 1
            )
            if level <= top_level:
                selected = self._select(
                    new_nodes, np.hstack([nearest[0], batch_neighbours]), self.links
                )
                self.layer(level)[new_nodes, : selected.shape[1]] = selected
                self._link_back(
                    self.layer(level),
                    np.repeat(new_nodes, selected.shape[1]),
                    selected.ravel(),
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning any neighbour list that exceeds the maximum degree."""
        is_new = (targets != _NO_NEIGHBOUR) & ~(layer[targets] == sources[:, None]).any(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        max_degree = layer.shape[1]
        batch_ids, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), self.links
        )
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            base_nodes, row_indices = np.unique(targets[in_batch], return_inverse=True)
            new_neighbours = np.full((len(base_nodes), self.links), _NO_NEIGHBOUR)
            new_neighbours[row_indices, slots[in_batch]] = sources[in_batch]
            candidates = -np.sort(
                -np.hstack([layer[base_nodes], new_neighbours]), axis=1
            )
            needs_pruning = candidates[:, max_degree] != _NO_NEIGHBOUR
            layer[base_nodes[~needs_pruning]] = candidates[~needs_pruning, :max_degree]
            layer[base_nodes[needs_pruning]] = self._select(
                base_nodes[needs_pruning], candidates[needs_pruning], max_degree
            )

    def _select(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select up to ``k`` neighbours for each base node using the HNSW diversity heuristic.

        Prefer candidates that are closer to the base node than to any selected neighbour, then fill with the nearest
        pruned candidates. The preferred candidates lie in different directions, which keeps clusters connected.
        """
        selected = np.empty((len(base_nodes), min(k, candidates.shape[1])), np.int32)
        for start in range(0, len(base_nodes), _SELECTION_BATCH_SIZE):
            batch = slice(start, start + _SELECTION_BATCH_SIZE)
            distances = self._distances(
                self.vectors[base_nodes[batch]], candidates[batch]
            )
            distances, nodes = _select_k_smallest(
                candidates.shape[1], distances, candidates[batch]
            )
            occludes = (
                _pairwise_squared_distances(self.vectors[nodes]) < distances[:, None, :]
            )
            is_pruned = nodes == _NO_NEIGHBOUR
            for i in range(nodes.shape[1] - 1):
                is_pruned[:, i + 1 :] |= (
                    occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
                )
            selected[batch] = _select_k_smallest(k, is_pruned, nodes)[1]
        return selected


def _select_k_smallest(
    k: int, keys: np.ndarray, *value_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the ``k`` smallest keys per row in ascending order, and the corresponding entries of ``value_arrays``."""
    order = (
        np.argsort(keys, axis=1, kind="stable")[:, :k]
        + keys.shape[1] * np.arange(len(keys))[:, None]
    )
    return [values.take(order) for values in (keys, *value_arrays)]


def _pairwise_squared_distances(point_sets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances within each set of points."""
    dot_products = point_sets @ point_sets.transpose(0, 2, 1)
    squared_norms = np.diagonal(dot_products, axis1=1, axis2=2)
    return squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
