"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

The points are unit vectors in random order, so each higher layer is simply a prefix of the one
below and point 0 is the entry point. Searches and insertions are vectorized over batches of points.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import (
    blocks,
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    runs,
)
from tallymark.llm.vectors import paired_dot_products

NO_NODE = -1

# Per-step memory limits: visited flags for (query, node) pairs, and gathered vector elements.
_MAX_VISITED_FLAGS = 2**21
_ELEMENTS_PER_BATCH = 2**22
_INSERT_BATCH_SIZE = 256


class HnswGraph(NamedTuple):
    """Indexed points and their layers, bottom first, each with one row of neighbours per point."""

    points: np.ndarray
    layers: list[np.ndarray]

    def beams(
        self, queries: np.ndarray, width: int, wide_layers: int = 1
    ) -> list[np.ndarray]:
        """Return each query's approximate nearest neighbours in each layer, bottom layer first.

        The search is greedy in the upper layers and keeps a beam of ``width`` points in the bottom
        ``wide_layers`` layers.
        """
        results = [np.zeros((len(queries), 1), np.int32)]
        for level in reversed(range(len(self.layers))):
            beam = width if level < wide_layers else 1
            results.append(
                _search_layer(
                    self.points, self.layers[level], queries, results[-1], beam
                )
            )
        return results[:0:-1]

    def within(
        self, queries: np.ndarray, min_score: float, width: int, self_join: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) pairs found with a similarity of at least ``min_score``.

        The range search starts from the beam's matches and follows edges in both directions while
        it keeps finding matches, so the beam width doesn't limit the result size. Set ``self_join``
        if the queries are the graph's own points, to also start from each query's node. A beam as
        wide as the graph makes the search exact.
        """
        size = len(self.points)
        offsets, adjacency = _undirected_adjacency(self.layers[0])
        for batch in blocks(len(queries), max(_MAX_VISITED_FLAGS // size, 1)):
            batch_queries = queries[batch]
            rows = np.arange(len(batch_queries))
            reached = np.full((len(batch_queries), size + 1), width >= size)
            if width < size:
                reached[rows[:, None], self.beams(batch_queries, width)[0]] = True
            if self_join:
                reached[rows, rows + batch.start] = True
            visited = np.zeros((len(batch_queries), size), bool)
            while (frontier := reached[:, :size] & ~visited).any():
                visited |= frontier
                query_idx, nodes = np.nonzero(frontier)
                is_match = (
                    paired_dot_products(batch_queries, query_idx, self.points, nodes)
                    >= min_score
                )
                query_idx = query_idx[is_match]
                nodes = nodes[is_match]
                yield query_idx + batch.start, nodes
                degrees = offsets[nodes + 1] - offsets[nodes]
                for chunk in chunk_by_size(degrees, _MAX_VISITED_FLAGS):
                    neighbours = adjacency[
                        concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                    ]
                    reached[np.repeat(query_idx[chunk], degrees[chunk]), neighbours] = (
                        True
                    )


def build_graph(points: np.ndarray, degree: int, width: int) -> HnswGraph:
    """Insert the points in batches, linking each to ``degree`` of its ``width`` nearest candidates."""
    layer_sizes = [len(points)]
    while layer_sizes[-1] >= 2 * degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    graph = HnswGraph(
        points, [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes]
    )

    start = 1
    while start < len(points):
        n_layers = sum(size > start for size in layer_sizes)
        nodes = np.arange(
            start, min(2 * start, start + _INSERT_BATCH_SIZE, layer_sizes[n_layers - 1])
        )
        # This batch isn't in the graph yet, so add its earlier points as neighbour candidates.
        peer_scores = np.where(
            nodes < nodes[:, None], points[nodes] @ points[nodes].T, -np.inf
        )
        batch_peers = nodes[np.argsort(-peer_scores, axis=1)[:, :degree]]
        batch_peers[batch_peers >= nodes[:, None]] = NO_NODE
        for layer, nearest in zip(
            graph.layers[:n_layers], graph.beams(points[nodes], width, n_layers)
        ):
            neighbours = _select_neighbours(
                points, nodes, np.hstack([nearest, batch_peers]), degree
            )
            layer[nodes, : neighbours.shape[1]] = neighbours
            _add_reverse_edges(points, layer, nodes, neighbours)
        start += len(nodes)
    return graph


def _similarities(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the similarity of each query to each node in its row, or -inf for ``NO_NODE``."""
    result = np.empty(nodes.shape, np.float32)
    elements_per_query = nodes.shape[1] * points.shape[1]
    for batch in blocks(len(nodes), max(_ELEMENTS_PER_BATCH // elements_per_query, 1)):
        result[batch] = (points.take(nodes[batch], axis=0) @ queries[batch, :, None])[
            :, :, 0
        ]
    result[nodes == NO_NODE] = -np.inf
    return result


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run a best-first search from ``candidates`` until every node in the beam has been expanded."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    beams = np.full((len(queries), width), NO_NODE, np.int32)
    rows = np.arange(len(queries))[:, None]
    scores = np.full(beams.shape, -np.inf, np.float32)
    pending = np.zeros(beams.shape, bool)
    while len(rows):
        candidates = np.sort(candidates.reshape(len(rows), -1), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
        candidates[visited[rows, candidates]] = NO_NODE
        visited[rows, candidates] = True

        scores = np.hstack(
            [scores, _similarities(points, queries[rows[:, 0]], candidates)]
        )
        top_idx = np.arange(len(rows))[:, None], np.argsort(-scores, axis=1)[:, :width]
        beams[rows[:, 0]] = np.hstack([beams[rows[:, 0]], candidates])[top_idx]
        scores = scores[top_idx]
        pending = np.hstack([pending, candidates != NO_NODE])[top_idx]

        active = pending.any(axis=1)
        rows = rows[active]
        scores = scores[active]
        pending = pending[active]
        slots = np.argsort(~pending, axis=1, kind="stable")[:, : max(width // 8, 1)]
        expand_idx = np.arange(len(rows))[:, None], slots
        candidates = np.where(
            pending[expand_idx][:, :, None], layer[beams[rows, slots]], NO_NODE
        )
        pending[expand_idx] = False
    return beams


def _select_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` neighbours per node using the HNSW diversity heuristic.

    Candidates closer to the node than to any already selected neighbour come first. The nearest
    remaining candidates fill any free slots.
    """
    scores = _similarities(points, points[nodes], candidates)
    order = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
    candidates = candidates[order]
    scores = scores[order]
    vectors = points[candidates]
    dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    diverse = candidates != NO_NODE
    for rank in range(candidates.shape[1] - 1):
        diverse[:, rank + 1 :] &= ~(
            diverse[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    selected = np.argsort(~diverse, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(candidates, selected, axis=1)


def _add_reverse_edges(
    points: np.ndarray, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Link neighbours back to the new nodes, pruning any list that exceeds the maximum degree."""
    sources, slots = np.nonzero(neighbours != NO_NODE)
    order = np.lexsort((slots, neighbours[sources, slots]))
    sources, targets = nodes[sources[order]], neighbours[sources, slots][order]
    starts, counts = runs(targets)
    max_degree = layer.shape[1]
    targets = targets[starts]
    counts = np.minimum(counts, max_degree // 4)
    new_edges = np.full((len(targets), counts.max()), NO_NODE, np.int32)
    new_edges[segment_ids(counts), concat_ranges(0 * starts, counts)] = sources[
        concat_ranges(starts, counts)
    ]

    candidates = -np.sort(-np.hstack([layer[targets], new_edges]), axis=1)
    layer[targets] = candidates[:, :max_degree]
    overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
    for batch in blocks(len(overflow_rows), _INSERT_BATCH_SIZE):
        rows = overflow_rows[batch]
        layer[targets[rows]] = _select_neighbours(
            points, targets[rows], candidates[rows], max_degree
        )


def _undirected_adjacency(layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's incoming and outgoing neighbours in CSR form: (offsets, flat array)."""
    sources, slots = np.nonzero(layer != NO_NODE)
    targets = layer[sources, slots]
    endpoints = np.concatenate([sources, targets])
    neighbours = np.concatenate([targets, sources])[np.argsort(endpoints)]
    return lengths_to_offsets(np.bincount(endpoints, minlength=len(layer))), neighbours
