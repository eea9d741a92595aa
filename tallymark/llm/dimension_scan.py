"""Inverted list scan that prunes candidates early based on partial distances.

After a random rotation, the squared distance over the first d of D dimensions is close to d / D of
the full squared distance. A candidate is pruned once that partial distance makes it unlikely to lie
within the current top-k radius (Gao and Long, "High-dimensional approximate nearest
neighbor search: with reliable and efficient distance comparison operations", SIGMOD 2023).
"""

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import blocks, concat_ranges, runs
from tallymark.llm.vectors import Vectors, as_matrix, paired_dot_products

_QUERY_BATCH_SIZE = 1024
_CANDIDATE_BATCH_SIZE = 256

# Allows for float32 rounding error, so that tied candidates reach the exact comparison.
_ROUNDING_TOLERANCE = 1e-4


def scan_inverted_list(
    queries: pa.Table, entries: pa.Table, k: int, confidence: float
) -> pa.Table:
    """Return each query's top ``k`` entries by exact cosine, among those at or above its ``floor``.

    Both tables have an ``id``, the original ``vector`` and the rotated vector in ``blocks``.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        # Pruning depends on scan order, so sort to make results independent of input row order.
        entries = entries.sort_by("id")
        results += (
            _scan_query_batch(queries[batch], entries, k, confidence)
            for batch in blocks(len(queries), _QUERY_BATCH_SIZE)
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )


def prune_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that pass pruning, with their squared distances.

    The arrays hold one matrix per block of dimensions, and ``radii`` are squared, one per query.
    Only the first block is computed for all pairs; later blocks skip pairs already pruned.
    """
    n_blocks, _, block_size = queries.shape
    for block_num, (left, right) in enumerate(zip(queries, candidates), 1):
        left_sq_norms = (left * left).sum(axis=1)
        right_sq_norms = (right * right).sum(axis=1)
        error_factor = (1 + confidence / np.sqrt(block_num * block_size)) ** 2
        limits = (
            radii * min(block_num / n_blocks * error_factor, 1) + _ROUNDING_TOLERANCE
        )
        if block_num == 1:
            distance_matrix = (
                left_sq_norms[:, None] + right_sq_norms - 2 * left @ right.T
            )
            a, b = np.nonzero(distance_matrix <= limits[:, None])
            distances = distance_matrix[a, b]
        else:
            distances += (
                left_sq_norms[a]
                + right_sq_norms[b]
                - 2 * paired_dot_products(left, a, right, b)
            )
            within_limit = distances <= limits[a]
            a = a[within_limit]
            b = b[within_limit]
            distances = distances[within_limit]
    return a, b, distances


def _scan_query_batch(
    queries: pa.Table, entries: pa.Table, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_ids = queries["id"].to_numpy()
    entry_ids = entries["id"].to_numpy()
    query_vectors = Vectors(queries["vector"])
    entry_vectors = Vectors(entries["vector"])
    query_blocks = _to_column_blocks(queries)
    entry_blocks = _to_column_blocks(entries)
    min_scores = queries["floor"].to_numpy().copy()

    query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    for batch in blocks(len(entries), _CANDIDATE_BATCH_SIZE):
        a, b, _ = prune_candidate_pairs(
            query_blocks, entry_blocks[:, batch], 2 - 2 * min_scores, confidence
        )
        not_self = query_ids[a] != entry_ids[b + batch.start]
        a, b = a[not_self], b[not_self] + batch.start
        query_idx = np.append(query_idx, a)
        ids = np.append(ids, entry_ids[b])
        scores = np.append(scores, query_vectors.cosines(a, entry_vectors, b))

        order = np.lexsort((ids, -scores, query_idx))
        starts, counts = runs(query_idx[order])
        kth = order[starts[counts >= k] + k - 1]
        min_scores[query_idx[kth]] = np.maximum(min_scores[query_idx[kth]], scores[kth])
        top_k = order[concat_ranges(starts, np.minimum(counts, k))]
        query_idx = query_idx[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return query_ids[query_idx], ids, scores


def _to_column_blocks(table: pa.Table) -> np.ndarray:
    """Return one contiguous matrix per block of dimensions, with a row per vector."""
    values = as_matrix(table["blocks"].combine_chunks().flatten())
    return np.ascontiguousarray(
        values.reshape(len(table), -1, values.shape[1]).transpose(1, 0, 2)
    )
