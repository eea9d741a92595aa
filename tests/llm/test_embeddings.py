"""Tests for embedding deduplication and k-NN search against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymark.llm.dimension_scan import prune_candidate_pairs
from tallymark.llm.embedding_duplicates import (
    tune_beam_width,
    embedding_duplicate_groups,
)
from tallymark.llm.hnsw import build_graph
from tallymark.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_dataframe, merged_sets

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def make_embeddings(spark, rows):
    df = create_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return with_conflicting_columns(df.repartition(3))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count=1200):
    """Generate random vectors, pairs around the threshold, a dense cluster and exact duplicates."""
    sample_normal = np.random.default_rng(0).standard_normal
    base = sample_normal((count, 24))
    perturbed = base[:300] + 0.38 * sample_normal((300, 24))
    return np.vstack(
        [
            base,
            perturbed,
            base[0] + 0.1 * sample_normal((300, 24)),
            np.tile(base[1], (60, 1)),
        ]
    )


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = l2_normalize(vectors)
    similarities = {
        query_id: (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        for query_id in query_ids
    }
    return {
        (query_id, int(neighbour_id)): scores[neighbour_id]
        for query_id, scores in similarities.items()
        for neighbour_id in [
            n for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:k]
    }


@pytest.mark.parametrize("shard_size", [300, 10_000])
def test_edges_and_components_match_brute_force(spark, no_broadcast, shard_size):
    vectors = make_clustered_vectors()
    ids = np.arange(len(vectors))
    labels = np.arange(len(vectors)) % 2
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    groups = merged_sets(
        tuple(np.flatnonzero(row)) for row in adjacency if row.sum() > 1
    )
    component_ids = {member: min(group) for group in groups for member in group}
    rows = zip(ids.tolist(), vectors.tolist(), labels.tolist())
    assert_rows(
        embedding_duplicate_groups(make_embeddings(spark, rows), shard_size=shard_size),
        [
            (
                n,
                int(adjacency[n].sum()) - 1,
                int(component_ids.get(n, n)),
                bool(component_ids.get(n, n) == n),
            )
            for n in ids.tolist()
        ],
    )


def test_duplicate_groups_handle_edge_case_rows(spark):
    rows = [
        *((n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 100)),
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e200, 1e200], 1),
        (None, [1e-200, 1e-200], 1),
        (3, [1.0, 1.0], None),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], 2),
        (6, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    singletons = [(n, 0, n, True) for n in [3, 4, 5, 6, *range(100, 112)]]
    assert_rows(
        embedding_duplicate_groups(make_embeddings(spark, rows)),
        duplicates + singletons,
    )


def test_low_recall_increases_beam_width():
    unit_vectors = l2_normalize(
        np.random.default_rng(0).standard_normal((2000, 48))
    ).astype(np.float32)
    graph = build_graph(unit_vectors, degree=8, width=16)
    assert (
        4
        < tune_beam_width(graph, unit_vectors[:0], 0.93, 0.99, beam=1)
        < len(unit_vectors) / 4
    )


@pytest.mark.parametrize("rows_per_task", [25, 10_000])
def test_neighbours_meet_recall_target_with_exact_scores(spark, rows_per_task):
    vectors = make_clustered_vectors(3000)
    embeddings = make_embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    queries = embeddings.filter(col("vec_id") % 10 == 1)
    actual = (
        nearest_neighbours(
            build_index(embeddings, block_width=8),
            queries,
            5,
            audited_queries=100,
            rows_per_task=rows_per_task,
        )
        .orderBy("query_id", "rank")
        .collect()
    )
    ground_truth = brute_force_neighbours(vectors, range(1, len(vectors), 10), 5)
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in actual
    ) >= 0.93 * len(ground_truth)
    unit_vectors = l2_normalize(vectors)
    exact_scores = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)
    assert [row.vec_id for row in actual[:5]] == list(range(3600, 3605))


def test_distant_candidates_are_pruned_after_first_block():
    queries = np.zeros((4, 1, 4))
    candidates = np.zeros((4, 2, 4))
    candidates[:, 0, 0] = 0.49
    candidates[0, 1, 0] = 0.98
    conservative, aggressive = (
        prune_candidate_pairs(queries, candidates, np.ones(1), c)[1] for c in (2.1, 1.0)
    )
    assert (conservative.tolist(), aggressive.tolist()) == ([0, 1], [0])


def test_neighbours_handle_invalid_rows_and_fewer_than_k_candidates(spark):
    rows = [
        *(
            (n, vector, 0)
            for n, vector in enumerate([*INVALID_VECTORS, [1.0, 0.0, 0.0]], 100)
        ),
        (None, [1.0, 0.0], 0),
        (1, [1.0, 0.0], None),
        (3, [0.0, 2.0], 0),
        (2, [0.0, -1.0], 0),
        (2, [0.0, -1.0], 0),
    ]
    embeddings = make_embeddings(spark, rows)
    assert_rows(
        nearest_neighbours(build_index(embeddings, lists=3), embeddings, 5).drop(
            "audited_recall"
        ),
        [
            (1, 1, 2, 0.0),
            (1, 2, 3, 0.0),
            (2, 1, 1, 0.0),
            (2, 2, 3, -1.0),
            (3, 1, 1, 0.0),
            (3, 2, 2, -1.0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    assert_rows(embedding_duplicate_groups(empty_df), [])
    assert_rows(nearest_neighbours(build_index(empty_df), empty_df, 5), [])
