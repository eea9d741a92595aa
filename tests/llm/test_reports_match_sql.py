"""Tests comparing corpus reports with their reference SQL on sample and synthetic edge-case data."""

import math

import numpy as np
import pytest

from tallymark.llm import queries
from tallymark.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from tallymark.plain_sql import load_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    get_sample_dir,
    create_duckdb_connection,
)


def make_edge_case_texts():
    """Build duplicates, a shared passage, a repeat one word too short to remove, and a repeated word."""
    overlapping_texts = [
        f"{generate_text(n, n)} {generate_text(100, 25)}\n{generate_text(n + 10, 30)}"
        for n in range(5)
    ]
    return [
        *EDGE_CASE_TEXTS * 2,
        *overlapping_texts,
        *[generate_text(101, 19), generate_text(102, 20_000)] * 2,
        "la " * 50,
    ]


def make_edge_case_vectors():
    """Build chains where only adjacent vectors are similar, plus duplicates and invalid vectors."""
    planes = np.linalg.qr(np.random.default_rng(0).standard_normal((12, 16, 2)))[0]
    angles = [0, 0.3, 0.62, 0.96, 1.32]
    chains = [
        (plane @ [math.cos(a), math.sin(a)]).tolist()
        for plane in planes
        for a in angles
    ]
    invalid_vectors = [[value, *chains[0][1:]] for value in (None, math.nan, math.inf)]
    return [*chains, *chains[:5], None, [0.0] * 16, *invalid_vectors]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    sources = ["web", None, "Books", "ärchiv", ""]
    labels = [0, 1, None]
    texts = list(enumerate(make_edge_case_texts(), -3))
    vectors = enumerate(make_edge_case_vectors())
    tables = [
        (DOCUMENTS, [(n, text, None, sources[n % 5], None) for n, text in texts]),
        (PAGES, [(-n, None, text) for n, text in texts]),
        (
            EMBEDDINGS,
            [(25 * (n - 4), vector, labels[n // 5 % 3]) for n, vector in vectors],
        ),
    ]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for table, rows in tables:
        with_conflicting_columns(
            create_dataframe(spark, rows, table.schema)
        ).write.parquet(table.path(corpus_dir))
    return corpus_dir


@pytest.mark.parametrize(
    "report",
    [
        queries.archived_pages,
        queries.repeated_passages,
        queries.near_duplicate_embeddings,
    ],
)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_matches_sql(
        report(spark, data_dir), load_statement(report.__name__), data_dir
    )


def test_mix_targets_match_reference_sql(spark, data_dir):
    targets = queries.source_mix(spark, data_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_matches_sql(targets, load_statement("source_targets"), data_dir)


def test_neighbours_reach_90_percent_recall_with_exact_scores(spark, data_dir):
    with create_duckdb_connection(data_dir) as connection:
        exact_neighbours = connection.sql(load_statement("exact_neighbours")).fetchall()
    ground_truth = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in exact_neighbours
    }
    rows = queries.nearest_embeddings(spark, data_dir).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert len(rows) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], abs=1e-12
    )
