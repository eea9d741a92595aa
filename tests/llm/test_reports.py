"""Tests for the built-in corpus reports and the pipeline, using the sample tables."""

import hashlib
import zlib
from base64 import b32encode
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymark.llm import queries
from tallymark.llm.__main__ import main
from tallymark.llm.tables import DOCUMENTS, LABELS
from tallymark.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_language_model import expected_base_scores
from tests.llm.test_phrases import expected_removal
from tests.llm.test_simhash import expected_groups
from tests.support import assert_rows, create_dataframe, get_sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir):
    return table(data_dir, "documents", "doc_id", "text")


def table(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_archived_pages(spark, data_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in table(data_dir, "pages", "page_id", "html")
    ]
    assert_rows(
        queries.archived_pages(spark, data_dir).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        [
            (page_id, len(html), b32encode(hashlib.sha1(html).digest()).decode())
            for page_id, html in pages
        ],
    )


def test_near_duplicate_documents(spark, data_dir, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(texts)
    ]
    assert_rows(queries.near_duplicate_documents(spark, data_dir), expected)


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (*fields, sha256(deduplicated_text))
        for *fields, deduplicated_text in expected_removal(texts, 20)
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_source_mix(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, len(split_words(text))) for doc_id, text in texts],
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_language_model_scores(spark, data_dir, texts):
    rows = queries.language_model_scores(spark, data_dir).collect()
    expected = expected_base_scores(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_rows(
        [row[:-1] for row in rows],
        [(doc_id, not in_training, *rest) for doc_id, in_training, *rest in expected],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return the toxicity confusion matrix for held-out documents, keyed by (label, prediction)."""
    data_dir = get_sample_dir("sf0.1")
    labels = dict(table(data_dir, "labels", "doc_id", "toxic"))
    predictions = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    return Counter((labels.get(row.doc_id), row.predicted) for row in predictions)


@pytest.mark.xfail(
    strict=True, reason="not reached on this sample: recall 95%, precision 94%"
)
def test_toxicity_recall_and_precision_exceed_95_percent(outcomes):
    assert outcomes[1, 1] > 19 * max(outcomes[1, 0], outcomes[0, 1])


def test_toxicity_recall_and_precision_exceed_90_percent(outcomes):
    assert outcomes[1, 1] > 9 * max(outcomes[1, 0], outcomes[0, 1])


def test_stages_handle_edge_case_rows_and_extra_columns(spark, data_dir):
    rows = [
        (n or None, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    input_df = stage_df = with_conflicting_columns(
        create_dataframe(spark, rows * 2, DOCUMENTS.schema)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage_df = materialize(stage(spark, stage_df, data_dir))
    assert {row.doc_id for row in stage_df.collect()} == {1, 3, 4, 5, 6, 7}


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    for table_spec in (DOCUMENTS, LABELS):
        create_dataframe(spark, [], table_spec.schema).write.parquet(
            table_spec.path(str(tmp_path))
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    ("report", "source", "rows_per_row"),
    [
        ("piece_ids", "documents", 1),
        ("near_duplicate_embeddings", "embeddings", 1),
        ("nearest_embeddings", "embeddings", 5 / 50),
    ],
)
def test_cli_writes_report(spark, data_dir, tmp_path, report, source, rows_per_row):
    main([report, "--data", data_dir, "--output", str(tmp_path)])
    source_row_count = pq.read_metadata(f"{data_dir}/{source}.parquet").num_rows
    assert len(pq.read_table(tmp_path / report)) == source_row_count * rows_per_row
