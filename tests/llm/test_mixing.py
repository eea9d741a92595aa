"""Tests for source mixing: target sizes, epochs and weighted sampling."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymark.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    prose_ratio,
)
from tallymark.llm.words import word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows,
    assert_scalable_plan,
    create_dataframe,
    collect_rows,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def make_mix_plan(spark, rows, weights, num_partitions=3, **options):
    documents = with_conflicting_columns(
        create_dataframe(spark, rows, SIZED_DOCUMENTS_SCHEMA).repartition(
            num_partitions
        )
    )
    return plan_mix(documents, weights, "size", "quality", **options)


def test_redistributes_excess_budget_and_fills_full_epochs_first(spark, no_broadcast):
    counts = {"B": 10, "a": 600, "é": 150, None: 240}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, source, 10, 1.0) for doc_id, source in enumerate(sources)]
    mix = make_mix_plan(
        spark, rows, cyclic_weights(3, 1, 2), budget_share=1.5, max_epochs=2
    )
    assert_scalable_plan(mix)
    sampled_size = F.sum(col("size") * col("copies"))
    assert_rows(
        mix.groupBy("source", "source_size", "target").agg(
            sampled_size, F.min("copies"), F.max("copies")
        ),
        [
            ("B", 100, 200.0, 200, 2, 2),
            ("a", 6000, 7000.0, 7000, 1, 2),
            ("é", 1500, 3000.0, 3000, 2, 2),
            (None, 2400, 4800.0, 4800, 2, 2),
        ],
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [(n, "s", 1 + n % 7, 4.0 if n % 2 else 1.0) for n in range(6000)]
    single_partition_rows, multi_partition_rows = (
        collect_rows(
            make_mix_plan(
                spark, rows, cyclic_weights(1), num_partitions, budget_share=0.3
            ).select("doc_id", "copies")
        )
        for num_partitions in (1, 7)
    )
    assert_rows(single_partition_rows, multi_partition_rows)
    sampled_size = sum(rows[n][2] * copies for n, copies in single_partition_rows)
    assert abs(sampled_size - 0.3 * sum(row[2] for row in rows)) <= 3.5
    low_quality_rate, high_quality_rate = (
        sum(copies for n, copies in single_partition_rows if n % 2 == parity) / 3000
        for parity in (0, 1)
    )
    assert math.log(1 - high_quality_rate) / math.log(
        1 - low_quality_rate
    ) == pytest.approx(4, rel=0.2)


def test_handles_invalid_sizes_and_quality_scores(spark):
    rows = [
        (1, "s", 10, 1.0),
        *((n, "s", 10, quality) for n, quality in enumerate([None, math.nan, -1.0], 2)),
        (5, "empty", None, 1.0),
        (None, "empty", -4, 1.0),
        (6, "unwanted", 40, 1.0),
        (6, "unwanted", 40, 1.0),
    ]
    mix = make_mix_plan(
        spark, rows, named_weights({"s": 1, "empty": 5}), budget_share=1 / 12
    )
    assert_rows(mix.select("doc_id", "copies"), [(n, int(n == 1)) for n, *_ in rows])


def test_mix_repeats_whole_rows_up_to_max_epochs(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    documents = make_documents(spark, enumerate(texts)).withColumn("source", lit("s"))
    assert_rows(
        documents.select(word_count("text")),
        [(len(split_words(text)),) for text in texts],
    )
    mix = mix_sources(
        documents, cyclic_weights(1), word_count("text"), prose_ratio("text"), 5, 2
    )
    assert mix.dtypes == documents.dtypes
    assert_rows(mix, collect_rows(documents) * 2)


def test_empty_input_returns_no_rows(spark):
    assert_rows(make_mix_plan(spark, [], cyclic_weights(3, 1, 2)), [])
