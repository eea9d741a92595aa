"""Tests for repeated passage removal against a brute-force reference."""

import pytest

from tallymark.llm.phrases import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, split_words
from tests.support import assert_rows, get_physical_plan


def expected_removal(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize(("window", "shard"), [(20, 4000), (20, 60), (5, 40), (1, 50)])
def test_removal_matches_brute_force(spark, setting, window, shard):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)}\n{passage} {generate_text(-seed, 25)}"
            for seed in range(1, 40)
        ),
        *(" ".join(passage.split()[5 : 5 + length]) for length in (19, 20, 21)),
        passage.upper(),
        f"{generate_text(50, 30)} between {generate_text(50, 30)}",
        "la " * 700,
        *(
            f"{generate_text(90 + period, period)} " * (24 // period + 1)
            for period in range(1, 16)
        ),
        generate_text(51, 3000, vocabulary=3),
        generate_text(52, 20_000 if window == 1 or shard > 100 else 100),
    ]
    rows = [(1000 - 7 * index % 101, text) for index, text in enumerate(texts)]
    rows += rows[-3:]
    result_df = remove_repeated_passages(
        make_documents(spark, rows), window, shard_words=shard
    )
    assert_rows(result_df.drop("removed"), expected_removal(rows, window))


def test_reports_removed_ranges_and_ignores_null_ids(spark):
    rows = [
        (None, "x y z a b c"),
        (1, "a b c d"),
        (2, "a b c d x y z b c d"),
        (3, "x y z"),
    ]
    actual = remove_repeated_passages(make_documents(spark, rows), window=3).collect()
    ranges = {row.doc_id: list(map(tuple, row.removed)) for row in actual}
    assert ranges == {None: [], 1: [], 2: [(0, 4), (7, 10)], 3: [(0, 3)]}


def test_keeps_one_occurrence_of_passage_across_duplicate_ids(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, [(1, "a b c d"), (1, "e a b c")]), 3
    )
    assert_rows(result_df.select("n_removed"), [(0,), (3,)])


def test_texts_are_shuffled_only_once(spark, tmp_path, no_broadcast):
    make_documents(
        spark, [(n, generate_text(n % 3, 40)) for n in range(9)]
    ).write.parquet(f"{tmp_path}/d")
    result_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/d"))
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_passages(make_documents(spark, [])), [])
