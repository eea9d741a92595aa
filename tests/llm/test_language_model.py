"""Tests for the HMM language model against brute-force path sums and unigram counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymark.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, expected_counts
from tallymark.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_dataframe, collect_rows

SEQUENCES = [[0], [2, 1], [1, 1, 3, 0, 2], [3, 3, 3], [2, 1]]


@pytest.fixture(scope="module")
def model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def make_packed_sequences(spark, sequences):
    rows = [(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in sequences]
    return create_dataframe(spark, rows, "symbols binary").repartition(2)


def paths(model, sequence):
    return {
        path: model.initial[path[0]]
        * math.prod(model.transitions[transition] for transition in zip(path, path[1:]))
        * math.prod(model.emissions[emission] for emission in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def expected_base_scores(rows, is_training_doc):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_training_doc(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_likelihood_is_the_sum_over_all_paths(spark, model):
    result_df = make_packed_sequences(spark, SEQUENCES).select(
        model.log10_likelihood(col("symbols"))
    )
    assert_rows(
        result_df,
        [(math.log10(sum(paths(model, sequence).values())),) for sequence in SEQUENCES],
    )


def test_expected_counts_weight_paths_by_posterior_probability(spark, model):
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = paths(model, sequence)
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected, (row_indices, [*path, *path]), prob / sum(path_probs.values())
            )
    assert expected_counts(
        make_packed_sequences(spark, SEQUENCES), model
    ) == pytest.approx(expected)


def test_training_counts_every_symbol_of_a_long_sequence(spark, model):
    counts = expected_counts(
        make_packed_sequences(spark, [[0, 1, 1] * 3000, [3]]), model
    )
    assert counts[4:].sum(axis=1) == pytest.approx([3000, 6000, 0, 1])


def test_scores_are_independent_of_in_memory_count_limit(spark, no_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 60) for seed in range(1, 30)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "w1 unheard")]
    low_limit_rows, high_limit_rows = (
        collect_rows(
            score_documents(
                make_documents(spark, rows), col("doc_id") % 3 > 0, 3, 1, 20, limit
            )
        )
        for limit in (20, 10_000)
    )
    assert_rows(low_limit_rows, high_limit_rows)
    expected = expected_base_scores(rows, lambda doc_id: bool(doc_id and doc_id % 3))
    assert_rows([row[:-1] for row in low_limit_rows], expected)
    assert all(-math.inf < row[-1] < 0 for row in low_limit_rows)


def test_hmm_learns_word_order(spark):
    rng = random.Random(0)
    word_classes = [["the", "a"], ["cat", "dog", "bird"], ["runs", "sleeps"]]
    texts = [" ".join(map(rng.choice, word_classes * 20)) for _ in range(600)]
    rows = [*enumerate(texts), (-1, " ".join(rng.sample(texts[0].split(), 60)))]
    scores = score_documents(
        make_documents(spark, rows), col("doc_id") > 0, 6, iterations=25
    )
    shuffled, ordered = scores.filter("not in_training").orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score - 5 > ordered.base_score > shuffled.score


def test_without_training_rows_all_tokens_are_unknown(spark):
    documents = make_documents(spark, [(1, "a b")])
    [row] = score_documents(documents, lit(False), iterations=1).collect()
    assert row[:-1] == (1, False, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert_rows(score_documents(documents.limit(0), lit(True), iterations=1), [])
