"""Tests for the toxicity classifier, using synthetic text with nonsense words as toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallymark.llm.kneser_ney import fit_class_models, tokenize_texts
from tallymark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows, create_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TERMS = ["Blarg!", "snarf", "(zork)", "sour grape"]


def example(number):
    """Generate a text that is toxic when `number` is a multiple of five.

    Every text contains "sour" and "grape", which are toxic only as a bigram.
    """
    rng = random.Random(number)
    words = generate_text(number, rng.randint(40, 200)).split()
    toxic_terms = (
        rng.choices(TOXIC_TERMS, k=2 + len(words) // 40) if number % 5 == 0 else []
    )
    for word in ["sour", "grape", *toxic_terms]:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + 5 * n, f"{example(0)} tail{n}") for n in range(200)]
    rows = [
        *((n, example(n)) for n in range(600)),
        *near_duplicates,
        (601, None),
        (None, "snarf"),
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows[:-1]] + [
        (None, 1),
        (1, None),
        (1, 7),
        (-1, 1),
    ]
    return fit_toxicity(
        make_documents(spark, rows + rows[:9]),
        create_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts(spark, model):
    unseen_df = make_documents(spark, [(n, example(n)) for n in range(5000, 5500)])
    filtered_df = drop_toxic(unseen_df, model, 0.3)
    assert filtered_df.dtypes == unseen_df.dtypes
    misclassified_ids = {row.doc_id for row in filtered_df.collect()} ^ {
        n for n in range(5000, 5500) if n % 5
    }
    assert len(misclassified_ids) <= 5


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(1, 60_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " snarf w1 w2" * 3000]
    rows = (
        score_toxicity(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.score for row in rows]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score < 0.3 for score in scores[:-1]) and 0.3 < scores[-1] <= 1


def flagged(spark, examples, texts):
    """Fit a model on (text, label) examples and return whether it flags each of `texts` as toxic."""
    documents = make_documents(spark, enumerate(text for text, _ in examples))
    labels = create_dataframe(
        spark, enumerate(label for _, label in examples), LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        make_documents(spark, enumerate(texts)), fit_toxicity(documents, labels)
    )
    return [row.score >= 0.3 for row in scored_df.orderBy("doc_id").collect()]


def test_learns_unseen_toxic_term_variants_from_two_examples(spark):
    def make_toxic_text(seed):
        return " ".join(
            f"{generate_text(seed + n, 20)} grum{seed}x{n}" for n in range(6)
        )

    examples = [(example(n), int(n % 5 == 0)) for n in range(300)]
    examples += [(make_toxic_text(1000), 1), (make_toxic_text(2000), 1)]
    assert flagged(
        spark, examples, [make_toxic_text(3000), generate_text(3000, 120)]
    ) == [True, False]


def test_detects_toxic_terms_despite_label_noise(spark):
    examples = [(example(n), int(n % 5 == 0)) for n in range(400) if n % 5 or n < 60]
    examples += [(example(5 * n + 1), 1) for n in range(200, 236)]
    unseen_ids = range(5000, 5050)
    assert flagged(spark, examples, map(example, unseen_ids)) == [
        n % 5 == 0 for n in unseen_ids
    ]


@pytest.mark.parametrize("max_ngrams", [10, 10_000])
def test_class_model_probabilities_sum_to_one(spark, max_ngrams):
    texts = [
        generate_text(n, 30, vocabulary=40) + f" snarf{n % 7}" * (n % 2)
        for n in range(60)
    ]
    rows = [(text, index % 2) for index, text in enumerate(texts)]
    models = fit_class_models(
        create_dataframe(spark, rows, "text string, label int"), max_ngrams
    )
    tokens, _ = tokenize_texts(pa.array([*set(" ".join(texts).split()), "unknown"]))
    for context in [tokens.previous[0], *tokens.word]:
        bigrams = tokens._replace(previous=np.full_like(tokens.word, context))
        assert models.probabilities(bigrams).sum(axis=0) == pytest.approx([1, 1])


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    documents = make_documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(documents, create_dataframe(spark, labels, LABELS_SCHEMA))
    assert_rows(score_toxicity(documents, model).select("score"), [(0.0,), (0.0,)])
    assert_rows(score_toxicity(documents.limit(0), model), [])
