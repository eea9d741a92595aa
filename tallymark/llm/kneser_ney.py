"""Two interpolated Kneser-Ney bigram models, one per class of text, with shared backoff counts.

Independently trained models differ by chance on every rare n-gram, and over a long text that noise
outweighs the few discriminative words. Here an n-gram keeps its per-class counts only to the extent
that the data show it to be indicative of class 1. The rest of its count goes into a pool that both
models back off to, so rare and neutral n-grams are about equally likely under both.
"""

import math
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exp, greatest, lit, when

from tallymark.llm.arrays import segment_ids, lookup_indices
from tallymark.llm.words import (
    dictionary_encode_words,
    hash_strings,
    split_words,
    chunk_texts,
)
from tallymark.session import run_in_parallel
from tallymark.sources.scratch import materialize, release

_DISCOUNT = 0.75

# Prior on the number of discriminative n-grams per order. The more distinct n-grams there are, the
# more evidence each one needs.
_EXPECTED_DISCRIMINATIVE_NGRAMS = 100

# The ratios say how many times as frequent an n-gram is in class 1. A weak signal is an n-gram that
# only reflects a language or topic overrepresented in that class; the odds are its prior odds.
_DISCRIMINATIVE_RATIO = 50
_WEAK_SIGNAL_RATIO = 3
_WEAK_SIGNAL_ODDS = 1 / 9

_START_OF_TEXT = 0
_STRIP_CHARS = punctuation + "«»“”„‘’¿¡…"
_STEM_LENGTH = 4
_CLASSES = (0, 1)
_BIGRAM_SCHEMA = "previous long, word long, stem long, label int, new_word boolean"


class NgramLevel(NamedTuple):
    """One n-gram order: P(event | context) = direct + backoff * P(event), per class.

    Events and contexts are sorted hashes. Each table has an extra row for unknown keys.
    """

    events: np.ndarray
    direct: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def probabilities(
        self,
        contexts: np.ndarray,
        events: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        direct = self.direct[lookup_indices(self.events, _hash_pairs(contexts, events))]
        return (
            direct
            + self.backoff[lookup_indices(self.contexts, contexts)] * lower_order_probs
        )


class TokenHashes(NamedTuple):
    """Hashes of each word, its predecessor and its stem, ignoring case and surrounding punctuation."""

    previous: np.ndarray
    word: np.ndarray
    stem: np.ndarray


class ClassModels(NamedTuple):
    """Per-class models that back off from bigrams to words, stems and then a uniform distribution.

    Stems let an unseen form of a discriminative word share the evidence from its other forms.
    """

    bigrams: NgramLevel
    words: NgramLevel
    stems: NgramLevel
    vocabulary_size: int

    def probabilities(self, tokens: TokenHashes) -> np.ndarray:
        """Return the probability of each word given the previous word, for each class."""
        no_context = np.zeros_like(tokens.word)
        stem_probs = self.stems.probabilities(
            no_context, tokens.stem, 1 / (self.vocabulary_size + 1)
        )
        word_probs = self.words.probabilities(no_context, tokens.word, stem_probs)
        return self.bigrams.probabilities(tokens.previous, tokens.word, word_probs)

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per word for each class, or NaN if it has no words."""
        tokens, lengths = tokenize_texts(texts)
        totals = _sum_by_group(
            segment_ids(lengths), np.log(self.probabilities(tokens)), len(texts)
        )
        return totals / np.where(lengths, lengths, np.nan)[:, None]


def tokenize_texts(texts: pa.Array) -> tuple[TokenHashes, np.ndarray]:
    """Return the token hashes of all texts and the token count of each text."""
    words = split_words(texts)
    vocab, token_ids = dictionary_encode_words(words.values)
    normalized = pc.utf8_trim(pc.utf8_lower(vocab), _STRIP_CHARS)
    word, stem = (
        hash_strings(forms).view(np.int64)[token_ids]
        for forms in (normalized, pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH))
    )
    previous = np.roll(word, 1)
    previous[words.bounds[:-1][words.lengths > 0]] = _START_OF_TEXT
    return TokenHashes(previous, word, stem), words.lengths


def fit_class_models(examples: DataFrame, max_ngrams: int) -> ClassModels:
    """Fit both models on the ``text`` of examples with a ``label`` of 0 or 1.

    Each order keeps at most ``max_ngrams`` n-grams, the discriminative ones first and then the most
    frequent. As with any count cutoff, the probability mass of the rest goes to the backoff.
    """
    text_bigrams = examples.select("text", "label").mapInArrow(
        _extract_distinct_bigrams, _BIGRAM_SCHEMA
    )
    conditions = {"count": lit(True), "texts": col("new_word")}
    bigrams = materialize(
        text_bigrams.groupBy("previous", "word", "stem").agg(
            *(
                count_if(condition & (col("label") == c)).alias(f"{name}{c}")
                for name, condition in conditions.items()
                for c in _CLASSES
            )
        )
    )
    words = _continuation_counts(bigrams, "word", "stem")
    stems = _continuation_counts(words, "stem")

    vocab_size, *class_totals = words.agg(
        F.count("*"), F.sum("texts0"), F.sum("texts1")
    ).first()
    class_totals = [(count or 0) + 1 for count in class_totals]
    class_priors = [count / sum(class_totals) for count in class_totals]
    pooled = col("count0") + col("count1")
    level_specs = [
        (bigrams.withColumn("pooled", pooled), "word", "count", lit(1)),
        (words, "word", "texts", lit(1)),
        (stems, "stem", "texts", col("pooled")),
    ]

    def fit_order(
        counts: DataFrame, event_column: str, count_prefix: str, n_forms: Column
    ) -> NgramLevel:
        weight = _discriminative_probability(
            count_prefix,
            class_priors,
            _EXPECTED_DISCRIMINATIVE_NGRAMS / max(counts.count(), 1),
        )
        weighted = counts.withColumns(
            {"event": col(event_column), "trust": weight, "forms": n_forms}
        )
        return _fit_level(weighted.withColumnRenamed("previous", "context"), max_ngrams)

    levels = run_in_parallel(
        examples.sparkSession, lambda spec: fit_order(*spec), level_specs
    )
    release(bigrams, words, stems)
    return ClassModels(*levels, vocab_size)


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * np.int64(0x2545F4914F6CDD1D) + second


def _extract_distinct_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams, so that a repeated line counts once."""

    def is_first_in_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(hashes), bool)
        mask[np.unique(hashes + text_idx, return_index=True)[1]] = True
        return mask

    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            tokens, lengths = tokenize_texts(batch["text"][chunk])
            text_idx = segment_ids(lengths)
            columns = tokens._asdict() | {
                "label": batch["label"][chunk].take(text_idx),
                "new_word": is_first_in_text(tokens.word, text_idx),
            }
            bigrams = _hash_pairs(tokens.previous, tokens.word)
            yield pa.record_batch(columns).filter(is_first_in_text(bigrams, text_idx))


def _continuation_counts(higher_order: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct higher-order n-grams per key (Kneser-Ney continuation counts).

    A stem's ``texts`` counts are summed over its word forms, so a few texts with many forms are
    strong evidence.
    """
    lower_order = higher_order.groupBy(*keys).agg(
        lit(0).cast("bigint").alias("previous"),
        F.count("*").alias("pooled"),
        *(count_if(col(f"count{c}") > 0).alias(f"count{c}") for c in _CLASSES),
        *(F.sum(f"texts{c}").alias(f"texts{c}") for c in _CLASSES),
    )
    return materialize(lower_order)


def _discriminative_probability(
    count_prefix: str, class_priors: list[float], prior_odds: float
) -> Column:
    """Return the probability that an n-gram is discriminative, given per-class document frequencies.

    The odds are taken against the likelier of two alternatives: that the n-gram is neutral, or that
    it is a weak signal. The result is null for an n-gram seen only once.
    """
    positives = col(f"{count_prefix}1")
    total = col(f"{count_prefix}0") + positives

    def log_odds(ratio: float, prior: float) -> Column:
        log_bayes_factor = positives * math.log(ratio) - total * math.log(
            class_priors[0] + ratio * class_priors[1]
        )
        return log_bayes_factor + math.log(prior)

    alt_log_odds = greatest(lit(0.0), log_odds(_WEAK_SIGNAL_RATIO, _WEAK_SIGNAL_ODDS))
    return when(
        total > 1,
        1 / (1 + exp(alt_log_odds - log_odds(_DISCRIMINATIVE_RATIO, prior_odds))),
    )


def _fit_level(counts: DataFrame, max_ngrams: int) -> NgramLevel:
    """Fit one n-gram order from counts, splitting each event's probability over its word ``forms``."""
    count_columns = ["count0", "count1", "pooled"]
    top_ngrams = (
        counts.select("context", "event", "trust", "forms", *count_columns)
        .dropna(subset="trust")
        .orderBy(desc(col("trust") > 0.05), desc("pooled"), "context", "event")
        .limit(max_ngrams)
    )
    totals = counts.groupBy("context").agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_columns)
    )
    rows = top_ngrams.join(totals, "context").toArrow().to_pandas()
    rows = rows.assign(event=_hash_pairs(rows.context, rows.event)).sort_values("event")

    contexts, first_idx, context_idx = np.unique(
        rows.context, return_index=True, return_inverse=True
    )
    discounted = np.maximum(rows[count_columns].to_numpy() - _DISCOUNT, 0)
    context_totals = rows[[f"all_{name}" for name in count_columns]].to_numpy()
    weights = rows[["trust"]].to_numpy()

    class_probs = weights * discounted[:, :2] / np.maximum(context_totals[:, :2], 1)
    shared_counts = (1 - weights) * discounted[:, 2:]
    backoff_counts = context_totals[first_idx, 2:] - _sum_by_group(
        context_idx, discounted[:, 2:], len(contexts)
    )
    pool_totals = backoff_counts + _sum_by_group(
        context_idx, shared_counts, len(contexts)
    )
    mass_per_count = (
        1 - _sum_by_group(context_idx, class_probs, len(contexts))
    ) / pool_totals
    return NgramLevel(
        rows.event.to_numpy(),
        np.vstack(
            [
                (class_probs + mass_per_count[context_idx] * shared_counts)
                / rows[["forms"]].to_numpy(),
                [0, 0],
            ]
        ),
        contexts,
        np.vstack([mass_per_count * backoff_counts, [1, 1]]),
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, weights, n_groups) for weights in values.T]
    )
