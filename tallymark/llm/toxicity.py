"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    min_by,
)

from tallymark.functions.columns import ColumnOrName, column
from tallymark.llm.arrays import segment_ids
from tallymark.llm.kneser_ney import ClassModels, fit_class_models, tokenize_texts
from tallymark.llm.rows import bounded_sample, hash_uniform
from tallymark.llm.words import chunk_texts
from tallymark.sources.scratch import materialize

_CALIBRATION_FRACTION = 0.25
_CALIBRATION_ITERATIONS = 60

# Weak priors keep the calibration from overfitting small samples: the prior means and precisions
# of the slope and intercept, and a prior on the floor worth one pseudo-observation.
_BELIEF = np.array([2.0, -7.0])
_FIRMNESS = np.array([1.0, 0.25])
_FLOOR_PRIOR = 0.05

# Arbitrary odd numbers; each defines one MinHash permutation of the word bigrams.
_MINHASH_MULTIPLIERS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x369DEA0F31A53F85)


class Calibration(NamedTuple):
    """Logistic calibration that maps a log-likelihood ratio to a toxicity probability.

    The ratio is standardized by the median (``usual``) and ``spread`` of non-toxic texts, then
    compressed logarithmically so that short, entirely toxic texts don't set the scale for long
    texts with a few insults. ``floor`` is the minimum probability, which accounts for toxicity
    that the language models can't detect.
    """

    usual: float
    spread: float
    slope: float
    intercept: float
    floor: float

    def probability(self, log_ratio: Column) -> Column:
        log_odds = (
            self.slope * asinh((log_ratio - self.usual) / self.spread) + self.intercept
        )
        return self.floor + (1 - self.floor) / (1 + exp(-log_odds))


class ToxicityModel(NamedTuple):
    """Toxic and non-toxic language models, and the calibration of their log-likelihood ratio."""

    models: ClassModels
    calibration: Calibration

    def score(self, text: ColumnOrName) -> Column:
        """Return the document-level toxicity probability, or 0 for null or blank text."""
        return coalesce(
            self.calibration.probability(_log_likelihood_ratio(self.models, text)),
            lit(0.0),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_ngrams: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on a sample of at most ``examples_per_class`` documents per class.

    Labels other than 0 and 1, and null or unknown ids, are ignored. An id with conflicting labels
    is treated as toxic. Duplicates and near-duplicates count once. If either class is missing, all
    texts get the same score, which is 0 when there are no labels. ``max_ngrams`` limits the size
    of the model sent to each task.
    """
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    valid_labels = materialize(
        labels.select(column(id_column), column(label_column).cast("int"))
        .toDF("id", "label")
        .where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    totals = valid_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    non_toxic, toxic = (
        bounded_sample(
            valid_labels.where(col("label") == label), total, examples_per_class
        )
        for label, total in enumerate(totals)
    )
    examples = _deduplicate_examples(
        materialize(texts.join(broadcast(non_toxic.union(toxic)), "id"))
    )

    # Calibrate on a held-out split, then refit the language models on all examples.
    is_held_out = hash_uniform(lit("calibration"), col("id")) < _CALIBRATION_FRACTION
    initial_models = fit_class_models(examples.where(~is_held_out), max_ngrams)
    scored = examples.where(is_held_out).select(
        _log_likelihood_ratio(initial_models, "text").alias("contrast"), "label"
    )
    log_ratios, classes = map(
        np.asarray, scored.toArrow().drop_null().sort_by("contrast").columns
    )
    calibration = _calibrate(log_ratios, classes, np.array(totals))
    return ToxicityModel(fit_class_models(examples, max_ngrams), calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column. Identical texts get identical scores."""
    return documents.withColumn("score", model.score(text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null and empty texts are kept."""
    return documents.where(model.score(text_column) < threshold)


def _log_likelihood_ratio(models: ClassModels, text: ColumnOrName) -> Column:
    """Return the toxic minus non-toxic log-likelihood per word, or null if there are no words."""

    @arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        parts = (
            models.mean_log_likelihoods(texts[chunk]) for chunk in chunk_texts(texts)
        )
        non_toxic, toxic = np.vstack([np.empty((0, 2)), *parts]).T
        return pa.array(toxic - non_toxic, from_pandas=True)

    return log_ratio(column(text))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per class and MinHash so heavily duplicated texts don't bias the model."""

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        signatures = np.full(
            (len(texts), len(_MINHASH_MULTIPLIERS)), np.iinfo(np.int64).max
        )
        for chunk in chunk_texts(texts):
            (previous, words, _), lengths = tokenize_texts(texts[chunk])
            for minima, multiplier in zip(signatures[chunk].T, _MINHASH_MULTIPLIERS):
                np.minimum.at(
                    minima,
                    segment_ids(lengths),
                    previous * np.int64(multiplier) + words,
                )
        return pa.array(signatures.tolist(), pa.list_(pa.int64()))

    deduped = examples.select("id", "label", min_hashes("text").alias("sketch"))
    for hash_index in range(len(_MINHASH_MULTIPLIERS)):
        deduped = deduped.groupBy("label", col("sketch")[hash_index]).agg(
            F.min("id").alias("id"), min_by("sketch", "id").alias("sketch")
        )
    return examples.join(
        broadcast(materialize(deduped.select("id"))), "id", "left_semi"
    )


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, totals: np.ndarray
) -> Calibration:
    """Fit the calibration, reweighting the classes to their proportions in the full label set.

    Each EM iteration soft-assigns the toxic texts to the floor and the logistic component, then
    updates both. Toxic texts that look non-toxic thus raise the floor instead of reducing the slope.
    """
    counts = np.bincount(labels, minlength=2)
    if not counts.all() or not np.ptp(log_ratios):
        return Calibration(
            0.0, 1.0, 0.0, -np.inf, float(totals[1] / (totals.sum() + 0.5))
        )
    weights = (totals / counts)[labels] * counts.sum() / totals.sum()
    median = np.median(log_ratios[labels == 0])
    # Use only deviations above the median, since spam can produce extreme outliers below it.
    spread = 2 * (log_ratios[labels == 0] - median).clip(0).mean() or log_ratios.std()
    features = np.column_stack(
        [np.arcsinh((log_ratios - median) / spread), np.ones(len(labels))]
    )

    coefs, floor = _BELIEF, _FLOOR_PRIOR
    for _ in range(_CALIBRATION_ITERATIONS):
        probs = _logistic(features @ coefs)
        soft_labels = labels * probs / (probs + (1 - probs) * floor)
        floor = (weights @ (labels - soft_labels) + _FLOOR_PRIOR) / (
            weights @ (1 - soft_labels) + 1
        )
        coefs = _newton_step(coefs, features, soft_labels, weights)
    return Calibration(*map(float, (median, spread, *coefs, floor)))


def _newton_step(
    coefs: np.ndarray, features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Take one Newton step of regularized logistic regression, with a step-halving line search."""

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + _FIRMNESS @ (candidate - _BELIEF) ** 2 / 2

    probs = _logistic(features @ coefs)
    gradient = features.T @ (weights * (probs - targets)) + _FIRMNESS * (
        coefs - _BELIEF
    )
    hessian = features.T * (weights * probs * (1 - probs)) @ features + np.diag(
        _FIRMNESS
    )
    step = np.linalg.solve(hessian, gradient)
    return min((coefs - step / 2**halvings for halvings in range(12)), key=loss)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
