"""A hidden Markov model over sequences of 16-bit symbols, trained by Baum-Welch on Spark.

In each iteration, tasks compute expected counts for their sequences, Spark aggregates them, and
only the sums are collected to the driver. The recursions are scaled at every step (Rabiner, "A
tutorial on hidden Markov models", 1989), so likelihoods are exact for sequences of any length.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallymark.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
)
from tallymark.llm.words import chunk_texts

SYMBOL_DTYPE = np.dtype("<u2")

# Training splits longer sequences into consecutive windows to bound the backward pass's memory.
TRAINING_WINDOW = 1024

_TRAINING_BATCH_BYTES = 2**20
_SCORING_BATCH_BYTES = 2**23
_COUNTING_BATCH_SYMBOLS = 2**15

# Additive smoothing keeps every probability positive. Each transition gets this pseudocount. Each
# state's emissions get it once per observed symbol, distributed in proportion to symbol frequency.
_PSEUDOCOUNT = 0.25


class HiddenMarkovModel(NamedTuple):
    """HMM parameters: P(first state), P(next state | state) in rows, P(symbol | state) in columns."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihood(self, sequences: Column) -> Column:
        """Return the log10 probability of each packed sequence, marginalized over state paths."""

        @arrow_udf("double")
        def forward(packed: pa.Array) -> pa.Array:
            totals = [np.empty(0)]
            for chunk in chunk_texts(packed, _SCORING_BATCH_BYTES):
                symbols, lengths = _unpack_sequences(packed[chunk])
                scales = np.empty(len(symbols))
                for positions, _, scale in _forward(self, symbols, lengths):
                    scales[positions] = scale
                totals.append(
                    np.bincount(segment_ids(lengths), np.log10(scales), len(lengths))
                )
            return pa.array(np.concatenate(totals))

        return forward(sequences)


def train_hmm(
    sequences: DataFrame,
    frequencies: np.ndarray,
    states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model to the packed ``symbols`` of all rows, given the symbol frequencies.

    Emissions are initialized as random perturbations of the frequencies. States that start with a
    high self-transition probability learn languages or topics; those with a low one learn word order.
    """
    background = (frequencies + 1.0)[:, None] / (frequencies + 1.0).sum()
    n_observed = max(np.count_nonzero(frequencies), 1)
    rng = np.random.default_rng(seed)
    emissions = background * rng.exponential(size=(len(frequencies), states))
    self_loop = np.linspace(-0.5, 1.5, states).clip(0, 0.9)[:, None]
    model = HiddenMarkovModel(
        np.full(states, 1 / states),
        self_loop * np.eye(states)
        + (1 - self_loop) * rng.dirichlet([0.3] * states, states),
        emissions / emissions.sum(axis=0),
    )
    for _ in range(iterations):
        counts = expected_counts(sequences, model)
        transitions = counts[: states + 1] + _PSEUDOCOUNT
        transitions /= transitions.sum(axis=1, keepdims=True)
        emissions = counts[states + 1 :] + _PSEUDOCOUNT * n_observed * background
        model = HiddenMarkovModel(
            transitions[0], transitions[1:], emissions / emissions.sum(axis=0)
        )
    return model


def expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Return the expected initial-state, transition and emission counts, stacked in that order."""
    shape = np.vstack(model).shape
    state_columns = [f"state{state}" for state in range(shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for chunk in chunk_texts(batch["symbols"], _TRAINING_BATCH_BYTES):
                counts += _forward_backward(
                    model, *_unpack_sequences(batch["symbols"][chunk])
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["event", *state_columns]
        )

    schema = ", ".join(["event bigint", *(f"{name} double" for name in state_columns)])
    partial_counts = sequences.select("symbols").mapInArrow(count_partition, schema)
    events, *sums = (
        partial_counts.groupBy("event").sum(*state_columns).toArrow().columns
    )
    counts = np.zeros(shape)
    counts[events.to_numpy()] = np.column_stack(sums)
    return counts


def _unpack_sequences(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sequences = packed.to_pylist()
    lengths = np.array(
        [len(sequence) // SYMBOL_DTYPE.itemsize for sequence in sequences]
    )
    return np.frombuffer(b"".join(sequences), SYMBOL_DTYPE), lengths


def _forward(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the forward pass on all sequences at once, with one column each, longest first.

    Each step yields the positions of its symbols, the state probabilities given the symbols so far
    (alpha), and the scaling factor: the probability of each symbol given those before it.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    emissions = np.ascontiguousarray(model.emissions.T)
    predicted = model.initial[:, None]
    for step, n_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        positions = starts[:n_active] + step
        alpha = emissions.take(symbols[positions], axis=1)
        alpha *= predicted[:, :n_active]
        scale = alpha.sum(axis=0)
        alpha *= 1 / scale
        predicted = model.transitions.T @ alpha
        yield positions, alpha, scale


def _forward_backward(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_windows = -(-lengths // TRAINING_WINDOW)
    window_offsets = (
        concat_ranges(np.zeros_like(n_windows), n_windows) * TRAINING_WINDOW
    )
    lengths = np.minimum(
        np.repeat(lengths, n_windows) - window_offsets, TRAINING_WINDOW
    )
    positions, posteriors, _ = zip(*_forward(model, symbols, lengths))

    # Backward pass: condition each posterior on the whole window, in place, using the ratio of the
    # next step's smoothed and predicted state probabilities.
    transition_weights = np.zeros_like(model.transitions)
    for posterior, next_posterior in reversed(list(pairwise(posteriors))):
        active_posterior = posterior[:, : next_posterior.shape[1]]
        ratio = next_posterior / (model.transitions.T @ active_posterior)
        transition_weights += active_posterior @ ratio.T
        active_posterior *= model.transitions @ ratio

    emission_counts = np.zeros(model.emissions.T.shape)
    for steps in chunk_by_size(
        np.array(list(map(len, positions))), _COUNTING_BATCH_SYMBOLS
    ):
        observations = symbols[np.concatenate(positions[steps])].astype(np.intp)
        for counts, weights in zip(emission_counts, np.hstack(posteriors[steps])):
            counts += np.bincount(observations, weights, len(counts))
    return np.vstack(
        [
            posteriors[0].sum(axis=1),
            transition_weights * model.transitions,
            emission_counts.T,
        ]
    )
