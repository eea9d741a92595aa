"""Document scoring with a hidden Markov language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, followed by one end token. The states emit
symbols: the most frequent tokens get dedicated symbols, and every other word is hashed into a class
by its suffix. Within a class, a word's probability follows its smoothed count, with one count
reserved for unknown words. This keeps the in-memory model at a fixed size per task, while the word
counts, which cover the whole corpus and grow with it, stay in a table.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallymark.functions.columns import column
from tallymark.llm.arrays import lengths_to_offsets, segment_ids
from tallymark.llm.hmm import SYMBOL_DTYPE, train_hmm
from tallymark.llm.words import dictionary_encode_words, split_words, chunk_texts
from tallymark.operators.skew import skew_join
from tallymark.sources.scratch import materialize

# Words are never empty, so the empty string is a safe sentinel.
_END_TOKEN = ""

_WORD_CLASSES = 1024
_SUFFIX_BYTES = 2
_BATCH_BYTES = 2**23

_ENCODED_SCHEMA = """
    symbols binary, n_tokens bigint, n_known bigint, log_counts double, log_choices double,
    rare_words array<string>
"""


class _Lexicon(NamedTuple):
    """The most frequent tokens in rank order; the first ``own_symbols`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    class_sizes: np.ndarray


def score_documents(
    documents: DataFrame,
    training: Column,
    states: int = 12,
    iterations: int = 6,
    word_symbols: int = 8192,
    words_in_memory: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row.

    Returns the id, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``score`` under the model, and
    ``base_score`` under an add-one smoothed unigram baseline. Counts for the ``words_in_memory``
    most frequent tokens are looked up in memory and the rest are joined; this doesn't affect results.

    A null or empty text is just the end token. Every row is counted and scored independently, even
    if it is a duplicate or its id is null; a null ``training`` is treated as false. Without training
    rows, all tokens are unknown. Frequency ties are broken lexicographically. Other columns are
    ignored.
    """
    if word_symbols + _WORD_CLASSES > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(
            f"{word_symbols} words and their classes don't fit 16-bit symbols"
        )
    texts = documents.select(
        column(id_column).alias("id"),
        coalesce(training, lit(False)).alias("in_training"),
        column(text_column).alias("text"),
    )
    counts = (
        texts.filter("in_training")
        .select("text")
        .mapInArrow(_count_tokens, "word string, n bigint")
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    lexicon, frequencies, vocab_size = _build_lexicon(
        counts, word_symbols, words_in_memory
    )

    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    encoded = texts.mapInArrow(partial(_encode_batches, lexicon=lexicon), schema)
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    model = train_hmm(encoded.filter("in_training"), frequencies, states, iterations)

    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    rare_stats = (
        skew_join(rare_words, counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_logs"),
        )
    )
    scored = encoded.withColumn("log_symbols", model.log10_likelihood(col("symbols")))
    train_tokens = int(frequencies.sum())
    rare_log_counts = zeroifnull("rare_logs")
    base_score = (
        col("log_counts")
        + rare_log_counts
        - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        col("id").alias(id_column),
        "in_training",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("log_symbols") + col("log_choices") + rare_log_counts).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    vocab, token_ids = dictionary_encode_words(words.values)
    terminated_ids = np.insert(token_ids, words.bounds[1:], len(vocab))
    return (
        pa.concat_arrays([vocab, pa.array([_END_TOKEN])]),
        terminated_ids,
        words.lengths + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _BATCH_BYTES):
            vocab, token_ids, _ = _tokenize(batch["text"][chunk])
            yield pa.record_batch({"word": vocab, "n": np.bincount(token_ids)})


def _word_class_column(word: Column) -> Column:
    return (
        crc32(substring(word.cast("binary"), -_SUFFIX_BYTES, _SUFFIX_BYTES))
        % _WORD_CLASSES
    )


def _word_classes(words: pa.Array) -> np.ndarray:
    """Compute the same classes as :func:`_word_class_column` for an Arrow array inside a task."""
    suffixes, suffix_ids = dictionary_encode_words(
        pc.binary_slice(words.cast(pa.binary()), -_SUFFIX_BYTES)
    )
    return (np.array(list(map(zlib.crc32, suffixes.to_pylist()))) % _WORD_CLASSES)[
        suffix_ids
    ]


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top rows by ``n``, finding the cutoff count first to avoid sorting the rest."""
    min_count, total_words = 0, 0
    for min_count, n_words in (
        counts.groupBy("n").count().orderBy(desc("n")).take(limit)
    ):
        if (total_words := total_words + n_words) >= limit:
            break
    return (
        counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _build_lexicon(
    counts: DataFrame, word_symbols: int, words_in_memory: int
) -> tuple[_Lexicon, np.ndarray, int]:
    """Return the lexicon, the count of each symbol (classes first), and the vocabulary size."""
    classified = counts.withColumn("class", _word_class_column(col("word")))
    top_words = _most_frequent(classified, max(word_symbols, words_in_memory))
    class_stats = classified.groupBy("class").agg(
        F.sum("n").alias("n"), count("*").alias("words")
    )
    class_stats = class_stats.toArrow()
    symbol_words = top_words[:word_symbols]

    def sum_by_class(table: pa.Table, weights: pa.ChunkedArray | None) -> np.ndarray:
        return np.bincount(table["class"].to_numpy(), weights, _WORD_CLASSES)

    n_tokens = sum_by_class(class_stats, class_stats["n"]) - sum_by_class(
        symbol_words, symbol_words["n"]
    )
    n_words = sum_by_class(class_stats, class_stats["words"]) - sum_by_class(
        symbol_words, None
    )
    class_sizes = n_tokens + n_words + 1
    lexicon = _Lexicon(
        top_words["word"].combine_chunks(),
        top_words["n"].to_numpy(),
        len(symbol_words),
        class_sizes,
    )
    return (
        lexicon,
        np.concatenate([n_tokens, symbol_words["n"].to_numpy()]),
        int(n_words.sum()) + len(symbol_words),
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], lexicon: _Lexicon
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbols, with its partial score sums and its out-of-lexicon words."""
    counts = np.append(lexicon.counts, 0)
    log_class_sizes = np.log10(lexicon.class_sizes)
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _BATCH_BYTES):
            rows = batch[chunk]
            vocab, token_ids, lengths = _tokenize(rows["text"])
            ranks = (
                pc.index_in(vocab, lexicon.tokens)
                .fill_null(len(lexicon.tokens))
                .to_numpy()
            )
            classes = _word_classes(vocab)
            has_symbol = ranks < lexicon.own_symbols
            symbols = np.where(has_symbol, _WORD_CLASSES + ranks, classes).astype(
                SYMBOL_DTYPE
            )[token_ids]
            log_counts = np.log10(counts[ranks] + 1)
            in_class_log_probs = np.where(
                has_symbol, 0, log_counts - log_class_sizes[classes]
            )

            text_idx, offsets = segment_ids(lengths), lengths_to_offsets(lengths)
            is_rare = (counts[ranks] == 0)[token_ids]
            rare_offsets = lengths_to_offsets(is_rare)[offsets]
            rare_words = vocab.take(token_ids[is_rare])
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "in_training": rows["in_training"],
                    "symbols": [
                        sequence.tobytes()
                        for sequence in np.split(symbols, offsets[1:-1])
                    ],
                    "n_tokens": lengths,
                    "n_known": lengths - np.diff(rare_offsets),
                    "log_counts": np.bincount(text_idx, log_counts[token_ids]),
                    "log_choices": np.bincount(text_idx, in_class_log_probs[token_ids]),
                    "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )
