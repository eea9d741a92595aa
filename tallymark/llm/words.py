"""Word tokenization and hashing. Text is split on ASCII whitespace; null text has no words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tallymark.functions.columns import ColumnOrName, column
from tallymark.llm.arrays import lengths_to_offsets, chunk_by_size

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time, regardless of the input batch size.
_BATCH_BYTES = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: ColumnOrName) -> Column:
    """Count words using native Spark functions."""
    return regexp_count(coalesce(column(text), lit("")), lit(_WORD_PATTERN)).cast(
        "bigint"
    )


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text i are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    values = tokens.flatten()
    non_empty = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(non_empty),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def joined(words: Words) -> pa.Array:
    """Join each text's words with single spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, words.values), " "
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = _BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks small enough to tokenize in memory."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def dictionary_encode_words(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of distinct words and each input word's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``ngram_size`` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes
