"""Deduplicate repeated passages with sharded Aho-Corasick automata.

A phrase is a fixed-size window of words. Running every document through every shard's automaton
would take quadratic time, so the text is partitioned instead. Each window has a seed (minimizer),
the smallest hash of its shorter n-grams, and adjacent windows with the same seed form a segment.
Equal windows have equal seeds, so sharding by seed co-locates all occurrences of a phrase, and a
segment whose seed occurs only once can't match any automaton.

1. Documents are split into segments, and only their seeds and positions are shuffled.
2. Each recurring seed gets a group key (``home``) based on its first position. The seeds of a
   copied passage share a key, so its overlapping segments are shuffled as a single piece of text.
3. Each shard verifies its recurring phrases by exact comparison and builds an automaton from them.
4. The shard's text streams through the automaton, which locates every occurrence.
5. Shards have a fixed size, so a common passage spans many. The per-shard first occurrences of its
   phrases are then deduplicated across shards.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, starmap

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when, xxhash64

from tallymark.functions.columns import column
from tallymark.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_by_size,
    concat_ranges,
    runs,
)
from tallymark.llm.words import (
    Words,
    dictionary_encode_words,
    hash_ngrams,
    hash_strings,
    joined,
    split_words,
    chunk_texts,
)

# Texts are keyed by id and a content hash, which distinguishes different texts with the same id.
_KEY = ["id", "variant"]
_SPAN_SCHEMA = "id bigint, variant int, start int, end int"

_MAX_SEGMENT_LENGTH = 256
_TEXT_CACHE_SIZE = 100_000

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    seed_words: int = 8,
    shard_words: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Windows are ordered by id, then by position in the text. Returns each row's integer id,
    ``n_words``, ``n_removed``, the ``removed`` word index ranges (end exclusive) and ``kept_text``,
    the remaining words joined by single spaces. ``seed_words`` and ``shard_words`` affect only
    performance.

    Null texts count as empty, and nothing is removed from texts shorter than a window. Duplicate
    rows count as one document and each get its result; different texts with the same id are ordered
    deterministically. Rows with a null id are excluded from matching, so they keep all their words
    and don't affect other rows. Other columns are ignored.
    """
    texts = documents.select(
        column(id_column).cast("bigint").alias("id"),
        F.hash(column(text_column)).alias("variant"),
        column(text_column).alias("text"),
    )

    def to_segments(batches: Batches) -> Batches:
        for rows, words in _tokenize_batches(batches):
            yield _extract_segments(rows, words, window, min(seed_words, window))

    def to_passages(batches: Batches) -> Batches:
        for rows, words in _tokenize_batches(batches):
            yield _build_passages(rows, words, window)

    def search(batches: Batches) -> Batches:
        cache = _FirstOccurrenceCache()
        for batch in filter(len, batches):
            for shard, is_complete in _split_into_shards(batch, shard_words):
                yield _search_shard(shard, is_complete, window, cache)

    seeds = texts.dropna(subset="id").mapInArrow(
        to_segments, f"{_SPAN_SCHEMA}, seed bigint"
    )
    recurring = _range_partition_and_sort("seed", seeds).mapInArrow(
        _assign_seed_groups, f"{_SPAN_SCHEMA}, home bigint"
    )
    passages = _with_spans(texts, recurring).mapInArrow(
        to_passages, f"{_SPAN_SCHEMA}, home long, text string"
    )
    candidates = _range_partition_and_sort("home", passages).mapInArrow(
        search, f"{_SPAN_SCHEMA}, text string"
    )
    result = _with_spans(texts, _resolve_duplicates(candidates)).mapInArrow(
        lambda batches: starmap(_remove_spans, _tokenize_batches(batches)),
        "id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: int, end: int>>, kept_text string",
    )
    return result.withColumnRenamed("id", id_column)


class _FirstOccurrenceCache:
    """A per-task cache of the earliest position of each recently seen text.

    Like a partial aggregate, it lets a task emit each text roughly once, however frequent it is.
    """

    def __init__(self) -> None:
        self._earliest: dict[str, tuple] = {}

    def earlier(self, spans: pa.RecordBatch) -> np.ndarray:
        """Cache the spans and return whether each ``text`` was seen at an earlier position."""
        if len(self._earliest) > _TEXT_CACHE_SIZE:
            self._earliest.clear()
        positions = zip(*(spans[name].to_numpy().tolist() for name in (*_KEY, "start")))
        is_duplicate = []
        for text, position in zip(
            spans["text"].to_numpy(zero_copy_only=False), positions
        ):
            first = self._earliest[text] = min(
                self._earliest.get(text, position), position
            )
            is_duplicate.append(first < position)
        return np.array(is_duplicate, bool)


def _tokenize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk], split_words(batch["text"][chunk])


def _range_partition_and_sort(key: str, spans: DataFrame) -> DataFrame:
    """Range-partition and sort by key and position, so hot keys are split across partitions."""
    sort_columns = [key, *_KEY, "start"]
    return spans.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each text's spans as ``places``. Both uses in a plan share one shuffle of the texts."""
    span = struct(*spans.drop(*_KEY).columns)
    return texts.join(
        spans.groupBy(*_KEY).agg(collect_set(span).alias("places")), _KEY, "left"
    )


def _resolve_duplicates(candidates: DataFrame) -> DataFrame:
    """Return confirmed duplicates and candidates with an earlier occurrence in another shard."""
    is_confirmed = col("text").isNull()
    salt = when(is_confirmed, xxhash64(*_KEY, "start"))
    rank = F.rank().over(Window.partitionBy("text", salt).orderBy(*_KEY, "start"))
    ranked = candidates.withColumn("rank", rank)
    return ranked.filter(is_confirmed | (col("rank") > 1)).select(*_KEY, "start", "end")


def _build_span_batch(
    rows: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    **cols,
) -> pa.RecordBatch:
    """Build a batch of word spans for the texts at the given row indices."""
    keys = {name: rows[name].take(row_idx) for name in _KEY}
    ends = starts + lengths
    return pa.record_batch(
        {**keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32), **cols}
    )


def _sliding_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's offset in the flattened words and the row index of its text."""
    counts = np.maximum(words.lengths - window + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), segment_ids(counts)


def _extract_span_texts(
    words: Words, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return joined(
        Words(
            words.values.take(concat_ranges(offsets, lengths)),
            lengths_to_offsets(lengths),
        )
    )


def _extract_segments(
    rows: pa.RecordBatch, words: Words, window: int, seed_words: int
) -> pa.RecordBatch:
    vocabulary, word_ids = dictionary_encode_words(words.values)
    min_hashes = hashes = hash_ngrams(
        hash_strings(vocabulary)[word_ids], seed_words
    ).view(np.int64)
    for _ in range(window - seed_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    offsets, row_idx = _sliding_windows(words, window)
    seeds = min_hashes[offsets]
    starts = offsets - words.bounds[row_idx]

    # Repetitive text can have one seed throughout; cap the segment length to keep shards small.
    is_start = starts % _MAX_SEGMENT_LENGTH == 0
    is_start[runs(seeds)[0]] = True
    start_idx = np.flatnonzero(is_start)
    lengths = np.diff(start_idx, append=len(seeds)) + window - 1

    # A segment that contains its seed twice may have an internal duplicate, so emit it twice.
    ngram_counts = lengths - seed_words + 1
    is_seed = hashes[concat_ranges(offsets[start_idx], ngram_counts)] == np.repeat(
        seeds[start_idx], ngram_counts
    )
    copies = np.minimum(np.bincount(segment_ids(ngram_counts)[is_seed]), 2)
    segments = _build_span_batch(
        rows, row_idx[start_idx], starts[start_idx], lengths, seed=seeds[start_idx]
    )
    return segments.take(segment_ids(copies))


def _assign_seed_groups(batches: Batches) -> Batches:
    """Keep segments whose seed recurs, adding a group key (``home``) shared by equal seeds.

    A seed at a batch boundary may continue in another batch, so it is kept and used as its own key.
    """
    for batch in filter(len, batches):
        seeds, ids, starts = (
            batch[name].to_numpy() for name in ("seed", "id", "start")
        )
        run_starts, counts = runs(seeds)
        groups = (
            ids[run_starts] * np.int64(0x2545F4914F6CDD1D)
            + starts[run_starts] // _MAX_SEGMENT_LENGTH
        )
        may_recur, boundaries = counts > 1, [0, -1]
        groups[boundaries], may_recur[boundaries] = seeds[boundaries], True
        keyed = batch.drop_columns("seed").append_column(
            "home", pa.array(groups.repeat(counts))
        )
        yield keyed.filter(may_recur.repeat(counts))


def _flatten_spans(rows: pa.RecordBatch) -> tuple:
    """Flatten ``places`` and return the spans with their row indices, starts and lengths."""
    spans = rows["places"].flatten()
    row_idx = segment_ids(rows["places"].value_lengths().fill_null(0).to_numpy())
    starts = spans.field("start").to_numpy()
    return spans, row_idx, starts, spans.field("end").to_numpy() - starts


def _build_passages(rows: pa.RecordBatch, words: Words, window: int) -> pa.RecordBatch:
    """Merge adjacent segments with the same group key into passages and extract their text."""
    spans, row_idx, starts, lengths = _flatten_spans(rows)
    order = np.argsort(words.bounds[row_idx] + starts)
    row_idx, starts, ends = row_idx[order], starts[order], (starts + lengths)[order]
    groups = spans.field("home").to_numpy()[order]

    is_start = (starts % _MAX_SEGMENT_LENGTH == 0) | (
        starts != np.roll(ends, 1) - window + 1
    )
    is_start[runs(groups)[0]] = is_start[runs(row_idx)[0]] = True
    row_idx, starts, lengths = (
        row_idx[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)] - starts[is_start],
    )
    texts = _extract_span_texts(words, words.bounds[row_idx] + starts, lengths)
    return _build_span_batch(
        rows, row_idx, starts, lengths, home=groups[is_start], text=texts
    )


def _split_into_shards(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split sorted passages into shards, flagging those whose entire group is in the shard."""
    positions = np.column_stack([batch[name] for name in (*_KEY, "start")])
    batch = batch.filter(np.append(True, (positions[1:] != positions[:-1]).any(axis=1)))
    lengths = batch["end"].to_numpy() - batch["start"].to_numpy()
    run_starts, counts = runs(batch["home"].to_numpy())
    group_sizes = np.add.reduceat(lengths, run_starts)
    offsets = lengths_to_offsets(counts)
    is_complete = group_sizes <= size
    is_complete[[0, -1]] = False
    is_complete = is_complete.repeat(counts)
    for groups in chunk_by_size(group_sizes, size):
        rows = slice(offsets[groups.start], offsets[groups.stop])
        for chunk in chunk_by_size(lengths[rows], size):
            yield batch[rows][chunk], is_complete[rows][chunk]


def _search_shard(
    shard: pa.RecordBatch,
    is_complete: np.ndarray,
    window: int,
    cache: _FirstOccurrenceCache,
) -> pa.RecordBatch:
    """Return a shard's duplicate spans and, with ``text``, the windows to check across shards.

    The passages of a group are in corpus order, so a phrase's first match is its earliest
    occurrence in the shard.
    """
    words = split_words(shard["text"])
    offsets, row_idx = _sliding_windows(words, window)
    starts = shard["start"].to_numpy()[row_idx] + offsets - words.bounds[row_idx]
    is_duplicate = np.isin(
        offsets, _find_repeated_windows(words, offsets, window), kind="table"
    )

    unresolved = np.flatnonzero(~is_duplicate & ~is_complete[row_idx])
    phrases = _extract_span_texts(
        words, offsets[unresolved], np.full(len(unresolved), window)
    )
    candidates = _build_span_batch(
        shard, row_idx[unresolved], starts[unresolved], window, text=phrases
    )
    is_duplicate[unresolved] = cache.earlier(candidates)

    dup_idx = np.flatnonzero(is_duplicate)
    run_starts, counts = runs(dup_idx + row_idx[dup_idx] - np.arange(len(dup_idx)))
    start_idx = dup_idx[run_starts]
    null_texts = pa.nulls(len(run_starts), pa.string())
    duplicates = _build_span_batch(
        shard,
        row_idx[start_idx],
        starts[start_idx],
        counts + window - 1,
        text=null_texts,
    )
    return pa.concat_batches([duplicates, candidates.filter(~is_duplicate[unresolved])])


def _find_repeated_windows(
    words: Words, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the offsets of windows that duplicate an earlier one, using Aho-Corasick matching."""
    vocabulary, word_ids = dictionary_encode_words(words.values)
    # Encode each word as one code point above the surrogate range, so a phrase needs few states.
    encoded = (word_ids + 0x10000).astype("<u4").tobytes().decode("utf-32-le")

    fingerprints = hash_ngrams(word_ids.astype(np.uint64), window)[offsets]
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    candidates = Counter(
        encoded[i : i + window] for i in offsets[counts[inverse] > 1].tolist()
    )
    confirmed = [phrase for phrase, count in candidates.items() if count > 1]
    if not confirmed:
        return offsets[:0]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(confirmed):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(encoded)), np.int64
    ).reshape(-1, 2)
    match_offsets = matches[:, 0] - window + 1
    phrase_ids = matches[:, 1]
    in_passage = np.isin(match_offsets, offsets, kind="table")
    _, first_matches = np.unique(phrase_ids[in_passage], return_index=True)
    return np.delete(match_offsets[in_passage], first_matches)


def _remove_spans(rows: pa.RecordBatch, words: Words) -> pa.RecordBatch:
    _, row_idx, starts, lengths = _flatten_spans(rows)
    is_removed = np.zeros(len(words.values), bool)
    is_removed[concat_ranges(words.bounds[row_idx] + starts, lengths)] = True
    kept_words = Words(
        words.values.filter(~is_removed), lengths_to_offsets(~is_removed)[words.bounds]
    )

    row_idx = segment_ids(words.lengths)
    offsets, lengths = runs(2 * row_idx + is_removed)
    offsets, lengths = offsets[is_removed[offsets]], lengths[is_removed[offsets]]
    removed = _build_span_batch(
        rows, row_idx[offsets], offsets - words.bounds[row_idx[offsets]], lengths
    )
    return pa.record_batch(
        {
            "id": rows["id"],
            "n_words": words.lengths,
            "n_removed": words.lengths - kept_words.lengths,
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(offsets, words.bounds),
                removed.select(["start", "end"]).to_struct_array(),
            ),
            "kept_text": joined(kept_words),
        }
    )
