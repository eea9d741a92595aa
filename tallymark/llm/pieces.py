"""Encode text as SentencePiece ids with a streaming Viterbi search, and decode ids back to text.

For a unigram model, the best path has the highest total piece score. In a BPE model, scores only
define the merge order, so a step is allowed only if BPE would keep its piece separate from the
previous one. Exactly one path consists of such steps (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). In both cases, the ids match SentencePiece's own output.

Best scores are kept only for a sliding window of boundaries, as long as the longest piece. Once
the best paths to all of them converge on one boundary, later input cannot change the path before
it, and those ids are committed. Paths always converge between two characters that no piece spans.
Texts are split at those positions, and results are cached so recurring fragments are searched once.
"""

import math
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallymark.functions.columns import column
from tallymark.llm.arrays import lengths_to_offsets
from tallymark.llm.words import dictionary_encode_words, chunk_texts

_SPACE_MARKER = "▁"
_DEFAULT_MODEL = "piece_bpe_32k.model"

# An out-of-vocabulary character scores this much below the worst piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0

_CACHE_SIZE = 2**18
_MAX_CACHED_LENGTH = 64

# Text that any normalisation would change.
_NORMALIZATION_PROBE = " ﬁ  Ａ\tZ "

# A substring and its ids: one for a piece, or one per byte for an out-of-vocabulary character.
Step = tuple[str, tuple[int, ...]]


def merge_rule(scores: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Return a predicate that checks whether BPE encodes two adjacent pieces as those same pieces.

    Merges are applied highest score first, with ties going to the leftmost pair.
    """

    @cache
    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) before each merge and after the last."""
        parts, stages = list(piece) or [""], []
        while True:
            merge_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(merge_scores, default=-math.inf)
            stages.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return stages
            i = merge_scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    @lru_cache(_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        if trace_merges(right)[-1][0] != right:
            return False
        left_stages = iter(trace_merges(left))
        right_stages = iter(trace_merges(right))
        (_, last, left_score), (first, _, right_score) = next(left_stages), next(
            right_stages
        )
        while left:
            boundary_score = scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            if left_score >= right_score:
                _, last, left_score = next(left_stages)
            else:
                first, _, right_score = next(right_stages)
        return True

    return is_valid_pair


class Vocabulary:
    """The vocabulary of a serialised SentencePiece model, indexed for Viterbi search."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._prefix = " " * processor.normalize("a").startswith(_SPACE_MARKER)
        self._verbatim = (
            self._normalized(_NORMALIZATION_PROBE)
            == self._prefix + _NORMALIZATION_PROBE
        )
        self._byte_ids: dict[int, int] = {}
        surfaces, piece_ids = [], {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    piece_ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.window = max(map(len, piece_ids))

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in piece_ids.items()
        }
        if _is_unigram(processor):
            self._allows = lambda left, right: True
            self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        else:
            self._allows = merge_rule(scores)
            self._unknown_score = 0.0
            scores = dict.fromkeys(scores, 0.0)

        # Trie of reversed pieces: character -> [children, step or None, score].
        self._endings: dict[str, list] = {}
        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece, piece_id in piece_ids.items():
            self._add(piece, piece_id, scores[piece])

    def search(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best path as soon as a convergence check shows they are final."""
        # For each boundary in the window: the character after it, its best score and last piece.
        recent = deque(maxlen=self.window)
        # Backpointers for each boundary since the last commit: the last step of its best path.
        steps: list[Step] = [("", ())]
        best_score = 0.0
        next_check = 2 * self.window
        is_valid_pair = self._allows
        for character in characters:
            recent.appendleft((character, best_score, steps[-1][0]))
            best_score = best_score + self._unknown_score
            best_step = None
            children = self._endings
            for start_char, prev_score, prev_piece in recent:
                if start_char not in children:
                    break
                children, step, score = children[start_char]
                if (
                    step
                    and prev_score + score >= best_score
                    and is_valid_pair(prev_piece, step[0])
                ):
                    best_score, best_step = prev_score + score, step
            steps.append(best_step or (character, self._fallback(character)))
            if len(steps) > next_check:
                boundary = _find_convergence_point(steps, self.window)
                yield from _backtrack(boundary, steps)
                del steps[:boundary]
                next_check = len(steps) + max(self.window, len(steps) // 2)
        yield from _backtrack(len(steps) - 1, steps)

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span.

        Returns the fragments and the offset of each text's first fragment.
        """
        texts = texts.fill_null("").to_pylist()
        if self._verbatim:
            encoded = [(text and self._prefix + text).encode() for text in texts]
        else:
            encoded = [self._normalized(text).encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = ~self._joined[values[:-1], values[1:]]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(fragment_offsets), pa.py_buffer(data)
        fragments = pa.LargeStringArray.from_buffers(
            len(fragment_offsets) - 1, *buffers
        )
        return fragments, np.searchsorted(fragment_offsets, text_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unk_id = self._model.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self._model))
        surfaces = self._surfaces.take(np.where(in_vocabulary, ids, unk_id))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        pieces = pa.LargeListArray.from_arrays(
            offsets, surfaces, mask=id_lists.is_null()
        )
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = (
            raw and raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in texts
        )
        return pa.array(texts, pa.string())

    def _add(self, piece: str, piece_id: int, score: float) -> None:
        node = [self._endings]
        for character in reversed(piece):
            node = node[0].setdefault(character, [{}, None, 0.0])
        node[1:] = (piece, (piece_id,)), score
        encoded = piece.encode()
        for pair in zip(encoded, encoded[1:]):
            self._joined[pair] = True

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARKER, " ")

    def _fallback(self, character: str) -> tuple[int, ...]:
        if self._byte_ids:
            return tuple(self._byte_ids[byte] for byte in character.encode())
        return (self._model.unk_id(),)


class PieceModel(NamedTuple):
    """A serialised SentencePiece model, shipped to executors in the task closure."""

    content: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file through Spark, or by default from the local ``TOKENIZER_DIR``."""
        if path is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL), "rb"
            ) as file:
                return cls(file.read())
        return cls(bytes(spark.read.load(path, "binaryFile").first().content))


def encode_pieces(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add token ``ids`` and a ``round_trip`` flag for whether they decode to the original text.

    With byte fallback and no normalisation, every text round-trips: unlike SentencePiece, this
    preserves a literal space marker by encoding it as bytes. A null text gets null ids and an empty
    text an empty list. Ties between paths go to the longer last piece. Rows are encoded
    independently, and other columns pass through unless an added column overwrites them.
    """
    # Workers reuse broadcast values across tasks, so this acts as a per-worker fragment cache.
    worker_cache = documents.sparkSession.sparkContext.broadcast([])

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            vocabulary = Vocabulary(model.content)
            worker_cache.value.extend([vocabulary, _memoize(vocabulary.search)])
        vocabulary, search = worker_cache.value
        for batch in batches:
            for chunk in chunk_texts(batch):
                texts = batch[chunk]
                ids = _encode_texts(texts, vocabulary, search)
                round_trip = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    encoded = encode(column(text_column))
    return documents.withColumns({"ids": encoded.ids, "round_trip": encoded.round_trip})


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode the token ids in ``ids_column`` into ``text_column``.

    Null lists decode to null and control ids to empty strings. Null and out-of-vocabulary ids
    decode to the unknown piece, and invalid UTF-8 bytes to the replacement character.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Vocabulary(model.content).decode, batches)

    return df.withColumn(text_column, decode(column(ids_column)))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _find_convergence_point(steps: Sequence[Step], window: int) -> int:
    """Find the last boundary shared by the best paths to every possible start of a future piece."""
    active = set(range(len(steps) - window, len(steps)))
    while len(active) > 1:
        last = max(active)
        active.remove(last)
        active.add(last - len(steps[last][0]))
    return active.pop()


def _backtrack(boundary: int, steps: Sequence[Step]) -> Iterator[int]:
    reversed_ids = []
    while boundary:
        piece, ids = steps[boundary]
        reversed_ids += ids[::-1]
        boundary -= len(piece)
    return reversed(reversed_ids)


def _memoize(
    search: Callable[[str], Iterator[int]],
) -> Callable[[str], tuple[int, ...]]:
    cached = lru_cache(_CACHE_SIZE)(lambda fragment: tuple(search(fragment)))
    return lambda text: (
        cached(text) if len(text) <= _MAX_CACHED_LENGTH else tuple(search(text))
    )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, search: Callable[[str], tuple[int, ...]]
) -> pa.ListArray:
    fragments, offsets = vocabulary.fragments(texts)
    distinct, indices = dictionary_encode_words(fragments)
    encoded = pa.array(
        map(search, distinct.to_numpy(zero_copy_only=False)), pa.list_(pa.int32())
    )
    ids = encoded.take(indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(offsets), ids.values, mask=texts.is_null()
    )
