"""Tests for SentencePiece encoding: round trips and optimality against full-text Viterbi search."""

import math
import os
import random

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor

from tallymark.llm.pieces import PieceModel, Vocabulary, decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows, create_dataframe

# Append these to a serialised model to set its type to unigram or to remove extra whitespace.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"

TEXTS = [
    "Unbelievably, the internationalisation of 12345 things went well.",
    "Größere Übungen, déjà vu, 東京都の天気, привет, 🦩\tend\n",
    "".join(random.Random(0).choices("etaoinshr", k=3000)),
    "-" * 301 + "a" * 100,
]


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark)


def encode_texts(spark, model, texts):
    return encode_pieces(make_documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )


def test_texts_round_trip_through_both_decoders(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS,
        *TEXTS,
        " ",
        " " * 70 + "x",
        "a▁b <s> <0x41>",
        generate_text(0, 400_000),
    ]
    rows = decode_pieces(
        encode_texts(spark, model, texts), model, text_column="again"
    ).collect()
    assert [row.again for row in rows] == texts
    assert all(row.round_trip for row in rows) and [row.ids for row in rows[:2]] == [
        None,
        [],
    ]
    processor = SentencePieceProcessor(model_proto=model.content)
    assert [processor.decode(row.ids) for row in rows[1:]] == texts[1:]


def test_ids_match_reference_bpe_encoder(spark, model):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model.content)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *TEXTS,
        *(f"x{character * count}y" for character in " -a=" for count in range(70)),
        *("".join(rng.choices(pieces, k=100)) for _ in range(200)),
    ]
    assert [
        row.ids for row in encode_texts(spark, model, texts).collect()
    ] == processor.encode(texts)


def test_unigram_segmentation_is_optimal(spark, model):
    model = PieceModel(model.content + UNIGRAM_MODEL_PROTO)
    processor = SentencePieceProcessor(model_proto=model.content)
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(259, len(processor))
    }
    texts = [TEXTS[0], *TEXTS[2:], "a  b" + " " * 40]
    for text, row in zip(texts, encode_texts(spark, model, texts).collect()):
        normalized, best_scores = processor.normalize(text), [0.0]
        for end in range(1, len(normalized) + 1):
            starts = range(max(end - 16, 0), end)
            best_scores.append(
                max(
                    best_scores[start] + scores.get(normalized[start:end], -math.inf)
                    for start in starts
                )
            )
        assert sum(map(processor.get_score, row.ids)) == best_scores[-1]


@pytest.mark.parametrize(
    "changes",
    [UNIGRAM_MODEL_PROTO, UNIGRAM_MODEL_PROTO + REMOVE_EXTRA_WHITESPACE_PROTO],
)
def test_ids_match_reference_unigram_encoder(spark, model, changes):
    unigram_model = PieceModel(model.content + changes)
    texts = [
        "The quick brown fox jumps over seventeen lazy dogs.",
        "Größere Übungen, déjà vu",
    ]
    texts += ["  squeezed   text "] * (changes != UNIGRAM_MODEL_PROTO)
    expected = SentencePieceProcessor(model_proto=unigram_model.content).encode(texts)
    assert [
        row.ids for row in encode_texts(spark, unigram_model, texts).collect()
    ] == expected


def test_search_yields_ids_incrementally(model):
    characters = iter(TEXTS[2])
    next(Vocabulary(model.content).search(characters))
    assert len(list(characters)) > len(TEXTS[2]) - 100


def test_decode_handles_control_and_invalid_ids(spark, model):
    ids_df = create_dataframe(
        spark, [([1, 2],), ([None, -1, 10**6],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert_rows(
        decode_pieces(ids_df, model).select(trim("text")), [("",), ("⁇  ⁇  ⁇",), ("�",)]
    )


def test_model_loads_from_path_and_handles_empty_input(spark, model):
    assert (
        PieceModel.load(spark, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
        == model
    )
    assert_rows(encode_texts(spark, model, []), [])
