"""Test subword encoding against exhaustive search and SentencePiece, and check encode/decode round trips."""

from __future__ import annotations

import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlemill.llm.pieces import PieceModel, with_decoded_text, with_piece_ids
from tests.llm.samples import make_edge_case_rows, generate_text, table

# Synthetic vocabulary for which greedy longest-match segmentation is often suboptimal.
PIECE_SCORES = {
    "▁": -2.1,
    "a": -2.7,
    "b": -3.3,
    "é": -4.9,
    "ab": -3.7,
    "ba": -6.4,
    "▁a": -4.4,
    "▁ab": -7.9,
    "abé": -5.2,
}
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def serialize_unigram_model() -> bytes:
    """Serialize the vocabulary as a SentencePiece unigram model protobuf with no text normalisation."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    entries += [(piece, score, NORMAL) for piece, score in PIECE_SCORES.items()]
    pieces = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_extra_spaces = b"\x20\x00"
    settings = encode_field(2, unigram_with_byte_fallback) + encode_field(
        3, keep_extra_spaces
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + settings


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> PieceModel:
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(serialize_unigram_model())
    return PieceModel.load(str(path))


@pytest.fixture(scope="module")
def public() -> PieceModel:
    return PieceModel.load()


def best_segmentation_score(text: str) -> float:
    prefixes = [piece for piece in PIECE_SCORES if text.startswith(piece)]
    return max(
        (
            PIECE_SCORES[piece] + best_segmentation_score(text[len(piece) :])
            for piece in prefixes
        ),
        default=0,
    )


@given(st.text("abé ", min_size=1, max_size=12))
def test_encode_finds_highest_scoring_segmentation(small, text):
    ids = small.encode(pa.array([text]))[0].as_py()
    assert small.scores[ids].sum() == pytest.approx(
        best_segmentation_score(f" {text}".replace(" ", "▁"))
    )


@given(st.lists(st.text("aabbé z\n😀", max_size=30), min_size=1, max_size=5))
def test_piece_ids_match_sentencepiece(small, texts):
    processor = SentencePieceProcessor(model_proto=serialize_unigram_model())
    assert small.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


@given(st.lists(st.none() | st.text(), min_size=1, max_size=5))
def test_round_trip_preserves_arbitrary_text(public, texts):
    assert public.decode(public.encode(pa.array(texts, pa.string()))) == texts


def test_scores_from_merge_ranks_encode_common_words_as_single_pieces(public):
    assert len(public.encode(pa.array(["the price of the market"]))[0]) == 5


def test_dataframe_round_trip_preserves_edge_case_and_long_texts(spark, public):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 200_000, "xc")),
        (2, "<s> <unk> <0x41>"),
    ]
    encoded_df = with_piece_ids(
        table(spark, rows).withColumn("piece_ids", F.lit("own")), public
    )
    decoded_rows = with_decoded_text(encoded_df.drop("text"), public).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(rows)
    assert all(row.round_trip for row in decoded_rows)
    assert {row.text: row.piece_ids for row in decoded_rows if not row.text} == {
        None: None,
        "": [],
    }
    assert with_piece_ids(table(spark, []), public).collect() == []


def test_decode_handles_special_ids_invalid_ids_and_incomplete_utf8(spark, small):
    lead_byte_id = 2 + 0xC3
    word_start_a_id = 258 + list(PIECE_SCORES).index("▁a")
    id_sequences = [
        [1, word_start_a_id, word_start_a_id],
        [word_start_a_id, 0, None, -5, 9999],
        [lead_byte_id],
    ]
    ids_df = table(spark, zip(id_sequences), "piece_ids array<int>")
    assert [row.text for row in with_decoded_text(ids_df, small).collect()] == [
        "a a",
        "a" + " ⁇ " * 4,
        "�",
    ]
