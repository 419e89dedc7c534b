"""SentencePiece encoding and decoding with the unigram model (Kudo 2018).

Text is segmented into the pieces with the highest total log score, found by Viterbi search over the matches of a
double-array trie. Out-of-vocabulary characters fall back to one piece per UTF-8 byte. The text isn't normalised,
and literal whitespace markers are encoded as bytes, so the round trip is lossless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from candlemill.llm.arrays import (
    build_binary_array,
    iter_chunk_slices,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_slices_by_size,
)
from candlemill.llm.frames import with_kernel_columns
from candlemill.llm.trie import END, NONE, DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, the unknown piece's surface form, and its penalty relative to the lowest score.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0

# Chunks are large because words are deduplicated per chunk. The Viterbi search itself runs on small batches of words.
ENCODING_CHUNK_BYTES = 2**22
LATTICE_BYTES = 2**16
DECODING_CHUNK_IDS = 2**17
SPACE = ord(" ")
# The search uses fixed-point scores so that equal sums compare exactly equal.
SCORE_SCALE = 2**16
NO_PIECE = -(2**62)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary holding each id's surface bytes and log score, and a trie of the matchable pieces."""

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> PieceModel:
        """Build a model from normal pieces and log scores by id, the 256 byte ids, and control ids with no text."""
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece, _ in pieces.values()
        ):
            raise ValueError("Pieces that reach across words are not supported.")
        normal = {
            piece_id: piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece_id, (piece, _) in pieces.items()
        }
        surface_by_id = normal | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surface_by_id |= dict.fromkeys(control_ids, b"")
        surfaces = [
            surface_by_id.get(piece_id, UNKNOWN_SURFACE.encode())
            for piece_id in range(max(surface_by_id) + 1)
        ]
        scores = np.full(
            len(surfaces),
            min((score for _, score in pieces.values()), default=0) - FALLBACK_PENALTY,
        )
        scores[list(pieces)] = [score for _, score in pieces.values()]
        trie = DoubleArrayTrie.of(
            {surface: piece_id for piece_id, surface in normal.items()}
        )
        return cls(
            pa.array(surfaces, pa.large_binary()), scores, trie, np.array(byte_ids)
        )

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a ``.model`` file with byte fallback, defaulting to the one in ``TOKENIZER_DIR``.

        Executors don't need the file. Unigram scores are used unchanged. A BPE model stores merge ranks instead,
        in id order, which are converted to log probabilities using Zipf's law.
        """
        sp = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(sp.get_piece_size())
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, byte_ids)):
            raise ValueError("The model has no byte pieces to fall back on.")
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(sp.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        pieces = dict(zip(normal_ids, zip(sp.id_to_piece(normal_ids), scores)))
        return cls.of(pieces, byte_ids, list(filter(sp.is_control, ids)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, prepending a whitespace marker to non-empty texts."""
        texts = texts.cast(pa.large_binary())
        data, offsets = flatten_to_bytes(
            pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
            )
        )
        # Spaces only occur at the start of a piece, so each word with its leading spaces is segmented independently.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        batches = list(_batch_by_length(pc.binary_length(words.dictionary).to_numpy()))
        encoded_batches = [
            self._viterbi(words.dictionary.take(indices)) for indices in batches
        ]
        positions = np.argsort(
            np.concatenate([np.empty(0, int), *batches]), kind="stable"
        )
        ids_by_word = (
            pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(positions[words.indices])
        )
        id_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(
            id_offsets, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, converting whitespace markers to spaces and stripping the leading one."""
        ids = id_lists.flatten().fill_null(NONE).to_numpy()
        known_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        data, offsets = flatten_to_bytes(
            self.surfaces.take(known_ids).fill_null(UNKNOWN_SURFACE.encode())
        )
        text_bytes = build_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return [
            text.removeprefix(b" ").decode(errors="replace") if is_valid else None
            for text, is_valid in zip(
                text_bytes.to_pylist(), id_lists.is_valid().to_pylist()
            )
        ]

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Find the best segmentation for a batch of similar-length words, using a vectorised backward pass."""
        data, offsets = flatten_to_bytes(words)
        lengths = np.diff(offsets)
        in_word = np.arange(lengths.max() + 1) < lengths[:, None]
        padded = np.full(in_word.T.shape, END, np.int16)
        padded.T[in_word] = data
        matches = list(self.trie.matches(padded))

        # Pack each piece id into the low bits of its score, so a single max yields both the best score and its id.
        id_mask = 2 ** len(self.scores).bit_length() - 1
        packed = np.round(self.scores * SCORE_SCALE).astype(np.int64) * (
            id_mask + 1
        ) + np.arange(len(self.scores))
        packed = np.append(packed, NO_PIECE)
        lattice = np.full((len(matches), *padded.shape), NO_PIECE)
        for layer, (starts, ids) in zip(lattice, matches):
            layer.ravel()[starts] = packed.take(ids)
        # Initialise each position with its byte fallback piece. Padding past the end of a word scores zero.
        choices = np.append(packed[self.byte_ids], 0).take(padded)
        best_scores = np.zeros(padded.shape, np.int64)
        for position in reversed(range(len(padded) - 1)):
            suffix_scores = best_scores[position + 1 :][: len(lattice)]
            best_match = (lattice[: len(suffix_scores), position] + suffix_scores).max(
                axis=0, initial=NO_PIECE
            )
            choices[position] = np.maximum(
                best_match, choices[position] + best_scores[position + 1]
            )
            best_scores[position] = choices[position] & ~id_mask

        strides = pc.binary_length(self.surfaces).to_numpy() * len(lengths)
        path_ids = np.full(padded.shape, NONE, np.int32)
        positions = np.arange(len(lengths))
        while len(positions):
            path_ids.ravel()[positions] = ids = choices.take(positions) & id_mask
            positions = positions + strides.take(ids)
            positions = positions[padded.take(positions) != END]
        on_path = path_ids.T != NONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(on_path.sum(axis=1)),
            path_ids.T.compress(on_path.ravel()),
        )


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield word indices in batches of bounded size, within which lengths differ by less than 50%."""
    buckets = (2 * np.log2(lengths)).astype(int)
    for bucket in np.flatnonzero(np.bincount(buckets)):
        indices = np.flatnonzero(buckets == bucket)
        yield from (
            indices[batch]
            for batch in iter_slices_by_size(lengths[indices], LATTICE_BYTES)
        )


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` for the full ``text``, and a ``round_trip`` flag for whether they decode to the original.

    Null text gives null ids and empty text an empty list. Ties between segmentations are broken by the higher
    first piece id. Each input row produces one output row, without a shuffle.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        decoded = [
            text
            for chunk in iter_chunk_slices(ids, DECODING_CHUNK_IDS)
            for text in model.decode(ids[chunk])
        ]
        return [ids, pc.equal(pa.array(decoded, texts.type), texts).fill_null(True)]

    return with_kernel_columns(
        docs,
        encode,
        ["text"],
        "piece_ids array<int>, round_trip boolean",
        ENCODING_CHUNK_BYTES,
    )


def with_decoded_text(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``piece_ids``.

    A null list gives null. Control ids decode to an empty string, null and unknown ids to ``⁇``, and invalid
    UTF-8 bytes to the replacement character.
    """
    return with_kernel_columns(
        encoded,
        lambda ids: [model.decode(ids)],
        ["piece_ids"],
        "text string",
        DECODING_CHUNK_IDS,
    )
