"""Helpers for processing text batches as flat NumPy arrays on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# Maps each byte value to a class. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that the chunk size limit also bounds the row count.
ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size`` each. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunk_slices(texts: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that chunk a string or list column, keeping task memory independent of Spark's batch size."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    return iter_slices_by_size(
        length_fn(texts).fill_null(0).to_numpy() + ROW_BYTES, max_size
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenSpans:
    """The tokens of a batch of texts, stored as spans of ``data``. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes = WORD_CLASSES) -> TokenSpans:
        """Tokenise texts by byte class, splitting on ASCII whitespace by default."""
        text_bytes, offsets = flatten_to_bytes(texts)
        data = text_bytes.tobytes()
        class_ids = np.frombuffer(
            b"\0" + data.translate(byte_classes) + b"\0", np.uint8
        )
        is_boundary = class_ids[1:] != class_ids[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & (class_ids[1:] > 0))
        ends = np.flatnonzero(is_boundary & (class_ids[:-1] > 0))
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, processing it in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        block_counts = (self.lengths + 7) >> 3
        token_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        byte_offsets = 8 * ranges(0, block_counts)
        blocks = (
            uint64_view[self.starts[token_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[token_indices] - byte_offsets, 8)]
        )
        remaining_bytes = (self.lengths[token_indices] - byte_offsets).astype(np.uint64)
        return np.add.reduceat(
            mix64(blocks + remaining_bytes * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts)[:-1],
        )
