"""Substring deduplication (Lee et al. 2022) with a minimiser-sampled suffix array (Grabowski, Raniszewski 2015).

A word is removed if it is in a window of ``min_words`` words that also occurs earlier, ordered by ``doc_id`` and
position. The first occurrence of a passage is therefore kept.

1. Each window selects an *anchor*: the start of its n-gram of ``anchor_words`` words with the minimum hash. Identical
   windows select the same offset, and adjacent windows usually share an anchor, so about one suffix in 18 is sampled.
2. Suffixes with a unique anchor cannot match and are filtered out. The rest are sorted.
3. Comparing adjacent suffixes extends matches to the right: suffixes with a common prefix of a given length form a run.
   Within a run, matches are extended to the left until they span a window.
4. Frequent anchors are salted across shards. The first occurrences in each shard are then compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import GOLDEN_GAMMA, TokenSpans, mix64, ranges
from candlemill.llm.frames import (
    DOCUMENT_TYPE,
    document_key,
    pack_rows_with_key,
    map_chunks,
    with_kernel_columns,
)
from candlemill.llm.steps import materialise_step
from candlemill.operators.joins import lookup_join

POSITION_MASK = np.uint64(2**32 - 1)
SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PassageConfig:
    """Deduplication settings. ``min_words`` is the minimum passage length; the other two only affect performance."""

    min_words: int = 50
    anchor_words: int = 16
    suffixes_per_share: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor needs at least one word, and must fit into a passage."
            )

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_words - self.anchor_words + 1


def find_duplicate_spans(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return zero-based word spans (``document``, ``start``, ``end``) covering all but the first copy of a passage."""
    compare = partial(_compare_sorted_suffixes, passages=passages)
    spans = materialise_step(
        _find_duplicate_suffixes(docs.select("text", document_key()), passages)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "suffix")
        .mapInArrow(
            compare, f"document {DOCUMENT_TYPE}, start int, end int, open_window bigint"
        )
    )
    unresolved = spans.filter(F.col("open_window").isNotNull())
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document", "start")
    first_occurrences = unresolved.groupBy("open_window").agg(
        F.min(sort_key).alias("first")
    )
    duplicates = lookup_join(unresolved, first_occurrences, ["open_window"]).filter(
        sort_key != F.col("first")
    )
    return (
        spans.filter(F.col("open_window").isNull())
        .unionByName(duplicates.drop("first"))
        .drop("open_window")
    )


def remove_duplicate_spans(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_words`` columns.

    Words are split on ASCII whitespace of any kind and compared exactly, by 64-bit hash. Repeats within a document
    also count. Null ids sort last. Duplicate rows are treated as one document and have the same spans removed.
    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty.
    """
    spans = materialise_step(
        find_duplicate_spans(docs, passages)
        .groupBy("document")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    # Force a sort-merge join: span lists compress too well for their stored size to show whether a broadcast is safe.
    joined = pack_rows_with_key(docs).join(spans.hint("merge"), "document", "left")
    deduped = with_kernel_columns(
        joined,
        _remove_spans,
        ["row.text", "spans"],
        f"text string, removed_spans {SPANS_TYPE}",
    )
    removed_words = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("removed_spans", F.col("removed_spans"))
    )
    return deduped.select(
        row.withField("removed_words", removed_words).alias("row")
    ).select("row.*")


def _find_duplicate_suffixes(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the suffix at each repeated anchor, truncated to the windows that selected it."""
    anchor_schema = (
        f"document {DOCUMENT_TYPE}, anchor bigint, position int, before int, after int"
    )
    anchors = materialise_step(
        map_chunks(texts, partial(_select_anchors, passages=passages), anchor_schema)
    )
    repeated = materialise_step(
        anchors.groupBy("anchor")
        .count()
        .filter(F.col("count") > 1)
        .select(
            "anchor",
            F.ceil(F.col("count") / passages.suffixes_per_share).alias("shares"),
        )
    )
    bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("document", "position"), "shares")
    ).alias("bucket")
    location = F.struct(
        bucket, (F.col("shares") > 1).alias("shared"), "position", "before", "after"
    )
    locations = (
        anchors.join(repeated, "anchor")
        .groupBy("document")
        .agg(F.collect_set(location).alias("places"))
    )
    joined = (
        texts.dropDuplicates(["document"])
        .join(locations, "document")
        .select("text", "document", "places")
    )
    schema = f"document {DOCUMENT_TYPE}, bucket bigint, shared boolean, position int, suffix binary, leftwards binary"
    return map_chunks(joined, _extract_suffixes, schema)


def _select_anchors(
    texts: pa.Array, documents: pa.Array, passages: PassageConfig
) -> list[pa.Array | np.ndarray]:
    """Return each anchor's document, hash and position, and the word counts its windows cover before and from it."""
    words = TokenSpans.of(texts)
    hashes, doc_idx = words.hashes(), words.owners()
    ngram_hashes = hashes
    for length in range(1, passages.anchor_words):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[length:]
    ngram_hashes = mix64(ngram_hashes)
    # Pack the position into the low bits so the minimum also identifies the n-gram, with ties going to the leftmost.
    minima = (ngram_hashes & ~POSITION_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while width < passages.choices:
        step = min(width, passages.choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts = np.flatnonzero(
        doc_idx[: len(minima)] == doc_idx[passages.min_words - 1 :]
    )
    minimisers = (minima[window_starts] & POSITION_MASK).view(np.int64)
    first = np.flatnonzero(np.diff(minimisers, prepend=-1))
    last = np.flatnonzero(np.diff(minimisers, append=-1))
    pos = minimisers[first]
    extents = [
        pos - window_starts[first],
        window_starts[last] + passages.min_words - pos,
    ]
    return [
        documents.take(doc_idx[pos]),
        ngram_hashes[pos].view(np.int64),
        pos - words.bounds[doc_idx[pos]],
        *extents,
    ]


def _extract_suffixes(
    texts: pa.Array, documents: pa.Array, places: pa.ListArray
) -> list[pa.Array | list[bytes]]:
    """Extract the suffix at each anchor location, and its left context in reverse word order.

    Every word in a suffix ends with a space, so suffixes with the same leading words sort next to each other.
    """
    doc_idx = pc.list_parent_indices(places)
    bucket, is_sharded, position, before, after = places.flatten().flatten()
    words = [text.split() for text in texts.cast(pa.large_binary()).to_pylist()]
    suffixes, left_contexts = [], []
    for row, pos, n_left, n_right in zip(
        *(col.to_numpy().tolist() for col in (doc_idx, position, before, after))
    ):
        suffixes.append(b" ".join(words[row][pos : pos + n_right]) + b" ")
        left_contexts.append(b" ".join(words[row][pos - n_left : pos][::-1]))
    return [
        documents.take(doc_idx),
        bucket,
        is_sharded,
        position,
        suffixes,
        left_contexts,
    ]


def _compare_sorted_suffixes(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Compare a partition's sorted suffixes batch by batch, buffering each bucket until it is complete."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield _find_later_occurrences(rows[:last_bucket_start], passages)
        buffered = [rows[last_bucket_start:]]
    yield from (_find_later_occurrences(rows, passages) for rows in buffered)


def _find_later_occurrences(
    suffixes: pa.RecordBatch, passages: PassageConfig
) -> pa.RecordBatch:
    """Return, for each suffix, the span of its windows that have an earlier occurrence in the same bucket.

    If the anchor is sharded, the remaining windows may still occur earlier in another shard. They are emitted with
    their hash in ``open_window``.
    """
    right, right_lengths = _build_word_hash_matrix(
        suffixes["suffix"], passages.min_words
    )
    left, left_lengths = _build_word_hash_matrix(
        suffixes["leftwards"], passages.choices
    )
    buckets = suffixes["bucket"].to_numpy()
    pos = suffixes["position"].to_numpy()
    is_sharded = suffixes["shared"].to_numpy(zero_copy_only=False)
    match_lengths = np.logical_and.accumulate(right[:, 1:] == right[:, :-1]).sum(axis=0)
    common_prefix_lengths = np.concatenate(
        ([0], match_lengths * (buckets[1:] == buckets[:-1]))
    )
    right_hashes = mix64(
        right + GOLDEN_GAMMA * np.arange(len(right), dtype=np.uint64)[:, None]
    ).cumsum(axis=0)

    occurrences = pa.table(
        [*suffixes["document"].flatten(), pos],
        names=["doc_id", "text_hash", "position"],
    )
    sorted_idx = pc.sort_indices(
        occurrences, [(name, "ascending") for name in occurrences.column_names]
    ).to_numpy()
    left_hash = np.zeros(len(pos), np.uint64)
    start = pos.copy()
    end = pos.copy()
    unresolved_windows = []
    for n_left in range(passages.choices):
        n_right = passages.min_words - n_left
        run_ids = np.cumsum(common_prefix_lengths < n_right, dtype=np.uint64)
        rows = sorted_idx[
            ((left_lengths >= n_left) & (right_lengths >= n_right))[sorted_idx]
        ]
        first_idx = np.unique(
            left_hash[rows] + run_ids[rows] * GOLDEN_GAMMA, return_index=True
        )[1]
        dup_rows = np.delete(rows, first_idx)
        unresolved = rows[first_idx][is_sharded[rows[first_idx]]]
        start[dup_rows], end[dup_rows] = pos[dup_rows] - n_left, np.maximum(
            end[dup_rows], pos[dup_rows] + n_right
        )
        hashes = left_hash[unresolved] + right_hashes[n_right - 1, unresolved]
        unresolved_windows.append(
            (
                unresolved,
                pos[unresolved] - n_left,
                pos[unresolved] + n_right,
                hashes.view(np.int64),
            )
        )
        left_hash = mix64(left_hash + left[n_left])

    span_rows = np.flatnonzero(end > start)
    parts = [
        (
            span_rows,
            start[span_rows],
            end[span_rows],
            pa.nulls(len(span_rows), pa.int64()),
        ),
        *unresolved_windows,
    ]
    names = ["document", "start", "end", "open_window"]
    documents = suffixes["document"]
    return pa.concat_batches(
        [
            pa.record_batch([documents.take(rows), *columns], names)
            for rows, *columns in parts
        ]
    )


def _build_word_hash_matrix(
    texts: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word hashes with one column per text, and each text's word count."""
    words = TokenSpans.of(texts)
    matrix = np.zeros((max_words, len(texts)), np.uint64)
    counts = np.diff(words.bounds)
    matrix[ranges(0, counts), words.owners()] = words.hashes()
    return matrix, counts


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[list]:
    """Remove each span's words and their trailing whitespace, and return the cleaned texts and merged spans."""
    words = TokenSpans.of(texts)
    doc_idx = pc.list_parent_indices(spans).to_numpy()
    # Pad each text with one extra position so that spans from different texts are never merged.
    offsets = words.bounds + np.arange(len(texts) + 1)
    starts, ends = (
        offsets[doc_idx] + col.to_numpy() for col in spans.flatten().flatten()
    )
    in_span = (
        np.bincount(starts, minlength=offsets[-1])
        - np.bincount(ends, minlength=offsets[-1])
    ).cumsum() > 0
    span_bounds = np.flatnonzero(np.diff(in_span, prepend=False)).reshape(-1, 2)
    merged_spans = [[] for _ in range(len(texts))]
    for row, span in zip(
        np.searchsorted(offsets, span_bounds[:, 0], "right") - 1, span_bounds
    ):
        merged_spans[row].append(tuple((span - offsets[row]).tolist()))

    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    text_start = 0
    for row, text in enumerate(cleaned_texts):
        if merged_spans[row]:
            word_starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]] - text_start,
                len(text),
            )
            byte_bounds = [0, *word_starts[np.ravel(merged_spans[row])], len(text)]
            cleaned = b"".join(
                text[start:end]
                for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
            )
            cleaned_texts[row] = (
                cleaned.rstrip() if byte_bounds[-2] == len(text) else cleaned
            )
        text_start += len(text or b"")
    return [cleaned_texts, merged_spans]
