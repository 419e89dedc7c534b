"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent character n-grams of a text or a language. The out-of-place distance sums the
differences between each n-gram's rank in the document profile and in a language profile. The language with the
smallest distance is predicted.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, ranges
from candlemill.llm.frames import join_materialised, map_chunks, with_kernel_columns
from candlemill.workspace import materialise

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_NGRAM_LENGTH = 4
MIN_SCORE = 0.1
# Caps the number of profiles collected to the driver and sent to every task.
MAX_LANGUAGES = 2000

# A sort key holds the n-gram hash in its low bits and the row index within the chunk in the remaining bits.
NGRAM_BITS = 48
NGRAM_MASK = 2**NGRAM_BITS - 1
SCORING_CHUNK_BYTES = 2**16
COUNTING_CHUNK_BYTES = 2**20
CODE_POINTS_PER_BATCH = 2**17
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Inverted index of all profiles: ``grams[i]`` maps to the (language, rank) entries ``bounds[i]:bounds[i + 1]``."""

    languages: list[str]
    size: int
    longest_gram: int
    grams: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_ranks: np.ndarray


def fit_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE, longest_gram: int = MAX_NGRAM_LENGTH
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from the full ``text`` of every row where both are non-null.

    Frequency ties are broken by n-gram hash.
    """
    valid_rows = labelled.select("text", F.col("lang").cast("string")).dropna()
    kernel = partial(_count_by_language, longest_gram=longest_gram)
    chunk_counts = map_chunks(
        valid_rows,
        kernel,
        "lang string, gram bigint, count bigint",
        COUNTING_CHUNK_BYTES,
    )
    counts = materialise(
        chunk_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked = _prefilter_top_ngrams(counts, size).select(
        "lang", "gram", F.row_number().over(rank_window).alias("rank")
    )
    ranked = materialise(ranked.filter(F.col("rank") <= size))
    if ranked.filter(F.col("rank") == 1).count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it can hardly name languages."
        )
    entries = ranked.toArrow().sort_by("gram")
    languages, entry_languages = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams, entry_counts = np.unique(entries["gram"].to_numpy(), return_counts=True)
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        list(languages),
        size,
        longest_gram,
        ngrams,
        lengths_to_offsets(entry_counts),
        entry_languages,
        ranks,
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from each row's full ``text`` without a shuffle.

    The score is one minus the distance divided by its maximum: 1 for identical profiles, 0 for disjoint ones. Ties go
    to the language that sorts first. Texts that are null or contain no letters get ``und`` and 0, as do all texts if
    ``profiles`` has no languages.
    """
    kernel = partial(_detect_language, profiles=profiles)
    return with_kernel_columns(
        docs, kernel, ["text"], "lang_pred string, score double", SCORING_CHUNK_BYTES
    )


def filter_identified_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text contains letters and scores at least ``min_score`` for a known language.

    Rows are returned unchanged. If ``profiles`` has no languages to compare with, only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = with_language(docs.select("text", F.struct("*").alias("row")), profiles)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _prefilter_top_ngrams(counts: DataFrame, size: int) -> DataFrame:
    """Return a small superset of each language's top ``size`` n-grams, so no task has to rank a whole language.

    Counts are bucketed on a log scale, and a histogram of the buckets gives the lowest one each profile needs.
    """
    log_bucket = F.floor(8 * F.log2("count"))
    preceding = (
        Window.partitionBy("lang")
        .orderBy(F.desc("grade"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = materialise(
        counts.groupBy("lang", log_bucket.alias("grade"))
        .agg(F.count("*").alias("grams"))
        .withColumn("ahead", F.coalesce(F.sum("grams").over(preceding), F.lit(0)))
        .filter(F.col("ahead") < size)
        .groupBy("lang")
        .agg(F.min("grade").alias("lowest_grade"))
    )
    return join_materialised(counts, cutoffs, ["lang"]).filter(
        log_bucket >= F.col("lowest_grade")
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lower-cased words, delimited by single spaces, and each code point's row index."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.full(code_points.max() + 1, SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = char_map[code_points]
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint16), [len(text) for text in padded]
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1] | (row_ids[1:] != row_ids[:-1])
    keep_mask[0] = True
    return code_points[keep_mask], row_ids[keep_mask]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, longest_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group and return sorted (group, n-gram, count) arrays.

    ``group_ids`` gives each text's group. Spaces may only appear at the start or end of an n-gram.
    """
    code_points, row_ids = _extract_code_points(texts)
    batch_counts = []
    for start in range(0, len(code_points), CODE_POINTS_PER_BATCH):
        batch = slice(start, start + CODE_POINTS_PER_BATCH + longest_gram - 1)
        batch_keys = _compute_ngram_keys(
            code_points[batch].astype(np.uint64),
            group_ids[row_ids[batch]].astype(np.uint64),
            longest_gram,
        )
        batch_counts.append(np.unique(batch_keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*batch_counts))
    if len(batch_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return keys >> NGRAM_BITS, keys & NGRAM_MASK, counts


def _compute_ngram_keys(
    code_points: np.ndarray, group_ids: np.ndarray, longest_gram: int
) -> np.ndarray:
    """Return the sort keys of the n-grams that start within the first ``CODE_POINTS_PER_BATCH`` code points."""
    in_word = code_points != SPACE
    group_bits = group_ids << NGRAM_BITS
    hashes = code_points * GOLDEN_GAMMA
    valid = in_word
    keys = []
    for length in range(1, longest_gram + 1):
        candidate_keys = group_bits[: len(hashes)] | (hashes >> (64 - NGRAM_BITS))
        keys.append(
            candidate_keys[:CODE_POINTS_PER_BATCH][valid[:CODE_POINTS_PER_BATCH]]
        )
        hashes = (hashes[:-1] + code_points[length:]) * GOLDEN_GAMMA
        valid = (
            in_word[:-1] | in_word[1:]
            if length == 1
            else valid[:-1] & in_word[length - 1 : -1]
        )
    return np.concatenate(keys).view(np.int64)


def _count_by_language(
    texts: pa.Array, languages: pa.Array, longest_gram: int
) -> list[pa.Array | np.ndarray]:
    encoded = languages.dictionary_encode()
    language_ids, ngrams, counts = _count_ngrams(
        texts, encoded.indices.to_numpy(), longest_gram
    )
    return [encoded.dictionary.take(language_ids), ngrams, counts]


def _build_document_profiles(
    texts: pa.Array, size: int, longest_gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, n-gram, rank) arrays for the ``size`` most frequent n-grams of each text."""
    row_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), longest_gram)
    max_count = counts.max(initial=0)
    distinct_counts = np.bincount(row_ids, minlength=len(texts))
    # Packing the index into the sort key is several times faster than a stable argsort.
    sorted_keys = np.sort(
        (row_ids * max_count + max_count - counts) * len(row_ids)
        + np.arange(len(row_ids))
    )
    profile_sizes = np.minimum(distinct_counts, size)
    top_indices = sorted_keys[
        ranges(lengths_to_offsets(distinct_counts)[:-1], profile_sizes)
    ] % len(row_ids)
    return row_ids[top_indices], ngrams[top_indices], ranges(0, profile_sizes)


def _detect_language(
    texts: pa.Array, profiles: LanguageProfiles
) -> list[pa.Array | np.ndarray]:
    row_ids, ngrams, ranks = _build_document_profiles(
        texts, profiles.size, profiles.longest_gram
    )
    vocab_ids = (
        pc.index_in(ngrams, pa.array(profiles.grams))
        .fill_null(len(profiles.grams))
        .to_numpy()
    )
    entry_counts = np.diff(profiles.bounds, append=profiles.bounds[-1])[vocab_ids]
    entries = ranges(profiles.bounds[vocab_ids], entry_counts)
    ngram_indices = np.repeat(np.arange(len(row_ids)), entry_counts)
    # An n-gram missing from a language profile gets the maximum penalty, so only shared n-grams reduce the distance.
    entry_scores = profiles.size - np.abs(
        profiles.entry_ranks[entries] - ranks[ngram_indices]
    )
    labels = [*profiles.languages, UNDETERMINED]
    flat_indices = (
        row_ids[ngram_indices] * len(labels) + profiles.entry_languages[entries]
    )
    raw_scores = np.bincount(
        flat_indices, entry_scores, len(texts) * len(labels)
    ).reshape(len(texts), -1)
    max_distance = profiles.size * np.maximum(
        np.bincount(row_ids, minlength=len(texts)), 1
    )
    has_letter = np.array(
        [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
    )
    predictions = np.where(has_letter, raw_scores.argmax(axis=1), len(labels) - 1)
    return [
        pa.array(labels).take(predictions),
        has_letter * raw_scores.max(axis=1) / max_distance,
    ]
