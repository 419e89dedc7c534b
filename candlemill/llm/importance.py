"""Data selection by importance resampling (Xie et al. 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to target text and one to the raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import GOLDEN_GAMMA, WHITESPACE, TokenSpans, mix64
from candlemill.llm.frames import (
    document_key,
    join_materialised,
    pack_rows_with_key,
    map_chunks,
    uniform,
    with_kernel_columns,
)
from candlemill.operators.ranking import with_row_number
from candlemill.workspace import materialise

NUM_BUCKETS = 2**14
# Treat runs of punctuation as separate tokens because they are a strong quality signal.
TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Estimate ``ln(p_target / p_raw)`` for each hash bucket from every ``text`` in both DataFrames.

    The raw model uses add-one smoothing. The target model gets the same total pseudo-count, distributed according to
    the raw model, so with no target text all log ratios are zero and sampling is uniform.
    """
    target_counts = _collect_bucket_counts(target, buckets)
    raw_counts = _collect_bucket_counts(raw, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add each row's ``n_features`` and ``log_weight``. Both are zero for a null or blank text."""

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        row_ids, features = _hash_features(texts, len(log_ratios))
        return [
            np.bincount(row_ids, minlength=len(texts)),
            np.bincount(row_ids, log_ratios[features], len(texts)),
        ]

    return with_kernel_columns(
        docs, compute_log_weights, ["text"], "n_features bigint, log_weight double"
    )


def gumbel_top_k(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Rank rows by Gumbel-perturbed log weight and flag the top ``k``.

    Each output row has ``document``, ``n_features``, ``log_weight``, ``gumbel_key``, ``draw`` (the 1-based rank) and
    ``selected``. Exactly ``k`` rows are selected, or all if there are fewer. The noise is a hash of the document and
    the seed, so duplicates get consecutive ranks. Ranking uses a range-partitioned sort, so ``k`` can be any size.
    """
    weighted = materialise(
        with_log_weights(docs.select(document_key(), "text"), log_ratios).drop("text")
    )
    gumbel_key = F.col("log_weight") - F.ln(-F.ln(uniform("document", F.lit(seed))))
    perturbed = weighted.withColumns(
        {"gumbel_key": gumbel_key, "split": F.spark_partition_id()}
    )
    ranked = with_row_number(
        perturbed, [F.desc("gumbel_key"), "document", "split"], "draw"
    )
    return ranked.drop("split").withColumn("selected", F.col("draw") <= k)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`gumbel_top_k`, keeping all columns and duplicate rows."""
    selected = materialise(
        gumbel_top_k(docs, log_ratios, k, seed).filter("selected").select("document")
    )
    return join_materialised(
        pack_rows_with_key(docs), selected, ["document"], "semi"
    ).select("row.*")


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    chunk_counts = map_chunks(
        docs.select("text"),
        partial(_count_features, buckets=buckets),
        "bucket int, count bigint",
    )
    totals = chunk_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _count_features(texts: pa.Array, buckets: int) -> list[np.ndarray]:
    counts = np.bincount(_hash_features(texts, buckets)[1])
    return [np.flatnonzero(counts), counts[counts > 0]]


def _hash_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = TokenSpans.of(pc.ascii_lower(texts), TOKEN_CLASSES)
    row_ids = tokens.owners()
    unigrams = tokens.hashes()
    same_row = row_ids[1:] == row_ids[:-1]
    bigrams = mix64(unigrams[:-1] * GOLDEN_GAMMA + unigrams[1:])[same_row]
    features = np.concatenate((unigrams, bigrams)) % np.uint64(buckets)
    return np.concatenate((row_ids, row_ids[1:][same_row])), features.view(np.int64)
