"""A smoothed word unigram model, used as a baseline for language model scores.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token; tokens are identified by 64-bit
hashes. The vocabulary grows with the corpus, so it is kept in a DataFrame. Only a bounded number of the most frequent
words are sent to the tasks; the rest contain no hot keys and are looked up with a join.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import TokenSpans, iter_chunk_slices
from candlemill.llm.frames import document_key, map_chunks, with_kernel_columns
from candlemill.workspace import materialise

SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 2**19
EOS_TOKEN = 0

# Hashing is fastest on small chunks, whereas counting pre-aggregates more effectively on large ones.
HASHING_CHUNK_BYTES = 2**18
COUNTING_CHUNK_BYTES = 2**25


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialised DataFrame with each token's hash (``word``) and ``count``."""

    def count_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(
            [
                _hash_tokens(texts[chunk])[0]
                for chunk in iter_chunk_slices(texts, HASHING_CHUNK_BYTES)
            ]
        )
        return np.unique(tokens, return_counts=True)

    # Shuffle first: the chunks are already aggregated, so Spark's map-side aggregation would gain little.
    chunk_counts = map_chunks(
        docs.select("text"),
        count_tokens,
        "word bigint, count bigint",
        COUNTING_CHUNK_BYTES,
    )
    return materialise(
        chunk_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def compute_baseline_scores(
    docs: DataFrame, counts: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each distinct ``document``.

    The score sums ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over the tokens, where ``c`` is a token's count, ``N`` the
    sum of all counts and ``V`` the vocabulary size. A null text is treated as empty, so it has only the EOS token.
    """
    freq_bin = F.floor(4 * F.log2("count")).alias("grade")
    bins = (
        counts.groupBy(freq_bin)
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .toPandas()
    )
    total = int(bins["tokens"].sum())
    vocab_size = int(bins["words"].sum())
    bins = bins.sort_values("grade", ascending=False)
    frequent = counts.where(
        freq_bin.isin(bins["grade"][bins["words"].cumsum() <= max_frequent].tolist())
    ).toArrow()
    log_counts = np.log10(frequent["count"].to_numpy() + SMOOTHING)
    score_fn = partial(
        _score_frequent_words,
        words=pd.Index(frequent["word"].to_numpy()),
        log_counts=np.append(log_counts, 0),
    )
    partial_scores = materialise(
        with_kernel_columns(
            docs.select(document_key(), "text"),
            score_fn,
            ["text"],
            "n_tokens bigint, frequent_score double, n_rare bigint, rare_words array<bigint>",
            HASHING_CHUNK_BYTES,
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_score"),
        )
    )
    n_unknown = F.col("n_rare") - F.coalesce("rare_known", F.lit(0))
    log_sum = (
        F.col("frequent_score")
        + F.coalesce("rare_score", F.lit(0.0))
        + n_unknown * math.log10(SMOOTHING)
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .select(
            "document",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (
                log_sum
                - F.col("n_tokens") * math.log10(total + SMOOTHING * (vocab_size + 1))
            ).alias("base_score"),
        )
        .dropDuplicates(["document"])
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of the text boundaries."""
    words = TokenSpans.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], EOS_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _score_frequent_words(
    texts: pa.Array, words: pd.Index, log_counts: np.ndarray
) -> list[np.ndarray | pa.Array]:
    """Score frequent words and collect rare ones. ``log_counts`` must end in a zero, used for lookup misses."""
    tokens, bounds = _hash_tokens(texts)
    word_idx = words.get_indexer(tokens)
    rare_idx = np.flatnonzero(word_idx < 0)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_idx, bounds), tokens[rare_idx]
    )
    return [
        np.diff(bounds),
        np.add.reduceat(log_counts[word_idx], bounds[:-1]),
        rare_words.value_lengths(),
        rare_words,
    ]
