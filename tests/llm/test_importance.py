"""Test importance weights against an unhashed n-gram model and check the sampling distribution."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    resample,
    with_log_weights,
)
from tests.llm.samples import make_edge_case_rows, generate_text, table, words


def extract_ngrams(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return [*tokens, *pairwise(tokens)]


def test_log_weights_equal_target_to_raw_log_likelihood_ratios(spark):
    texts = [
        "The cat sat.",
        "the CAT ran, and sat",
        "buy!! now!! buy!!",
        None,
        "",
        "cat",
    ]
    num_buckets = 2**20
    docs_df = table(spark, enumerate(texts))
    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    for row in with_log_weights(
        docs_df, fit_log_ratios(docs_df.filter("doc_id < 2"), docs_df, num_buckets)
    ).collect():
        assert row.n_features == len(extract_ngrams(row.text))
        assert row.log_weight == pytest.approx(
            sum(map(log_ratio, extract_ngrams(row.text)))
        )


def test_resample_prefers_unseen_documents_similar_to_target(spark):
    good_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(30)]
    spam_rows = [(doc_id, "$$$ ".join(words(doc_id, 80))) for doc_id in range(30, 60)]
    docs_df = table(spark, good_rows + spam_rows).withColumn("draw", F.lit("own"))
    log_ratios = fit_log_ratios(table(spark, [(0, generate_text(99, 20_000))]), docs_df)
    assert sorted(map(tuple, resample(docs_df, log_ratios, 30).collect())) == [
        (*row, "own") for row in good_rows
    ]


def test_sampling_follows_weights_and_is_deterministic_per_seed(spark):
    # One-word documents have three times the weight of null texts, so they should be about 75% of a small sample.
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "word").alias("text")
    )
    log_ratios = np.full(8, math.log(3))

    def sample_doc_ids(df, seed):
        return {
            row.document.doc_id
            for row in gumbel_top_k(df, log_ratios, 600, seed)
            .filter("selected")
            .collect()
        }

    sampled_ids = sample_doc_ids(docs_df, 1)
    assert len(sampled_ids) == 600 and sum(
        doc_id % 2 == 0 for doc_id in sampled_ids
    ) == pytest.approx(450, abs=35)
    assert (
        sample_doc_ids(docs_df.repartition(7), 1)
        == sampled_ids
        != sample_doc_ids(docs_df, 2)
    )


def test_edge_case_rows_are_ranked_and_empty_target_gives_uniform_weights(spark):
    docs_df = table(spark, make_edge_case_rows())
    ranked_rows = gumbel_top_k(
        docs_df, fit_log_ratios(table(spark, []), docs_df), 5
    ).collect()
    assert sorted(row.draw for row in ranked_rows) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert sum(row.selected for row in ranked_rows) == 5
    assert [row.log_weight for row in ranked_rows] == pytest.approx(
        [0] * len(ranked_rows)
    )


def test_resample_handles_empty_corpus(spark):
    empty_df = table(spark, [])
    assert resample(empty_df, fit_log_ratios(empty_df, empty_df), 3).collect() == []
