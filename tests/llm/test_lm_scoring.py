"""Test attention scoring against a per-token reference, model training, and the unigram baseline formula."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import attention, lm_scoring
from candlemill.llm.attention import AttentionConfig, AttentionModel
from candlemill.llm.lm_scoring import (
    TrainingConfig,
    fit_attention_model,
    tokenise,
    with_model_score,
)
from candlemill.llm.pieces import PieceModel
from candlemill.llm.word_baseline import compute_baseline_scores, count_words
from candlemill.workspace import materialise
from tests.compare import assert_same_rows
from tests.llm.samples import make_edge_case_rows, generate_text, table

TOKEN_COUNTS = np.array([0, 0, 0, *range(1, 38)])
END_TOKEN_ID = len(TOKEN_COUNTS) - 1
BYTE_LEVEL_MODEL = PieceModel.of({}, range(256))


def make_random_model(window: int, stride: int) -> AttentionModel:
    model = AttentionModel.untrained(
        TOKEN_COUNTS, AttentionConfig(5, 7, window, stride)
    )
    return replace(
        model, weights=np.random.default_rng(1).normal(0, 0.7, len(model.weights))
    )


def softmax(logits: np.ndarray, base: float = 2) -> np.ndarray:
    return base**logits / (base**logits).sum()


def reference_log_probability(
    model: AttentionModel, context: list[int], token: int
) -> float:
    params = model._parts(model.weights)
    row = model.row_of[token]
    bounds = model.class_bounds
    x = params.embedding[model.row_of[context]]
    attention_weights = softmax(
        x @ (x[-1] @ params.query) + params.distance[: len(x)][::-1], math.e
    )
    hidden = np.append(
        np.tanh(x[-1] @ params.own + attention_weights @ x @ params.context)[:-1], 1
    )
    class_id = np.searchsorted(bounds, row, "right") - 1
    within_class_prob = softmax(
        params.members[bounds[class_id] : bounds[class_id + 1]] @ hidden
    )[row - bounds[class_id]]
    return math.log(
        softmax(params.classes @ hidden)[class_id]
        * within_class_prob
        / np.count_nonzero(model.row_of == row)
    )


@pytest.mark.parametrize(("window", "stride"), [(8, 4), (7, 2), (4, 4), (5, 1)])
def test_batched_scoring_matches_per_token_causal_reference(
    window, stride, monkeypatch
):
    monkeypatch.setattr(attention, "SCORING_BATCH_TOKENS", 12)
    model = make_random_model(window, stride)
    rng = random.Random(0)
    expected = []
    sequences = [
        [*rng.choices(range(END_TOKEN_ID), k=length), END_TOKEN_ID]
        for length in (0, 3, 7, 8, 30, 0, 1)
    ]
    for sequence in sequences:
        for position, token in enumerate(sequence):
            context_start = max(0, (position // stride + 1) * stride - window)
            expected.append(
                reference_log_probability(
                    model,
                    [END_TOKEN_ID, *sequence][context_start : position + 1],
                    token,
                )
            )
    assert model.log_probabilities(
        np.concatenate(sequences), np.array([*map(len, sequences)])
    ) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one():
    sequences = np.array([[5, 1, 9, token] for token in range(len(TOKEN_COUNTS))])
    log_probs = make_random_model(8, 4).log_probabilities(
        sequences.ravel(), np.full(len(sequences), 4)
    )
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    model = make_random_model(4, 4)
    ids = np.random.default_rng(2).integers(0, END_TOKEN_ID, 23)

    def loss(weights: np.ndarray) -> float:
        return -replace(model, weights=weights).log_probabilities(
            ids, np.array([len(ids)])
        ).sum() / math.log(2)

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(model.row_of[[END_TOKEN_ID, *ids]]) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def generate_copy_task_text(seed: int, faithful: bool = True) -> str:
    """Generate groups like ``c--c.``, where predicting the second letter requires attending three positions back.

    If ``faithful`` is false, the second letter is sampled independently instead of copied.
    """
    rng = random.Random(seed)
    return "".join(
        f"{letter}--{letter if faithful else rng.choice('abcd')}."
        for letter in rng.choices("abcd", k=60)
    )


def test_training_learns_from_context_and_is_independent_of_partitioning(
    spark, configure
):
    docs_df = table(
        spark, ((seed, generate_copy_task_text(seed)) for seed in range(400))
    )
    training_config = TrainingConfig(3, 20_000)
    model = fit_attention_model(
        materialise(tokenise(docs_df, BYTE_LEVEL_MODEL)),
        BYTE_LEVEL_MODEL,
        training=training_config,
    )
    held_out_df = tokenise(
        table(
            spark,
            [
                (1, generate_copy_task_text(900)),
                (2, generate_copy_task_text(900, faithful=False)),
            ],
        ),
        BYTE_LEVEL_MODEL,
    )
    copy_score, corrupted_score = (
        row.score
        for row in with_model_score(held_out_df, model).orderBy("doc_id").collect()
    )
    chance_score = 120 * math.log10(1 / 4)
    assert corrupted_score < chance_score < 0.7 * chance_score < copy_score

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    retrained_model = fit_attention_model(
        materialise(tokenise(docs_df.repartition(5), BYTE_LEVEL_MODEL)),
        BYTE_LEVEL_MODEL,
        training=training_config,
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_model_trained_on_empty_corpus_scores_edge_case_rows(spark):
    model = fit_attention_model(
        tokenise(table(spark, []), BYTE_LEVEL_MODEL),
        BYTE_LEVEL_MODEL,
        training=TrainingConfig(cycles=1),
    )
    rows = [*make_edge_case_rows(), (1, generate_text(1, 200_000))]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["score", "tokens", "document"], F.lit("own"))
    )
    piece_counts = [
        (doc_id, len(text.encode()) + 2 if text else 1) for doc_id, text in rows
    ]
    scored_df = with_model_score(tokenise(docs_df, BYTE_LEVEL_MODEL), model).select(
        "doc_id", "n_pieces", "score"
    )
    assert_same_rows(
        scored_df,
        [
            (doc_id, count, count * math.log10(1 / 257))
            for doc_id, count in piece_counts
        ],
    )


def test_hot_document_is_salted_across_shards(spark):
    tokenised_df = materialise(
        tokenise(table(spark, [(1, "hot")] * 50 + [(2, "cold")] * 2), BYTE_LEVEL_MODEL)
    )
    sharded_df = lm_scoring._assign_training_shards(
        tokenised_df,
        lm_scoring._find_hot_documents(tokenised_df, shard_tokens=100),
        shards=4,
    )
    assert sharded_df.agg(
        F.count("*"), F.count_distinct("deal"), F.count_distinct("shard")
    ).first() == (52, 51, 4)


@pytest.mark.parametrize(
    ("learned", "frequent_words"), [(12, 0), (12, 30), (12, 10_000), (0, 30)]
)
def test_baseline_matches_smoothed_unigram_formula_for_any_frequent_word_limit(
    spark, learned, frequent_words
):
    rows = [
        *((seed, f"{generate_text(seed, 80).title()} É é") for seed in range(8)),
        *make_edge_case_rows(),
    ]

    def split_tokens(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token for _, text in rows[:learned] for token in split_tokens(text)
    )
    expected = []
    for doc_id, text in set(rows):
        frequencies = [counts[token] for token in split_tokens(text)]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                score,
            )
        )
    scores_df = compute_baseline_scores(
        table(spark, rows), count_words(table(spark, rows[:learned])), frequent_words
    )
    assert_same_rows(
        scores_df.select("document.doc_id", *scores_df.columns[1:]), expected
    )
