"""Loss functions for scoring predictions. Each is an aggregate over a group's examples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep their logarithm finite.
PROBABILITY_EPSILON = 1e-7


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error (MAE) between actual and predicted values."""
    return F.avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error (MSE) between actual and predicted values."""
    error = actual - predicted
    return F.avg(error * error)


def one_hot(label: Column, num_classes: int) -> list[Column]:
    """One-hot encode a label into one column per class."""
    return [(label == index).cast("double") for index in range(num_classes)]


def categorical_cross_entropy(
    targets: Sequence[Column], scores: Sequence[Column]
) -> Column:
    """Compute the cross-entropy between target class weights and scores. Scores need not sum to 1."""
    total = reduce(add, scores)
    return F.avg(
        reduce(
            add,
            (
                weight * _negative_log_probability(score, total)
                for weight, score in zip(targets, scores, strict=True)
            ),
        )
    )


def sparse_cross_entropy(label: Column, scores: Sequence[Column]) -> Column:
    """Compute the categorical cross-entropy for labels given as zero-based class indices."""
    return F.avg(
        _negative_log_probability(F.get(F.array(*scores), label), reduce(add, scores))
    )


def accuracy(label: Column, scores: Sequence[Column]) -> Column:
    """Compute the fraction of examples whose top-scoring class matches the label. Ties go to the lowest index."""
    score_array = F.array(*scores)
    return F.avg(
        (F.array_position(score_array, F.array_max(score_array)) - 1 == label).cast(
            "double"
        )
    )


def _negative_log_probability(score: Column, total: Column) -> Column:
    probability = F.greatest(F.try_divide(score, total), F.lit(PROBABILITY_EPSILON))
    return -F.ln(F.least(probability, F.lit(1 - PROBABILITY_EPSILON)))
