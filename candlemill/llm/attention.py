"""A small causal self-attention language model in NumPy, for training and scoring within a single task.

One attention head with a learned relative position bias feeds a tanh layer. With a single head, the query and key
projections only appear as a product, so they are fused into one matrix, and the tanh layer absorbs the value projection.
The output is a two-level hierarchical softmax (Goodman 2001) that predicts a frequency class and then a token within
it. The cost per token is roughly the square root of the vocabulary size, and the probabilities still sum to one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.arrays import lengths_to_offsets, ranges

# Attention scores and logits are bounded by these limits, so softmax is stable without subtracting the maximum.
SCORE_LIMIT = 30.0
LOGIT_LIMIT = 70.0
SCORING_BATCH_TOKENS = 2**13
ADAM_DECAYS = 0.9, 0.99
ADAM_EPSILON = 1e-2


@dataclass(frozen=True)
class AttentionConfig:
    """Model dimensions. Scoring uses overlapping windows of ``window`` tokens that advance by ``stride``."""

    width: int = 8
    hidden: int = 12
    window: int = 16
    stride: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("Windows must advance, and by no more than their length.")


@dataclass(frozen=True)
class AttentionModel:
    """Language model with one embedding row per token ID seen in training, ordered by descending frequency.

    All unseen IDs share a final row. The highest ID is the end-of-sequence (EOS) token, which also precedes the
    first token of each text.
    """

    shape: AttentionConfig
    row_of: np.ndarray
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, config: AttentionConfig, seed: int = 0
    ) -> AttentionModel:
        """Initialise a model with random weights and output biases that approximate the unigram distribution."""
        seen_ids = np.argsort(-token_counts, kind="stable")[
            : min(np.count_nonzero(token_counts), len(token_counts) - 1)
        ]
        id_to_row = np.full(len(token_counts), len(seen_ids))
        id_to_row[seen_ids] = np.arange(len(seen_ids))
        unigram_probs = np.bincount(id_to_row, token_counts) + 1
        unigram_probs /= unigram_probs.sum()
        # Give each class an equal sum of square-root probabilities to roughly balance the cost of the two softmax levels.
        sqrt_cumsum = np.sqrt(unigram_probs).cumsum()
        class_starts = np.searchsorted(
            sqrt_cumsum,
            np.linspace(0, sqrt_cumsum[-1], math.ceil(sqrt_cumsum[-1]), endpoint=False),
        )
        model = cls(
            config,
            id_to_row,
            np.append(np.unique(class_starts), len(unigram_probs)),
            np.empty(0),
        )
        num_params = sum(map(math.prod, model._shapes().values()))
        model = replace(
            model,
            weights=np.random.default_rng(seed)
            .normal(0, 0.2, num_params)
            .astype(np.float32),
        )
        params = model._parts(model.weights)
        class_probs = np.add.reduceat(unigram_probs, model.class_bounds[:-1])
        params.distance[:] = -np.log1p(np.arange(config.window))
        params.classes[:, -1] = np.log2(class_probs)
        params.members[:, -1] = np.log2(
            unigram_probs / np.repeat(class_probs, np.diff(model.class_bounds))
        )
        return model

    def trained(
        self, ids: np.ndarray, batch_tokens: int, learning_rate: float
    ) -> AttentionModel:
        """Return a copy of the model trained with Adam for one epoch. Each text in ``ids`` must end with EOS."""
        model = replace(self, weights=self.weights.copy())
        stream = np.insert(ids, 0, len(self.row_of) - 1)
        params = self._parts(model.weights)
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for step, start in enumerate(range(0, len(ids), batch_tokens), 1):
            gradient = model.gradient(
                self.row_of.take(stream[start : start + batch_tokens + 1])
            )
            model.weights[:] -= _compute_adam_update(
                gradient, first_moment, second_moment, step, learning_rate
            )
            # Hidden activations lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
            for matrix in (params.classes, params.members):
                l1_norms = np.abs(matrix) @ np.ones(matrix.shape[1], matrix.dtype)
                matrix[l1_norms > LOGIT_LIMIT] *= (
                    LOGIT_LIMIT / l1_norms[l1_norms > LOGIT_LIMIT, None]
                )
        return model

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the natural log probability of each token, given the preceding tokens in its text.

        ``ids`` holds the concatenated texts. Each window scores its last ``stride`` tokens, so every token is scored
        once. Earlier positions provide context and are masked if they belong to another text.
        """
        window = self.shape.window
        stride = self.shape.stride
        window_offsets = lengths_to_offsets(-(-lengths // stride))
        positions = ranges(window_offsets[:-1] * stride, lengths)
        targets = self.row_of[ids]
        padded = np.zeros(
            window - stride + window_offsets[-1] * stride + 1, targets.dtype
        )
        inputs = padded[window - stride :]
        inputs[positions + 1] = targets
        inputs[window_offsets * stride] = self.row_of[-1]
        windows = sliding_window_view(padded[:-1], window)[::stride]
        mask_lengths = window - stride - stride * ranges(0, np.diff(window_offsets))

        params = self._parts(self.weights)
        log_probs = np.empty(len(ids))
        batch_size = max(1, SCORING_BATCH_TOKENS // stride)
        for start in range(0, len(windows), batch_size):
            hidden = self._attend(
                windows[start : start + batch_size],
                stride,
                mask_lengths[start : start + batch_size],
            ).hidden
            batch_slice = slice(
                *np.searchsorted(
                    positions, [start * stride, (start + batch_size) * stride]
                )
            )
            order, softmaxes = self._by_class(targets[batch_slice])
            hidden = hidden.take(positions[batch_slice][order] - start * stride, axis=0)
            target_probs = np.ones(len(order))
            for name, row_slice, token_slice, target_indices in softmaxes:
                exp_logits = _compute_exp2_logits(
                    getattr(params, name)[row_slice], hidden[token_slice]
                )
                target_probs[token_slice] *= exp_logits.take(target_indices) / (
                    np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
                )
            log_probs[batch_slice][order] = np.log(target_probs)
        unseen_row = self.class_bounds[-1] - 1
        log_probs[targets == unseen_row] -= math.log(
            np.count_nonzero(self.row_of == unseen_row)
        )
        return log_probs

    def gradient(self, rows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the cross-entropy loss (in bits) on ``rows[1:]``, using non-overlapping windows."""
        window = self.shape.window
        width = self.shape.width
        flat_grad = np.zeros_like(self.weights)
        params = self._parts(self.weights)
        grads = self._parts(flat_grad)
        targets = rows[1:]
        inputs = np.concatenate(
            (rows[:-1], np.zeros(-len(targets) % window, rows.dtype))
        )
        activations = self._attend(inputs.reshape(-1, window), window)

        order, softmaxes = self._by_class(targets)
        hidden = activations.hidden.take(order, axis=0)
        d_hidden_sorted = np.zeros_like(hidden)
        for name, row_slice, token_slice, target_indices in softmaxes:
            weights = getattr(params, name)[row_slice]
            d_logits = _compute_exp2_logits(weights, hidden[token_slice])
            d_logits *= 1 / (np.ones(len(d_logits), d_logits.dtype) @ d_logits)
            d_logits.ravel()[target_indices] -= 1
            getattr(grads, name)[row_slice] = d_logits @ hidden[token_slice]
            d_hidden_sorted[token_slice] += d_logits.T @ weights
        d_hidden = np.zeros_like(activations.hidden)
        d_hidden[order] = d_hidden_sorted
        d_hidden *= 1 - activations.hidden * activations.hidden

        x = activations.x.reshape(-1, width)
        grads.own[:], grads.context[:] = (
            x.T @ d_hidden,
            activations.context.T @ d_hidden,
        )
        d_context = (d_hidden @ params.context.T.copy()).reshape(activations.x.shape)
        d_scores = d_context @ activations.keys
        d_scores -= (d_scores * activations.attention) @ np.ones(
            (window, window), flat_grad.dtype
        )
        d_scores *= activations.attention
        grads.distance[:] = np.bincount(
            self._distances().clip(0).ravel(), d_scores.sum(axis=0).ravel()
        )
        d_query = (d_scores @ activations.x).reshape(-1, width)
        grads.query[:] = x.T @ d_query
        d_x = d_query @ params.query.T.copy()
        d_x += d_hidden @ params.own.T.copy()
        d_x += (d_scores.mT @ activations.query).reshape(x.shape)
        d_x += (activations.attention.mT @ d_context).reshape(x.shape)
        for dim in range(width):
            grads.embedding[:, dim] = np.bincount(
                inputs, d_x[:, dim], len(grads.embedding)
            )
        return flat_grad

    def _attend(
        self,
        windows: np.ndarray,
        num_queries: int,
        mask_lengths: np.ndarray | None = None,
    ) -> SimpleNamespace:
        """Run the forward pass through the ``hidden`` layer for the last ``num_queries`` positions of each window.

        Applies a causal mask and, if given, masks the first ``mask_lengths`` positions of each window.
        """
        params = self._parts(self.weights)
        window = self.shape.window
        width = self.shape.width
        x = params.embedding.take(windows, axis=0)
        query_inputs = x[:, -num_queries:].reshape(-1, width)
        keys = np.ascontiguousarray(x.mT)
        query = (query_inputs @ params.query).reshape(-1, num_queries, width)
        distances = self._distances()[-num_queries:]
        attention = query @ keys
        np.exp(attention.clip(-SCORE_LIMIT, SCORE_LIMIT, out=attention), out=attention)
        attention *= np.exp(params.distance[distances]) * (distances >= 0)
        if mask_lengths is not None:
            attention[mask_lengths > 0] *= (
                np.arange(window) >= mask_lengths[mask_lengths > 0, None, None]
            )
        # Multiplying by a matrix of ones computes and broadcasts the row sums faster than NumPy's sum or broadcasting.
        attention /= attention @ np.ones((window, window), x.dtype)
        context = (attention @ x).reshape(-1, width)
        hidden = query_inputs @ params.own
        hidden += context @ params.context
        np.tanh(hidden, out=hidden)
        # Fix the last unit at 1 so that its outgoing weights act as the softmax biases.
        hidden[:, -1] = 1
        return SimpleNamespace(
            x=x,
            keys=keys,
            query=query,
            attention=attention,
            context=context,
            hidden=hidden,
        )

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[str, slice, slice, np.ndarray]]]:
        """Return the indices that sort the targets by class, and the softmaxes to evaluate.

        Each softmax is a tuple of (weight matrix name, row slice, token slice, target indices in the flattened logits).
        """
        bounds = self.class_bounds
        class_ids = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds))),
            np.diff(bounds),
        )[targets]
        order = np.argsort(class_ids, kind="stable")
        counts = np.bincount(class_ids)
        class_ids = np.repeat(np.arange(len(counts)), counts)
        offsets = lengths_to_offsets(counts)
        positions = np.arange(len(order))
        target_indices = (
            targets[order] * counts[class_ids]
            + positions
            - (bounds[: len(counts)] * counts + offsets[:-1])[class_ids]
        )
        softmaxes = [
            ("classes", slice(None), slice(None), class_ids * len(order) + positions)
        ]
        for row_slice, token_slice in zip(
            starmap(slice, pairwise(bounds.tolist())),
            starmap(slice, pairwise(offsets.tolist())),
        ):
            softmaxes.append(
                ("members", row_slice, token_slice, target_indices[token_slice])
            )
        return order, softmaxes

    def _distances(self) -> np.ndarray:
        return np.subtract.outer(
            np.arange(self.shape.window), np.arange(self.shape.window)
        )

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        num_rows = int(self.class_bounds[-1])
        width = self.shape.width
        hidden_size = self.shape.hidden
        return {
            "embedding": (num_rows, width),
            "query": (width, width),
            "distance": (self.shape.window,),
            "own": (width, hidden_size),
            "context": (width, hidden_size),
            "classes": (len(self.class_bounds) - 1, hidden_size),
            "members": (num_rows, hidden_size),
        }

    def _parts(self, vector: np.ndarray) -> SimpleNamespace:
        """Split a flat weight or gradient vector into named parameter views."""
        views, start = SimpleNamespace(), 0
        for name, shape in self._shapes().items():
            setattr(
                views,
                name,
                vector[start : (start := start + math.prod(shape))].reshape(shape),
            )
        return views


def _compute_adam_update(
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    step: int,
    lr: float,
) -> np.ndarray:
    """Compute the Adam update in place.

    To avoid allocations, the update overwrites ``gradient`` and the moments are stored as exponentially decayed sums.
    """
    # Without this offset, the moments of rare tokens decay into subnormal floats, which are very slow.
    gradient += 1e-12
    first_moment *= ADAM_DECAYS[0]
    first_moment += gradient
    second_moment *= ADAM_DECAYS[1]
    second_moment += np.square(gradient, out=gradient)
    first_correction, second_correction = (
        (1 - decay**step) / (1 - decay) for decay in ADAM_DECAYS
    )
    update = np.sqrt(second_moment, out=gradient)
    update += ADAM_EPSILON
    np.divide(first_moment, update, out=update)
    update *= lr * math.sqrt(second_correction) / first_correction
    return update


def _compute_exp2_logits(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Return ``2 ** logits`` with one column per token. Base 2 is the fastest exponential in NumPy."""
    logits = weights @ hidden.T
    return np.exp2(logits, out=logits)
