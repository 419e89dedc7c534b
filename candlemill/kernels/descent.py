"""Mini-batch gradient descent for a linear autoregressive model with MAE loss, using eight standard optimisers.

Each model's training state is an array of three rows: the weights (bias last) and two rows of optimiser state.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_OUTPUT_BATCH = 50_000
EPSILON = 1e-7
MOMENTUM_DECAY, SQUARE_DECAY = 0.9, 0.999


def _update_moving_average(average, value, decay):
    return decay * average + (1 - decay) * value


def sgd(weights, first, second, gradient, step):
    """Apply an SGD update with a fixed learning rate."""
    return weights - 0.002 * gradient, first, second


def adam(weights, momentum, squares, gradient, step):
    """Apply an Adam update using bias-corrected first and second moment estimates."""
    momentum = _update_moving_average(momentum, gradient, MOMENTUM_DECAY)
    squares = _update_moving_average(squares, gradient**2, SQUARE_DECAY)
    direction = momentum / (1 - MOMENTUM_DECAY**step)
    return (
        weights
        - 0.001 * direction / (np.sqrt(squares / (1 - SQUARE_DECAY**step)) + EPSILON),
        momentum,
        squares,
    )


def rmsprop(weights, first, squares, gradient, step):
    """Apply an RMSprop update, dividing the gradient by its moving root mean square."""
    squares = _update_moving_average(squares, gradient**2, 0.9)
    return weights - 0.001 * gradient / (np.sqrt(squares) + EPSILON), first, squares


def adagrad(weights, first, squares, gradient, step):
    """Apply an Adagrad update, dividing the gradient by the square root of the accumulated squared gradients."""
    squares = squares + gradient**2
    return weights - 0.02 * gradient / (np.sqrt(squares) + EPSILON), first, squares


def adadelta(weights, moves, squares, gradient, step):
    """Apply an Adadelta update, using the RMS ratio of recent updates to recent gradients instead of a learning rate."""
    squares = _update_moving_average(squares, gradient**2, 0.95)
    update = gradient * np.sqrt((moves + EPSILON) / (squares + EPSILON))
    return weights - update, _update_moving_average(moves, update**2, 0.95), squares


def adamax(weights, momentum, peak, gradient, step):
    """Apply an Adamax update (Adam with an exponentially weighted infinity norm in place of the second moment)."""
    momentum = _update_moving_average(momentum, gradient, MOMENTUM_DECAY)
    peak = np.maximum(SQUARE_DECAY * peak, np.abs(gradient))
    return (
        weights - 0.002 * momentum / (1 - MOMENTUM_DECAY**step) / (peak + EPSILON),
        momentum,
        peak,
    )


def nadam(weights, momentum, squares, gradient, step):
    """Apply a Nadam update (Adam with Nesterov momentum)."""
    momentum = _update_moving_average(momentum, gradient, MOMENTUM_DECAY)
    squares = _update_moving_average(squares, gradient**2, SQUARE_DECAY)
    momentum_hat = momentum / (1 - MOMENTUM_DECAY ** (step + 1))
    gradient_hat = gradient / (1 - MOMENTUM_DECAY**step)
    direction = _update_moving_average(momentum_hat, gradient_hat, MOMENTUM_DECAY)
    return (
        weights
        - 0.001 * direction / (np.sqrt(squares / (1 - SQUARE_DECAY**step)) + EPSILON),
        momentum,
        squares,
    )


def ftrl(weights, pull, squares, gradient, step):
    """Apply an FTRL-Proximal (follow the regularised leader) update. ``pull`` is the linear accumulator."""
    learning_rate, beta, l1_penalty = 0.05, 1.0, 1e-3
    new_squares = squares + gradient**2
    pull = (
        pull
        + gradient
        - (np.sqrt(new_squares) - np.sqrt(squares)) / learning_rate * weights
    )
    return (
        -np.sign(pull)
        * np.maximum(np.abs(pull) - l1_penalty, 0)
        * learning_rate
        / (beta + np.sqrt(new_squares)),
        pull,
        new_squares,
    )


UPDATE_RULES = {
    optimiser.__name__: optimiser
    for optimiser in (sgd, adam, rmsprop, adagrad, adadelta, adamax, nadam, ftrl)
}


def _build_sliding_windows(
    series: pa.ListArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sliding-window view of the flattened series and the indices of windows contained in a single series.

    Using a view avoids multiplying the size of the task's input by the window size.
    """
    series_indices = series.value_parent_indices().to_numpy()
    windows = np.lib.stride_tricks.sliding_window_view(
        series.flatten().to_numpy(), window_size
    )
    return windows, np.flatnonzero(
        series_indices[: 1 - window_size] == series_indices[window_size - 1 :]
    )


def train_shard(
    shard: pa.Table,
    states: np.ndarray,
    optimisers: list[str],
    epochs: int,
    step: int,
    batch_size: int,
) -> pa.Table:
    """Train all models on a shard for ``epochs`` epochs, resuming from ``step``, and return a single-row table."""
    states = states.copy()
    rng = np.random.default_rng(step)
    windows, valid_indices = _build_sliding_windows(
        shard.sort_by("ticker")["closes"].combine_chunks(), states.shape[2]
    )
    for _ in range(epochs):
        for batch_indices in np.array_split(
            rng.permutation(valid_indices), max(1, len(valid_indices) // batch_size)
        ):
            step += 1
            _apply_gradient_step(states, optimisers, windows[batch_indices], step)
    return pa.table({"windows": [len(valid_indices)], "learners": [states.ravel()]})


def _apply_gradient_step(
    states: np.ndarray, optimisers: list[str], windows: np.ndarray, step: int
) -> None:
    targets = windows[:, -1:].copy()
    windows[:, -1] = 1
    gradients = np.sign(windows @ states[:, 0].T - targets).T @ windows / len(windows)
    for state, optimiser, gradient in zip(states, optimisers, gradients, strict=True):
        state[:] = UPDATE_RULES[optimiser](*state, gradient, step)


def predict_series(
    batches: Iterable[pa.RecordBatch], models: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield prediction batches with one row per window.

    Each row contains the series' passthrough columns, ``trade_date``, ``target`` and one prediction per model.
    """
    weights = np.array(list(models.values()))
    window_size = weights.shape[1]
    for batch in batches:
        windows, valid_indices = _build_sliding_windows(batch["closes"], window_size)
        series_indices = batch["closes"].value_parent_indices()
        dates = batch["dates"].flatten()
        for batch_indices in np.array_split(
            valid_indices, len(valid_indices) // ROWS_PER_OUTPUT_BATCH + 1
        ):
            batch_windows = windows[batch_indices]
            passthrough = batch.drop_columns(["dates", "closes"]).take(
                series_indices.take(batch_indices)
            )
            predictions = weights[:, :-1] @ batch_windows[:, :-1].T + weights[:, -1:]
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    dates.take(batch_indices + window_size - 1),
                    batch_windows[:, -1],
                    *predictions,
                ],
                names=[*passthrough.schema.names, "trade_date", "target", *models],
            )
