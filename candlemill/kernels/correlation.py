"""Pairwise ticker correlations for one tile (a pair of ticker blocks) of a watchlist."""

import numpy as np
import pyarrow as pa


def correlate_tile(tile: pa.Table) -> pa.Table:
    """Correlate every ticker in the tile's low block with every ticker in its high block, which may be the same block."""
    tickers = tile["ticker"].cast(pa.string())
    closes = _build_close_matrix(tile)
    block, low_block, high_block = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    left, right = np.triu_indices(tile.num_rows, k=1)
    pair_mask = (block[left] != block[right]) | (low_block[0] == high_block[0])
    left, right = left[pair_mask], right[pair_mask]

    has_bar = closes > 0
    shared_mask = has_bar[left] & has_bar[right]
    day_counts = shared_mask.sum(axis=1)
    left, right, shared_mask, day_counts = (
        values[day_counts >= 2] for values in (left, right, shared_mask, day_counts)
    )

    x = _centre_closes(closes[left], shared_mask, day_counts)
    y = _centre_closes(closes[right], shared_mask, day_counts)
    norm_product = np.sqrt(_rowwise_dot(x, x)) * np.sqrt(_rowwise_dot(y, y))
    pearson = np.clip(
        _rowwise_dot(x, y) / np.where(norm_product > 0, norm_product, 1), -1, 1
    )
    return pa.table(
        {
            "one": tickers.take(left),
            "other": tickers.take(right),
            "shared_days": day_counts,
            "correlation": pa.array(pearson, mask=norm_product == 0),
        }
    )


def _build_close_matrix(tile: pa.Table) -> np.ndarray:
    """Pivot closing prices into a ticker-by-day matrix over the tile's trading days, filling missing bars with zero."""
    days = tile["days"].combine_chunks()
    closes = tile["closes"].combine_chunks()
    trading_days, day_indices = np.unique(
        days.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.zeros((tile.num_rows, len(trading_days)))
    matrix[days.value_parent_indices().to_numpy(), day_indices] = (
        closes.flatten().to_numpy()
    )
    return matrix


def _centre_closes(
    closes: np.ndarray, shared_mask: np.ndarray, day_counts: np.ndarray
) -> np.ndarray:
    """Mean-centre closing prices over the shared trading days.

    The first shared close is subtracted beforehand so that a constant series produces exact zeros.
    """
    shifted = (
        closes - np.take_along_axis(closes, shared_mask.argmax(axis=1)[:, None], axis=1)
    ) * shared_mask
    return (shifted - (shifted.sum(axis=1) / day_counts)[:, None]) * shared_mask


def _rowwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, y)
