"""Returns and moving averages over each ticker's time series.

All functions expect one row per ticker and day. Their windows are all partitioned by ticker, so chaining them
costs a single shuffle, and none of them rescans the full history for each row.

Spark evaluates a window expression once per reference, so reused expressions are first assigned to a column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.numbers import change_pct

TILE_ROWS = 10
# Upper bound on EMA weights within a block. Leaves about half of a double's exponent range for the values.
MAX_EMA_WEIGHT = 1e150


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window ordered by date and partitioned by ``keys`` (ticker by default)."""
    return Window.partitionBy(*(keys or ["ticker"])).orderBy("trade_date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a window from the start of the series through the current bar."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(*keys: str) -> WindowSpec:
    """Return a window over the whole series, ordered like the other frames so Spark evaluates them in one pass."""
    return date_ordered_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def rolling_window(size: int) -> WindowSpec:
    """Return a window over a ticker's last ``size`` bars, including the current one."""
    return date_ordered_window().rowsBetween(1 - size, Window.currentRow)


def bar_no() -> Column:
    """Return the bar's 1-based row number within its ticker's series."""
    return F.row_number().over(date_ordered_window())


def lag_close(offset: int = 1) -> Column:
    """Return the ticker's close ``offset`` bars earlier, regardless of calendar gaps."""
    return F.lag("close_price", offset).over(date_ordered_window())


def first_close(*keys: str) -> Column:
    """Return the first close of the series."""
    return F.first("close_price").over(cumulative_window(*keys))


def smoothing_factor(period: int) -> float:
    """Return alpha, the weight of the latest value in an EMA over ``period`` bars."""
    return 2 / (period + 1)


def with_changes(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``change_pct``, both null on a ticker's first bar."""
    return bars.withColumn("previous_close", lag_close()).withColumn(
        "change_pct", change_pct(F.col("close_price"), F.col("previous_close"))
    )


def with_log_returns(bars: DataFrame, *keys: str) -> DataFrame:
    """Add the base-2 log of the close and its difference from the previous bar. Drops the first bar of each series."""
    log_close = F.col("log_close")
    return (
        bars.withColumn("log_close", F.log2("close_price"))
        .withColumn(
            "log_diff", log_close - F.lag(log_close).over(date_ordered_window(*keys))
        )
        .filter(F.col("log_diff").isNotNull())
    )


def with_sma(bars: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add ``sma_<p>``: the mean of the last p closes, or of all available closes if there are fewer.

    Spark recomputes a sliding frame's sum for every row, and differences of running totals lose precision after
    one very large price. Closes are therefore summed in short tiles, and long periods add up the tiles they span.
    """
    window = date_ordered_window()
    tiles = {
        f"_tile_{lag}": F.lag("_tile", lag, 0.0).over(window)
        for lag in range(0, max(periods), TILE_ROWS)
    }

    def compute_sma(period: int) -> Column:
        full_tiles, remainder = divmod(period, TILE_ROWS)
        total = F.expr(" + ".join(["0", *list(tiles)[:full_tiles]]))
        if remainder:
            total += F.coalesce(
                F.sum("close_price").over(
                    window.rowsBetween(1 - period, remainder - period)
                ),
                F.lit(0.0),
            )
        return total / F.least("_bars", F.lit(period))

    return (
        bars.withColumns(
            {
                "_tile": F.sum("close_price").over(rolling_window(TILE_ROWS)),
                "_bars": bar_no(),
            }
        )
        .withColumns(tiles)
        .withColumns({f"sma_{period}": compute_sma(period) for period in periods})
        .drop("_tile", "_bars", *tiles)
    )


def with_iterated_ema(
    bars: DataFrame, periods: Sequence[int], passes: int
) -> DataFrame:
    """Add ``ema_<p>``: the ``sma_<p>`` column after ``passes`` iterations of exponential smoothing.

    Each pass sets a value to ``a * close + (1 - a) * (the previous bar's value from the previous pass)``, and the
    first bar's value to its close. This unrolls to the SMA from ``passes`` bars ago, updated with each later
    close, so no iteration is needed. Lags before the start of a series are padded with its first close.
    """
    window = date_ordered_window()
    lagged_closes = {
        f"_close_{lag}": F.lag("close_price", lag).over(window) for lag in range(passes)
    }
    seeds = {
        f"_seed_{period}": F.lag(f"sma_{period}", passes).over(window)
        for period in periods
    }

    def compute_ema(period: int) -> Column:
        alpha = smoothing_factor(period)
        weights = {
            name: alpha * (1 - alpha) ** lag for lag, name in enumerate(lagged_closes)
        }
        weights[f"_seed_{period}"] = (1 - alpha) ** passes
        # The weights sum to 1. Applying them to differences from the close avoids rounding error on a constant price.
        terms = (
            f"{weight!r}D * (coalesce({name}, _start) - close_price)"
            for name, weight in weights.items()
        )
        return F.expr(f"close_price + ({' + '.join(terms)})")

    return (
        bars.withColumns({"_start": first_close(), **lagged_closes, **seeds})
        .withColumns({f"ema_{period}": compute_ema(period) for period in periods})
        .drop("_start", *lagged_closes, *seeds)
    )


@dataclass(frozen=True)
class EmaSpec:
    """An EMA of ``source`` with smoothing factor ``alpha``, seeded with the value at bar number ``start``."""

    source: Column
    alpha: float
    start: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"The smoothing factor must lie between 0 and 1, not at {self.alpha}."
            )

    @classmethod
    def of_close(cls, period: int) -> EmaSpec:
        """Create a spec for the standard EMA of the close over ``period`` bars."""
        return cls(F.col("close_price"), smoothing_factor(period))

    @property
    def decay_rate(self) -> float:
        """The exponential decay rate: a value's weight is divided by ``exp(decay_rate)`` with each bar."""
        return -math.log1p(-self.alpha)


def with_ema(bars: DataFrame, specs: Mapping[str, EmaSpec]) -> DataFrame:
    """Add fully recursive exponential moving averages. Requires a ``bar_no`` column.

    A window cannot read its own previous result, but ``e[n] = a * x[n] + (1 - a) * e[n - 1]`` becomes a running sum
    if each term is weighted by ``(1 - a) ** -n`` and the sum is divided by the current weight. These weights would
    overflow on a long history, so they reset in blocks of a few thousand bars, and each block's final value is
    carried forward. No history is truncated, and the computation stays in the JVM.
    """
    block_size = int(
        math.log(MAX_EMA_WEIGHT) / max(ema.decay_rate for ema in specs.values())
    )
    row_no, offset = F.col("bar_no"), F.col("_offset")
    block_window = cumulative_window("ticker", "_block")
    # Ordering by block and date is equivalent to ordering by date, but avoids an extra sort.
    prior_window = (
        Window.partitionBy("ticker")
        .orderBy("_block", "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_block_ema(name: str, ema: EmaSpec) -> Column:
        term = (
            F.when(row_no > ema.start, ema.alpha * ema.source)
            .when(row_no == ema.start, ema.source)
            .otherwise(0.0)
        )
        weight = F.col(f"_{name}_weight")
        return F.sum(term * weight).over(block_window) / weight

    def add_carryover(name: str, ema: EmaSpec) -> Column:
        decay = 1 - ema.alpha
        prior_ema = F.aggregate(
            "_block_ends",
            F.lit(0.0),
            lambda acc, end: acc * decay**block_size + end[name],
        )
        carryover = F.when(
            F.col("_block") > 0, prior_ema * decay / F.col(f"_{name}_weight")
        ).otherwise(0.0)
        return F.when(row_no >= ema.start, F.col(name) + carryover)

    weights = {
        f"_{name}_weight": F.exp(offset * ema.decay_rate) for name, ema in specs.items()
    }
    return (
        bars.withColumns(
            {
                "_block": F.floor((row_no - 1) / block_size),
                "_offset": (row_no - 1) % block_size,
            }
        )
        .withColumns(weights)
        .withColumns(
            {name: compute_block_ema(name, ema) for name, ema in specs.items()}
        )
        .withColumn(
            "_block_ends",
            F.collect_list(F.when(offset == block_size - 1, F.struct(*specs))).over(
                prior_window
            ),
        )
        .withColumns({name: add_carryover(name, ema) for name, ema in specs.items()})
        .drop("_block", "_offset", "_block_ends", *weights)
    )
