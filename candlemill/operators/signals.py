"""Gold-layer analytics: trading signals with market benchmarks, signal summaries and investment growth."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import relative_change, change_pct
from candlemill.operators.bars import BAR_KEY_COLUMNS
from candlemill.operators.series import (
    lag_close,
    first_close,
    cumulative_window,
    full_series_window,
)

RSI_OVERBOUGHT, RSI_OVERSOLD = 70, 30
# A close must breach a band by this fraction of the close, so rounding error never flags a constant price.
BAND_TOLERANCE = 1e-9
STABLE_DEVIATION_PCT = 5
HIGH_VOLATILITY_EVENT_THRESHOLD = 300
TRADING_DAYS_PER_YEAR = 252

SIGNAL_INPUTS = (
    "company_name",
    "close_price",
    "volume",
    "sma_20",
    "rsi",
    "macd",
    "bb_upper",
    "bb_lower",
)


def _month_start() -> Column:
    return F.trunc("trade_date", "month").alias("month_start")


def find_market_extremes(bars: DataFrame) -> DataFrame:
    """Return each month's highest and lowest close across all tickers, breaking ties by ascending ticker, then date.

    A bar that is both the high and the low is returned only as the high.
    """
    close = F.col("close_price")

    def select_extreme(label: str, sort_key: Column) -> Column:
        return F.min(
            F.struct(
                sort_key.alias("order"),
                F.lit(label).alias("market_extreme"),
                *BAR_KEY_COLUMNS,
                close,
            )
        )

    high = select_extreme("High", -close)
    low = select_extreme("Low", close)
    extremes = F.when(
        high["close_price"] > low["close_price"], F.array(high, low)
    ).otherwise(F.array(high))
    return (
        bars.groupBy(_month_start())
        .agg(extremes.alias("bars"))
        .select("month_start", F.inline("bars"))
        .drop("order")
    )


def summarise_market_months(bars: DataFrame) -> DataFrame:
    """Compute each month's highest and lowest close and its number of distinct ``extremes`` (1 or 2).

    Every row also has ``avg_market_close``, the mean of all closes weighted by their month's number of extremes.
    """
    high = F.max("close_price")
    low = F.min("close_price")
    extreme_count = F.when(high > low, 2).otherwise(1)
    monthly_stats = bars.groupBy(_month_start()).agg(
        high.alias("market_high"),
        low.alias("market_low"),
        extreme_count.alias("extremes"),
        (extreme_count * F.sum("close_price")).alias("close_total"),
        (extreme_count * F.count("*")).alias("rows"),
    )
    overall_stats = monthly_stats.agg(
        F.collect_list(
            F.struct("month_start", "market_high", "market_low", "extremes")
        ).alias("months"),
        (F.sum("close_total") / F.sum("rows")).alias("avg_market_close"),
    )
    return overall_stats.select(F.inline("months"), "avg_market_close")


def compute_trading_signals(
    indicators: DataFrame, monthly_stats: DataFrame
) -> DataFrame:
    """Compute RSI and Bollinger Band signals and deviations from the means, with one row per bar and monthly extreme.

    ``monthly_stats`` is the output of :func:`summarise_market_months` for the same bars. Means are defined over the
    output rows. Weighting each bar by its month's number of extremes defers exploding the rows until after the shuffle.
    """
    close = F.col("close_price")
    weight = F.col("extremes")
    rsi = F.col("rsi")

    def weighted_mean(value: Column) -> Column:
        total_weight = F.sum(F.when(value.isNotNull(), weight)).over(
            full_series_window()
        )
        return (
            F.sum(weight * value.cast("double")).over(full_series_window())
            / total_weight
        )

    def build_extreme(label: str, price_column: str) -> Column:
        return F.struct(
            F.lit(label).alias("market_extreme"),
            F.col(price_column).alias("benchmark_close"),
        )

    means = {
        "avg_stock_close": weighted_mean(close),
        "avg_stock_volume": weighted_mean(F.col("volume")),
    }
    tolerance = BAND_TOLERANCE * close
    signals = {
        "stock_deviation": change_pct(close, F.col("avg_stock_close")),
        "market_deviation": change_pct(close, F.col("avg_market_close")),
        "rsi_signal": (
            F.when(rsi > RSI_OVERBOUGHT, "Overbought")
            .when(rsi < RSI_OVERSOLD, "Oversold")
            .otherwise("Neutral")
        ),
        "bb_signal": (
            F.when(close - F.col("bb_upper") > tolerance, "Above Upper Band")
            .when(F.col("bb_lower") - close > tolerance, "Below Lower Band")
            .otherwise("Within Bands")
        ),
    }
    extremes = F.slice(
        F.array(
            build_extreme("High", "market_high"), build_extreme("Low", "market_low")
        ),
        1,
        weight,
    )
    return (
        indicators.select(*BAR_KEY_COLUMNS, *SIGNAL_INPUTS, _month_start())
        .join(
            F.broadcast(monthly_stats), "month_start"
        )  # Only twelve rows per year, regardless of ticker count.
        .withColumns(means)
        .withColumns(signals)
        .select("*", F.inline(extremes))
        .select(
            *BAR_KEY_COLUMNS,
            "market_extreme",
            *SIGNAL_INPUTS,
            "benchmark_close",
            *means,
            "avg_market_close",
            *signals,
        )
    )


def summarise_signals(signals: DataFrame) -> DataFrame:
    """Aggregate signals per ticker and derive stability, market, momentum and volatility labels."""
    overbought = F.col("overbought_count")
    oversold = F.col("oversold_count")
    momentum = F.when(overbought > 2 * oversold, "upward").when(
        oversold > 2 * overbought, "downward"
    )
    is_stable = F.abs("avg_stock_deviation") < STABLE_DEVIATION_PCT
    is_volatile = F.col("volatility_events") > HIGH_VOLATILITY_EVENT_THRESHOLD
    return (
        signals.groupBy("ticker", "company_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("trade_date").alias("earliest_date"),
            F.max("trade_date").alias("latest_date"),
            F.avg("stock_deviation").alias("avg_stock_deviation"),
            F.avg("market_deviation").alias("avg_market_deviation"),
            F.count_if(F.col("rsi_signal") == "Overbought").alias("overbought_count"),
            F.count_if(F.col("rsi_signal") == "Oversold").alias("oversold_count"),
            F.count_if(F.col("bb_signal") != "Within Bands").alias("volatility_events"),
        )
        .withColumns(
            {
                "stability_label": F.when(is_stable, "stable").otherwise("moving"),
                "market_label": F.when(
                    F.col("avg_market_deviation") > 0, "above"
                ).otherwise("below"),
                "momentum_label": momentum,
                "volatility_label": F.when(is_volatile, "high").otherwise("manageable"),
            }
        )
    )


def compute_growth_path(bars: DataFrame) -> DataFrame:
    """Compute the daily value and drawdown of one unit invested at each ticker's first close."""
    closes = bars.select(
        *BAR_KEY_COLUMNS,
        F.first("trade_date").over(cumulative_window()).alias("start_date"),
        relative_change(F.col("close_price"), lag_close()).alias("daily_return"),
        first_close().alias("first_close"),
        F.col("close_price").alias("investment_value"),
        F.min("close_price").over(full_series_window()).alias("minimum_value"),
        F.max("close_price").over(full_series_window()).alias("maximum_value"),
        change_pct(
            F.col("close_price"), F.max("close_price").over(cumulative_window())
        ).alias("drawdown_pct"),
    )
    value_columns = ("investment_value", "minimum_value", "maximum_value")
    return closes.withColumns(
        {name: F.col(name) / F.col("first_close") for name in value_columns}
    ).drop("first_close")


def summarise_growth(path: DataFrame) -> DataFrame:
    """Summarise each ticker's final value, return, volatility and maximum drawdown, rounded to two decimals."""
    value = F.col("investment_value")
    final_value = F.max_by(value, "trade_date")
    metrics = {
        "final_value": final_value,
        "minimum_value": F.min(value),
        "maximum_value": F.max(value),
        "total_return_pct": 100 * (final_value - 1),
        "range_pct": change_pct(F.max(value), F.min(value)),
        "max_drawdown_pct": F.min("drawdown_pct"),
        "annualized_return_pct": 100 * TRADING_DAYS_PER_YEAR * F.avg("daily_return"),
        "annualized_volatility_pct": 100
        * math.sqrt(TRADING_DAYS_PER_YEAR)
        * F.stddev_samp("daily_return"),
    }
    return path.groupBy("ticker").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        *(F.round(metric, 2).alias(name) for name, metric in metrics.items()),
    )
