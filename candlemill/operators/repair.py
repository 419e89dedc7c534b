"""Detect tickers with stale prices and add jitter to their flat candles so that they render on charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import in_year
from candlemill.functions.numbers import is_finite, deterministic_uniform
from candlemill.operators.bars import PRICE_COLUMNS
from candlemill.operators.joins import broadcast_or_salted_join

STALE_THRESHOLD_PCT = 90
# Maximum relative jitter for an open above each price threshold. Bars at or below the lowest one are left unchanged.
JITTER_BY_PRICE = {100: 0.005, 10: 0.0075, 1: 0.01, 0.1: 0.015, 0.001: 0.02}


def is_flat_bar_in_year(year: int, trade_date: Column) -> Column:
    """Check whether a row is in the given year and its OHLC prices are finite and equal. Never returns null."""
    open_price, high, low, close = map(F.col, PRICE_COLUMNS)
    is_flat = (
        (open_price == high)
        & (open_price == low)
        & (open_price == close)
        & is_finite(open_price)
    )
    return F.coalesce(is_flat & in_year(trade_date, year), F.lit(False))


def is_stale(flat_rows: Column, total_rows: Column) -> Column:
    """Check whether the flat candle percentage exceeds the threshold, implying the source stopped reporting ranges."""
    return 100 * flat_rows > STALE_THRESHOLD_PCT * total_rows


def stale_tickers(feed: DataFrame, year: int) -> DataFrame:
    """Return the tickers whose percentage of flat bars in the given year exceeds the stale threshold."""
    trade_date = F.col("trade_date")
    return (
        feed.filter(in_year(trade_date, year))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("year_rows"),
            F.count_if(is_flat_bar_in_year(year, trade_date)).alias("flat_rows"),
        )
        .filter(is_stale(F.col("flat_rows"), F.col("year_rows")))
    )


def jitter_flat_bars(
    bars: DataFrame, condition: Column, key_columns: Sequence[str]
) -> DataFrame:
    """Jitter high, low and close around the open for flat bars matching ``condition``, and flag them ``is_synthetic``.

    The noise is derived by hashing ``key_columns``, so it is deterministic across runs and task retries.
    """
    open_price = F.col("open_price")
    factor = F.col("jitter_factor")
    is_synthetic = F.col("is_synthetic")
    max_jitter = F.coalesce(
        *(
            F.when(open_price > threshold, jitter)
            for threshold, jitter in JITTER_BY_PRICE.items()
        )
    )

    def sample_uniform(price_name: str) -> Column:
        return deterministic_uniform(*map(F.col, key_columns), F.lit(price_name))

    close = open_price * (1 + factor * (sample_uniform("close") - 0.5))
    jittered_prices = {
        "high_price": F.greatest(
            open_price * (1 + factor * sample_uniform("high")), close
        ),
        "low_price": F.least(open_price * (1 - factor * sample_uniform("low")), close),
        "close_price": close,
    }
    applied_factor = F.when(condition, max_jitter)
    return bars.withColumns(
        {"is_synthetic": applied_factor.isNotNull(), "jitter_factor": applied_factor}
    ).withColumns(
        {
            name: F.when(is_synthetic, price).otherwise(F.col(name))
            for name, price in jittered_prices.items()
        }
    )


def repair_feed(feed: DataFrame, stale_df: DataFrame, year: int) -> DataFrame:
    """Return the full feed, with the year's flat bars jittered for the tickers in the materialised ``stale_df``.

    Only that year's flat bars are joined. All other rows pass through without a shuffle.
    """
    trade_date = F.col("trade_date")
    is_candidate = is_flat_bar_in_year(year, trade_date)
    candidates = feed.filter(in_year(trade_date, year) & is_candidate)
    stale_flags = stale_df.select("ticker", F.lit(True).alias("is_stale"))
    flagged = broadcast_or_salted_join(
        candidates, stale_flags, ["ticker"], "left", row_id="bar_id"
    )
    combined = feed.filter(~is_candidate).unionByName(flagged, allowMissingColumns=True)
    return jitter_flat_bars(combined, F.col("is_stale"), ["bar_id"]).drop("is_stale")
