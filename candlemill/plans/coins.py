"""Cryptocurrency analytics jobs: highs and lows, price rankings, correlation and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import in_year
from candlemill.operators import screens
from candlemill.operators.bars import BAR_KEY_COLUMNS, clean_bars
from candlemill.operators.correlation import correlate_with_ticker
from candlemill.operators.instruments import among
from candlemill.sources.tables import read_table

YEAR = 2024


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "crypto_bars"), "quote_id")


def _read_year_bars(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return _bars(spark, data_dir).filter(in_year(F.col("trade_date"), year))


def coin_yearly_highs(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Find each coin's highest close of a year with its date, and its highest intraday price."""
    return screens.compute_highs(_read_year_bars(spark, data_dir, year), "ticker")


def coin_monthly_highs(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Find each coin's highest close and highest intraday price in every month of a year."""
    return screens.compute_highs(
        screens.with_month(_read_year_bars(spark, data_dir, year)),
        "ticker",
        "month_start",
    )


def coin_monthly_extremes(
    spark: SparkSession, data_dir: str, *, since: date = date(2020, 1, 1)
) -> DataFrame:
    """Find the bars with the highest and lowest close per coin and month, ranked most recent first."""
    return screens.find_monthly_extreme_bars(
        _bars(spark, data_dir).filter(F.col("trade_date") >= since)
    )


def coin_year_profile(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute each coin's mean close, mean volume and highest-volume day for a year."""
    return screens.compute_trading_profile(_read_year_bars(spark, data_dir, year))


def coin_price_leaders(
    spark: SparkSession, data_dir: str, *, count: int = 15
) -> DataFrame:
    """List the coins with the highest mean close, with their price range and number of trading days."""
    return screens.find_top_tickers_by_mean_close(_bars(spark, data_dir), count)


def coin_correlation(
    spark: SparkSession, data_dir: str, *, lead: str = "VELQ-USD"
) -> DataFrame:
    """Compute the correlation between each coin's close and that of the benchmark coin ``lead``."""
    return correlate_with_ticker(_bars(spark, data_dir), lead)


def coin_movement_comparison(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, coins: Sequence[str] = ()
) -> DataFrame:
    """Compare a year's candles for the given coins (default: all) by cumulative return since each coin's first bar."""
    return screens.build_chart_candles(
        among(_read_year_bars(spark, data_dir, year), coins)
    )


def coin_year_range_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2022,
    last_year: int = 2024,
    coins: Sequence[str] = (),
) -> DataFrame:
    """Return raw closes for charting, filtered to a range of years and the given coins (default: all)."""
    trade_date = F.col("trade_date")
    quotes = among(read_table(spark, data_dir, "crypto_bars"), coins).filter(
        in_year(trade_date, first_year, last_year)
    )
    return quotes.select(
        "quote_id",
        *BAR_KEY_COLUMNS,
        F.year(trade_date).alias("bar_year"),
        "close_price",
    )
