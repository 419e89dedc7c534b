"""Stock and sector analytics: rankings, screens and correlations.

Queries filter to ``tickers`` if given and otherwise cover all tickers. They read cleaned bars from ``table`` if
given (for example, a workspace's ``silver_bars``) and otherwise clean the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog.publish import recover_table
from candlemill.operators import instruments, screens
from candlemill.operators.bars import clean_bars
from candlemill.operators.correlation import correlate_within_watch_lists
from candlemill.operators.market import MarketData
from candlemill.operators.questions import (
    BIG_STOCK_MOVE_PCT,
    TOP_CLOSES,
    OUTLIER_NUM_STDDEV,
    answer_questions,
)
from candlemill.plans.silver import silver_moving_averages
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import Workspace, materialise

YEAR = 2024


def _load_market_data(
    spark: SparkSession, data_dir: str, table: str | None, tickers: Sequence[str] = ()
) -> MarketData:
    bars = spark.table(table) if table else read_table(spark, data_dir, "daily_bars")
    return MarketData(
        bars, is_clean=bool(table), choose=partial(instruments.among, tickers=tickers)
    )


def stored_ticker_questions_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    table: str | None = None,
    tickers: Sequence[str] = (),
    year: int = YEAR,
) -> DataFrame:
    """Compute the standard price and volume metrics from the silver table, one row per requested ticker.

    ``tickers`` defaults to the watch list symbols. ``table`` defaults to the workspace's ``silver_bars``, which is
    built only if it does not exist.
    """
    if not table:
        workspace = workspace or Workspace.scratch(spark)
        if not recover_table(spark, table := workspace.table("silver_bars")):
            silver_moving_averages(spark, data_dir, workspace)
    if tickers:
        tickers_df = create_dataframe(
            spark, ({"ticker": ticker} for ticker in tickers), "ticker string"
        )
    else:
        tickers_df = read_table(spark, data_dir, "watch_lists").select(
            F.col("symbol").alias("ticker")
        )
    distinct_tickers = materialise(tickers_df.dropna().distinct())
    market = MarketData(
        spark.table(table),
        is_clean=True,
        choose=partial(instruments.among_stored, tickers=distinct_tickers),
    )
    return answer_questions(distinct_tickers, market, year)


def ticker_year_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Compute each ticker's mean close, mean volume and highest-volume day for a year."""
    return screens.compute_trading_profile(
        _load_market_data(spark, data_dir, table, tickers).bars_of(year)
    )


def top_volume_days(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    count: int = 10,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Find the highest-volume trading days of a year across all tickers."""
    return screens.find_highest_volume_bars(
        _load_market_data(spark, data_dir, table, tickers).bars_of(year), count
    )


def top_closes_last_month(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    count: int = TOP_CLOSES,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Find each ticker's highest closes in the month ending on ``today`` (default: the latest trade date)."""
    return screens.find_highest_closes(
        _load_market_data(spark, data_dir, table, tickers).last_month(today), count
    )


def latest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    days: int = 7,
    count: int = 20,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Return the latest closes in the lookback window ending on ``today`` (default: the latest trade date)."""
    return screens.get_latest_closes(
        _load_market_data(spark, data_dir, table, tickers).last_days(days, today), count
    )


def recent_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    days: int = 30,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Return recent candles for charting, optionally filtered to ``tickers``."""
    return screens.build_chart_candles(
        _load_market_data(spark, data_dir, table, tickers).last_days(days, today)
    )


def monthly_top_gainers(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Find the ticker with the greatest gain in each month of a year."""
    return screens.find_top_gainer_per_month(
        _load_market_data(spark, data_dir, table, tickers).bars_of(year)
    )


def unusual_volume_days(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    deviations: float = OUTLIER_NUM_STDDEV,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Find high-volume outlier days relative to each ticker's typical volume for the year."""
    return screens.find_volume_outliers(
        _load_market_data(spark, data_dir, table, tickers).bars_of(year), deviations
    )


def big_price_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    stock_pct: float = BIG_STOCK_MOVE_PCT,
    coin_pct: float = 10,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """List the days on which a stock or crypto price moved by more than the threshold for its asset class."""
    stock_moves = screens.find_big_moves(
        _load_market_data(spark, data_dir, table, tickers).bars(), stock_pct
    )
    crypto_quotes = instruments.among(
        read_table(spark, data_dir, "crypto_bars"), tickers
    )
    crypto_moves = screens.find_big_moves(
        clean_bars(crypto_quotes, "quote_id"), coin_pct
    )
    return stock_moves.select(F.lit("stock").alias("asset_class"), "*").union(
        crypto_moves.select(F.lit("crypto"), "*")
    )


def biggest_daily_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Find each ticker's largest drop between consecutive bars in a year."""
    return screens.find_largest_drops(
        _load_market_data(spark, data_dir, table, tickers).changes_of(year)
    )


def volatility_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Rank tickers by the volatility of their daily price changes in a year."""
    return screens.rank_by_volatility(
        _load_market_data(spark, data_dir, table, tickers).changes_of(year)
    )


def most_volatile_week_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Return the candles for each ticker's most volatile week of a year."""
    return screens.find_most_volatile_weeks(
        _load_market_data(spark, data_dir, table, tickers).changes_of(year)
    )


def above_30_day_average(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] = (),
    table: str | None = None,
) -> DataFrame:
    """Screen for tickers whose latest close is above their 30-bar moving average."""
    return screens.screen_above_average(
        _load_market_data(spark, data_dir, table, tickers).bars(), 30
    )


def consistent_growth_stocks(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    sector: str = "Technology",
    table: str | None = None,
) -> DataFrame:
    """Screen a sector for stocks whose month-end close rose in every month of a year."""
    sector_tickers = instruments.select_tickers(
        read_table(spark, data_dir, "instruments"), F.col("sector") == sector
    )
    return screens.screen_rising_every_month(
        instruments.filter_by_tickers(
            _load_market_data(spark, data_dir, table).bars_of(year), sector_tickers
        )
    )


def watchlist_pair_correlation(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, table: str | None = None
) -> DataFrame:
    """Compute pairwise close price correlations over a year for tickers that share a watch list."""
    bars = _load_market_data(spark, data_dir, table).bars_of(year)
    return correlate_within_watch_lists(
        bars, read_table(spark, data_dir, "watch_lists")
    )


def sector_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the symbol count, raw price row count and date range for each sector."""
    return instruments.summarise_sector_coverage(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "daily_bars"),
    )


def sector_size_and_volume(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, table: str | None = None
) -> DataFrame:
    """Compute each sector's instrument count and mean daily volume for a year."""
    bars = _load_market_data(spark, data_dir, table).bars_of(year)
    return instruments.summarise_sector_volumes(
        read_table(spark, data_dir, "instruments"), bars
    )
