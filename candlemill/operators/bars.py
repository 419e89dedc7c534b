"""Deduplicate a feed of overlapping downloads to one bar per ticker and day."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import in_year

BAR_KEY_COLUMNS = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "dividends", "stock_splits")

# Together, the indicator windows use about 1 KB of memory per bar.
BARS_PER_TASK = 300_000


def has_valid_close() -> Column:
    """Return a predicate that checks whether the close price is finite and positive."""
    return (F.col("close_price") > 0) & (F.col("close_price") < math.inf)


def deduplicate_by_position(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Keep the row with the lowest ``position_col`` per key. Rows with the same position must be exact duplicates.

    Unlike a ranking window, an aggregation combines duplicates before the shuffle. Aggregating each column
    separately lets Spark use hash aggregation for numeric rows and prune unused columns.
    """
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    first_values = [F.min_by(name, position_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(F.min(position_col).alias(position_col), *first_values)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, which must not produce ties."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(values, F.struct(*order_by)).alias("kept"))
        .select(*keys, "kept.*")
    )


def clean_bars(feed: DataFrame, position_col: str = "bar_id") -> DataFrame:
    """Clean the feed for analysis, keeping the first row with a valid close per ticker and day.

    Ticker and date filters applied to the result are still pushed down to the scan.
    """
    return deduplicate_by_position(
        feed.filter(has_valid_close()), BAR_KEY_COLUMNS, position_col
    ).drop(position_col)


def estimate_series_partitions(bars: DataFrame) -> int:
    """Estimate the partition count for windows over materialised bars, as a multiple of the core count.

    Adaptive query execution (AQE) sizes partitions by compressed bytes. A bar takes about 30 times as much space
    in a window sort, so AQE-sized partitions would need gigabytes of memory.
    """
    num_cores = bars.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(bars.count() / (num_cores * BARS_PER_TASK)))


def repartition_by_ticker(bars: DataFrame) -> DataFrame:
    """Repartition materialised clean bars by ticker, sizing the partitions for window functions."""
    return bars.repartition(estimate_series_partitions(bars), "ticker")


def clean_and_partition_bars(feed: DataFrame, num_partitions: int) -> DataFrame:
    """Apply :func:`clean_bars` and repartition by ticker, so per-ticker windows need no further shuffle.

    The feed is first repartitioned by ticker and day to spread out hot tickers. Deduplicating in the scan stage
    would hold every bar of an input split in memory, and a Parquet split contains millions.
    """
    return clean_bars(feed.repartition(num_partitions, *BAR_KEY_COLUMNS)).repartition(
        num_partitions, "ticker"
    )


def get_year_with_prior_bar(
    feed: DataFrame, year: int, value_cols: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Return a year's clean bars plus each ticker's latest prior bar, the baseline for its first price change.

    Earlier history is reduced map-side to one row per ticker, so it is never shuffled in full.
    """
    day = F.col("trade_date")
    feed = feed.select("bar_id", *BAR_KEY_COLUMNS, *value_cols)
    history = feed.filter(has_valid_close() & (day < date(year, 1, 1))).select(
        "bar_id", *BAR_KEY_COLUMNS, "close_price"
    )
    prior_bars = deduplicate_by_order(
        history, ["ticker"], [-F.unix_date(day), "bar_id"]
    ).drop("bar_id")
    return clean_bars(feed.filter(in_year(day, year))).unionByName(
        prior_bars, allowMissingColumns=True
    )


def get_latest_downloads(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched row per ticker and day, without validating prices."""
    newest_first = [-F.unix_micros("fetched_at"), F.bitwise_not("bar_id")]
    return deduplicate_by_order(feed, BAR_KEY_COLUMNS, newest_first).drop(
        "fetched_at", "bar_id"
    )


def get_latest_trade_date(feed: DataFrame) -> date | None:
    """Collect the latest date with a valid bar to the driver, so filters that use it can be pushed down."""
    return feed.filter(has_valid_close()).agg(F.max("trade_date")).first()[0]


def get_trading_periods(feed: DataFrame) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` with a valid bar for each ticker."""
    valid_bars = feed.filter(has_valid_close())
    return valid_bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
