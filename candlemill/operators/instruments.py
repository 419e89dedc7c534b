"""Instrument attributes and symbol lists.

Neither has a unique key: symbols can have duplicate or conflicting rows, so both are reduced to one row per ticker
before joining to bars. They grow with the data, so Spark decides whether they are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import compact_count
from candlemill.operators.ranking import with_row_number

# Countries with a dedicated download group, keyed by each spelling found in the data.
COUNTRY_GROUPS = {
    "United States": "United States",
    "United  States": "United States",
    "Brazil": "Brazil",
    "Japan": "Japan",
}
OTHER_GROUP = "Others"
UNKNOWN_LABEL = "Other"

MAX_PUSHDOWN_TICKERS = 200


def select_tickers(
    instruments: DataFrame, condition: Column, *extra_cols: str
) -> DataFrame:
    """Return the distinct tickers, with any extra columns, of the instruments matching ``condition``."""
    matching = instruments.filter(condition & F.col("symbol").isNotNull())
    return matching.select(F.col("symbol").alias("ticker"), *extra_cols).distinct()


def filter_by_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter rows to the given tickers using a semi join."""
    return rows.join(tickers, "ticker", "left_semi")


def among(rows: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Filter rows to a short ticker list using predicate pushdown. An empty list keeps all rows."""
    return rows.filter(F.col("ticker").isin(*tickers)) if tickers else rows


def among_stored(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter rows to a materialised ticker list, using predicate pushdown if it is short and a semi join otherwise."""
    collected_tickers = [row.ticker for row in tickers.take(MAX_PUSHDOWN_TICKERS + 1)]
    return (
        filter_by_tickers(rows, tickers)
        if len(collected_tickers) > MAX_PUSHDOWN_TICKERS
        else rows.filter(F.col("ticker").isin(collected_tickers))
    )


def with_sector(
    rows: DataFrame, instruments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add each ticker's ``sector``, using the first in sort order if it has several and null if it has none.

    If ``rows`` is already partitioned by ticker, pass its ``num_partitions`` to avoid reshuffling it in the join.
    """
    return _with_instrument_attribute(
        rows, instruments, F.min("sector").alias("sector"), num_partitions
    )


def with_company_name(
    rows: DataFrame, instruments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add each ticker's ``company_name``, resolved and joined as in :func:`with_sector`."""
    return _with_instrument_attribute(
        rows, instruments, F.min("long_name").alias("company_name"), num_partitions
    )


def _with_instrument_attribute(
    rows: DataFrame,
    instruments: DataFrame,
    agg_expr: Column,
    num_partitions: int | None,
) -> DataFrame:
    attributes = instruments.groupBy(F.col("symbol").alias("ticker")).agg(agg_expr)
    return rows.join(
        (
            attributes.repartition(num_partitions, "ticker")
            if num_partitions
            else attributes
        ),
        "ticker",
        "left",
    )


def merge_symbol_lists(master_tickers: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Return the distinct symbols across the master and watch lists, with their row counts in each source."""
    in_master = F.col("in_master")
    return (
        master_tickers.select(
            F.col("ticker").alias("symbol"), F.lit(True).alias("in_master")
        )
        .union(watch_lists.select("symbol", F.lit(False)))
        .dropna()
        .groupBy("symbol")
        .agg(
            F.count_if(in_master).alias("master_rows"),
            F.count_if(~in_master).alias("watch_rows"),
        )
        .withColumn("is_new", F.col("master_rows") == 0)
    )


def assign_country_groups(
    instruments: DataFrame, master_tickers: DataFrame
) -> DataFrame:
    """Return symbols from either table with their attributes and download group. Conflicts remain separate rows."""
    attributes = (
        instruments.filter(F.col("symbol").isNotNull())
        .select("symbol", "long_name", "country", F.lit(True).alias("in_instruments"))
        .fillna(UNKNOWN_LABEL)
        .distinct()
    )
    master_symbols = (
        master_tickers.dropna()
        .select(F.col("ticker").alias("symbol"), F.lit(True).alias("in_master"))
        .distinct()
    )
    group_exprs = (
        F.when(F.col("country") == country, group)
        for country, group in COUNTRY_GROUPS.items()
    )
    return (
        attributes.join(master_symbols, "symbol", "full")
        .fillna(
            {
                "long_name": UNKNOWN_LABEL,
                "country": UNKNOWN_LABEL,
                "in_master": False,
                "in_instruments": False,
            }
        )
        .withColumn("country_group", F.coalesce(*group_exprs, F.lit(OTHER_GROUP)))
        .select(
            "symbol",
            "long_name",
            "country",
            "country_group",
            "in_master",
            "in_instruments",
        )
    )


def find_pending_tickers(
    master_tickers: DataFrame, file_status: DataFrame
) -> DataFrame:
    """Return master tickers that have no valid file yet, flagging whether they have any file at all."""
    return (
        master_tickers.dropna()
        .distinct()
        .join(file_status, "ticker", "left")
        .filter(~F.col("is_good").eqNullSafe(True))
        .select("ticker", F.col("file_count").isNotNull().alias("has_file"))
    )


def assign_workers_round_robin(tickers: DataFrame, num_workers: int) -> DataFrame:
    """Index distinct tickers from 0 in sorted order and assign them round-robin to workers numbered from 1."""
    fetch_order = F.col("fetch_order") - 1
    return with_row_number(tickers, ["ticker"], "fetch_order").withColumns(
        {
            "fetch_order": fetch_order,
            "worker_no": (fetch_order % num_workers + 1).cast("int"),
        }
    )


def _count_listings(instruments: DataFrame) -> DataFrame:
    return instruments.groupBy("sector", F.col("symbol").alias("ticker")).agg(
        F.count("*").alias("listings")
    )


def summarise_sector_coverage(instruments: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute per-sector row counts and date ranges for a left join of instruments to the raw feed.

    The row-level join is avoided by pre-aggregating both sides per ticker and multiplying the counts.
    """
    feed_stats = feed.groupBy("ticker").agg(
        F.count("*").alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return (
        _count_listings(instruments.filter(F.col("sector").isNotNull()))
        .join(feed_stats, "ticker", "left")
        .groupBy("sector")
        .agg(
            F.sum("listings").alias("instrument_rows"),
            F.count("ticker").alias("unique_tickers"),
            F.sum(F.col("listings") * F.coalesce("rows", F.lit(1))).alias("total_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("total_rows_label", compact_count(F.col("total_rows")))
    )


def summarise_sector_volumes(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute instrument counts and average daily volume per sector. A ticker counts towards each of its sectors."""
    volume_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.count("volume").alias("volumes"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
    )
    return (
        _count_listings(instruments)
        .join(volume_stats, "ticker", "left")
        .groupBy("sector")
        .agg(
            F.sum("listings").alias("instrument_rows"),
            F.count("bars").alias("traded_tickers"),
            F.coalesce(F.sum("bars"), F.lit(0)).alias("bar_count"),
            F.try_divide(F.sum("volume"), F.sum("volumes")).alias("avg_daily_volume"),
        )
    )
