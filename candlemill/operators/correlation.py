"""Pairwise correlation of close prices, over the days on which both tickers have a bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.aggregates import correlation
from candlemill.kernels import correlation as kernel
from candlemill.operators.instruments import filter_by_tickers
from candlemill.operators.joins import lookup_join, salted_join
from candlemill.workspace import materialise

MEMBERS_PER_BLOCK = 64
# Keep this low because each watch list entry is joined to a full price series.
ENTRIES_PER_TASK = 5_000


def correlate_with_ticker(bars: DataFrame, reference_ticker: str) -> DataFrame:
    """Compute the correlation of every other ticker with ``reference_ticker``."""
    is_reference = F.col("ticker") == reference_ticker
    # Safe to broadcast: there is at most one row per day.
    reference_closes = F.broadcast(
        bars.filter(is_reference).select(
            "trade_date", F.col("close_price").alias("lead_close")
        )
    )
    return (
        bars.filter(~is_reference)
        .join(reference_closes, "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("shared_days"),
            correlation("close_price", "lead_close").alias("correlation"),
        )
    )


def with_series(
    members: DataFrame, bars: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Join each watch list entry to an array of its ticker's ``bars``, salting tickers that appear in many lists."""
    series = (
        filter_by_tickers(bars, members.select("ticker").distinct())
        .groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("trade_date").alias("day"), "close_price")
            ).alias("bars")
        )
    )
    return salted_join(
        members, series, ["ticker"], row_id="list_type", rows_per_task=entries_per_task
    )


def correlate_within_watch_lists(
    bars: DataFrame, watch_lists: DataFrame, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Compute the correlation of each ticker pair that shares a watch list and at least two trading days.

    To avoid a self-join on bars, each ticker's series is collected into one row and joined to its watch lists.
    Large lists are split into blocks, and each block pair forms a bounded-size tile that is processed independently.
    """
    members = (
        watch_lists.dropna()
        .select("list_type", F.col("symbol").alias("ticker"))
        .distinct()
    )
    block_counts = members.groupBy("list_type").agg(
        F.ceil(F.count("*") / members_per_block).alias("blocks")
    )
    block = F.pmod(F.xxhash64("ticker"), F.col("blocks"))
    other_block = F.col("partner")
    tiles = (
        with_series(
            materialise(lookup_join(members, block_counts, ["list_type"])), bars
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "list_type",
            F.least(block, other_block).alias("low_block"),
            F.greatest(block, other_block).alias("high_block"),
            block.alias("block"),
            "ticker",
            F.col("bars.day").alias("days"),
            F.col("bars.close_price").alias("closes"),
        )
    )
    return (
        tiles.groupBy("list_type", "low_block", "high_block")
        .applyInArrow(
            kernel.correlate_tile,
            "one string, other string, shared_days bigint, correlation double",
        )
        .groupBy(
            F.least("one", "other").alias("ticker_a"),
            F.greatest("one", "other").alias("ticker_b"),
        )
        .agg(
            F.count("*").alias("shared_lists"),
            F.max("shared_days").alias("shared_days"),
            F.max("correlation").alias("correlation"),
        )
    )
