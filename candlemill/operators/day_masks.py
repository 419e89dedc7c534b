"""Count bars without deduplicating them, by encoding each ticker's trading days as 64-bit masks.

Bitwise OR is idempotent, so duplicate downloads are counted once without shuffling the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.bars import has_valid_close

DAYS_PER_MASK = 64
MASK_KEY_COLUMNS = ("ticker", "mask_no")


def _mask_no(day: Column) -> Column:
    return F.floor(F.unix_date(day) / DAYS_PER_MASK).cast("int")


def _shift_bits(function_name: str, value: int, num_bits: Column) -> Column:
    # PySpark's shift wrappers only accept a constant number of bits, so call the SQL function directly.
    return F.call_function(function_name, F.lit(value).cast("bigint"), num_bits)


def _day_bitmask_agg() -> Column:
    return F.bit_or(
        _shift_bits(
            "shiftleft", 1, F.pmod(F.unix_date("trade_date"), F.lit(DAYS_PER_MASK))
        )
    )


def with_mask_no(df: DataFrame) -> DataFrame:
    """Add ``mask_no``, the index of the 64-day bucket containing the row's trade date."""
    return df.withColumn("mask_no", _mask_no(F.col("trade_date")))


def build_trading_day_masks(feed: DataFrame) -> DataFrame:
    """Build the ``days`` bitmask of dates with a valid bar for each ticker and ``mask_no``."""
    return (
        with_mask_no(feed.filter(has_valid_close()))
        .groupBy(*MASK_KEY_COLUMNS)
        .agg(_day_bitmask_agg().alias("days"))
    )


def find_masks_with_duplicates(feed: DataFrame) -> DataFrame:
    """Return the ticker and ``mask_no`` pairs that have more rows than distinct days."""
    buckets = (
        with_mask_no(feed)
        .groupBy(*MASK_KEY_COLUMNS)
        .agg((F.count("*") > F.bit_count(_day_bitmask_agg())).alias("has_repeats"))
    )
    return buckets.filter("has_repeats").select(*MASK_KEY_COLUMNS)


def with_period_masks(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each date range into one row per overlapping ``mask_no``, with its days set in the ``wanted`` bitmask.

    Mask numbers are clipped to the row's ``first_mask`` and ``last_mask``, however wide the date range is.
    """
    first_day = F.col("mask_no") * DAYS_PER_MASK
    days_before = F.greatest(F.unix_date(start) - first_day, F.lit(0))
    days_after = F.greatest(first_day + DAYS_PER_MASK - 1 - F.unix_date(end), F.lit(0))
    period_mask = _shift_bits("shiftleft", -1, days_before).bitwiseAND(
        _shift_bits("shiftrightunsigned", -1, days_after)
    )
    first = F.greatest(_mask_no(start), "first_mask")
    last = F.least(_mask_no(end), "last_mask")
    mask_no = F.explode(
        F.when(F.isnotnull("first_mask") & (first <= last), F.sequence(first, last))
    )
    return (
        df.filter(start <= end)
        .withColumn("mask_no", mask_no)
        .withColumn("wanted", period_mask)
    )


def count_bars_per_ticker(masks: DataFrame) -> DataFrame:
    """Count the ``bars`` for each ticker."""
    return masks.groupBy("ticker").agg(F.sum(F.bit_count("days")).alias("bars"))


def count_bars_per_day(masks: DataFrame) -> DataFrame:
    """Count the ``bars`` for each ``trade_date`` that has any, including the date's ``mask_no`` and ``bit``."""
    return (
        masks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_MASK - 1)))
        )
        .filter(F.getbit("days", "bit") == 1)
        .groupBy("mask_no", "bit")
        .agg(F.count("*").alias("bars"))
        .withColumn(
            "trade_date",
            F.date_from_unix_date(F.col("mask_no") * DAYS_PER_MASK + F.col("bit")),
        )
    )
