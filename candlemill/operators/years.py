"""Helpers for bar tables partitioned by year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Earlier years share this year's partition: few tickers go back that far, and their history arrives in one backfill.
MIN_PARTITION_YEAR = 2018
YEAR_PARTITION_COLUMN = "year_folder"


def partition_year(day: Column) -> Column:
    """Return the year partition value for a date."""
    return F.greatest(F.year(day), F.lit(MIN_PARTITION_YEAR))


def reassign_partitions(df: DataFrame) -> DataFrame:
    """Recompute the year partition of new or changed rows from ``trade_date``. No-op without a year partition column."""
    return (
        df.withColumn(YEAR_PARTITION_COLUMN, partition_year(F.col("trade_date")))
        if YEAR_PARTITION_COLUMN in df.columns
        else df
    )


def filter_date_range(
    bars: DataFrame, start_date: date | Column, end_date: date | Column = date.max
) -> DataFrame:
    """Filter bars to an inclusive date range, with partition pruning if the table is partitioned by year."""
    start_date = F.lit(start_date)
    end_date = F.lit(end_date)
    if YEAR_PARTITION_COLUMN in bars.columns:
        bars = bars.filter(
            F.col(YEAR_PARTITION_COLUMN).between(
                partition_year(start_date), partition_year(end_date)
            )
        )
    return bars.filter(F.col("trade_date").between(start_date, end_date))
