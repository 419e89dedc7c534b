"""Price files to which many runs have appended ``Date,Ticker,Open,Close`` lines, stray headers and all."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import DATE_PATTERN
from candlemill.functions.numbers import parse_decimal
from candlemill.operators.bars import deduplicate_by_position
from candlemill.operators.joins import broadcast_or_salted_join
from candlemill.operators.series import with_log_returns
from candlemill.workspace import materialise

SERIES_KEY = ("file_name", "ticker")
# Matches four fields, where the first starts with a date pattern and the second is non-empty.
LINE_PATTERN = rf"\A{DATE_PATTERN}[^,]*+,[^,]++,[^,]*+,[^,]*+\z"


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a valid date and a ticker, and replace ``line_text`` with typed columns."""
    text = F.col("line_text")
    trade_date = F.substring(text, 1, 10).try_cast("date")
    fields = F.col("fields")
    parsed_columns = {
        "ticker": F.get(fields, 1),
        "trade_date": trade_date,
        "open_price": parse_decimal(F.get(fields, 2)),
        "close_price": parse_decimal(F.get(fields, 3)),
    }
    valid_lines = lines.filter(text.rlike(LINE_PATTERN) & trade_date.isNotNull())
    return (
        valid_lines.withColumn("fields", F.split(text, ","))
        .withColumns(parsed_columns)
        .drop("line_text", "fields")
    )


def deduplicate_lines(prices: DataFrame) -> DataFrame:
    """Deduplicate by file, ticker and trade date, keeping the first line appended."""
    return deduplicate_by_position(prices, [*SERIES_KEY, "trade_date"], "line_id")


def log_returns(prices: DataFrame) -> DataFrame:
    """Compute log returns per file and ticker, using the first positive close of each day."""
    closes = deduplicate_lines(prices.filter(F.col("close_price") > 0)).drop(
        "line_id", "open_price"
    )
    return with_log_returns(closes, *SERIES_KEY)


def _compute_mean_shifts(prices: DataFrame) -> DataFrame:
    """Compute ``shift`` per file and ticker as the file's mean close minus the ticker's mean close."""
    close = F.col("close_price")
    ticker_totals = materialise(
        prices.groupBy(*SERIES_KEY).agg(
            F.sum(close).alias("total"), F.count(close).alias("closes")
        )
    )
    file_means = ticker_totals.groupBy("file_name").agg(
        F.try_divide(F.sum("total"), F.sum("closes")).alias("file_mean")
    )
    shift = F.col("file_mean") - F.try_divide("total", "closes")
    joined = broadcast_or_salted_join(
        ticker_totals, file_means, ["file_name"], row_id="ticker"
    )
    return joined.select(*SERIES_KEY, shift.alias("shift"))


def normalise_closes(prices: DataFrame) -> DataFrame:
    """Compute each line's ``normalised_close``, shifted so that all tickers in a file have the same mean."""
    joined = broadcast_or_salted_join(
        prices,
        materialise(_compute_mean_shifts(prices)),
        SERIES_KEY,
        "left",
        row_id="line_id",
    )
    normalised = (F.col("shift") + F.col("close_price")).alias("normalised_close")
    return joined.select(
        "line_id", *SERIES_KEY, "trade_date", "close_price", normalised
    )


def assign_ranges(
    prices: DataFrame, ranges: Sequence[tuple[date, date | None]]
) -> DataFrame:
    """Return one row per line and matching date range, with the 1-based ``range_no``.

    Both bounds are exclusive. A range with no end date is open-ended.
    """
    trade_date = F.col("trade_date")

    def is_in_range(start: date, end: date | None) -> Column:
        return (trade_date > start) & (trade_date < end) if end else trade_date > start

    range_numbers = F.array(
        *(
            F.when(is_in_range(*bounds), number)
            for number, bounds in enumerate(ranges, start=1)
        )
    )
    return (
        prices.filter(trade_date > min(start for start, _ in ranges))
        .withColumn("range_no", F.explode(range_numbers))
        .dropna(subset="range_no")
    )
