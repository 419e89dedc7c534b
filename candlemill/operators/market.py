"""Query bars from either a raw feed, which is cleaned on read, or a stored table of clean bars."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import in_year
from candlemill.operators.bars import (
    PRICE_COLUMNS,
    clean_bars,
    get_latest_trade_date,
    get_year_with_prior_bar,
)
from candlemill.operators.series import with_changes
from candlemill.operators.years import filter_date_range


@dataclass(frozen=True)
class MarketData:
    """A source of bars. ``rows`` is a raw feed unless ``is_clean``; ``choose`` filters tickers before processing."""

    rows: DataFrame
    is_clean: bool
    choose: Callable[[DataFrame], DataFrame]

    def bars(self) -> DataFrame:
        """Return the full history of clean bars for the selected tickers."""
        selected = self.choose(self.rows)
        return selected if self.is_clean else clean_bars(selected)

    def bars_of(self, year: int) -> DataFrame:
        """Return the bars for the given year."""
        return filter_date_range(self.bars(), date(year, 1, 1), date(year, 12, 31))

    def changes_of(self, year: int) -> DataFrame:
        """Return the year's bars, each with its change from the previous bar, which may be years older."""
        # Clean bars are already deduplicated, so the bar_id tie-breaker can be a constant.
        feed = self.choose(
            self.rows.withColumn("bar_id", F.lit(0)) if self.is_clean else self.rows
        )
        changes = with_changes(
            get_year_with_prior_bar(feed, year, (*PRICE_COLUMNS, "volume"))
        )
        return changes.filter(in_year(F.col("trade_date"), year))

    def last_days(self, days: int, as_of: date | None = None) -> DataFrame:
        """Return the bars in ``[as_of - days, as_of]``. ``as_of`` defaults to the latest date across all tickers."""
        end = F.lit(as_of or get_latest_trade_date(self.rows)).cast("date")
        return filter_date_range(self.bars(), F.date_sub(end, days), end)

    def last_month(self, as_of: date | None = None) -> DataFrame:
        """Return the bars for the trailing month, ``(as_of - 1 month, as_of]``."""
        end = F.lit(as_of or get_latest_trade_date(self.rows)).cast("date")
        return filter_date_range(self.bars(), F.date_add(F.add_months(end, -1), 1), end)
