"""Bar extracts and saved queries from the query builder UI.

Saved query text is never executed as SQL. It is matched against the UI's single query template, and only the
extracted values are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import DATE_PATTERN, parse_date
from candlemill.functions.text import split_on_commas
from candlemill.operators.day_masks import (
    MASK_KEY_COLUMNS,
    count_bars_per_day,
    build_trading_day_masks,
    with_period_masks,
)
from candlemill.operators.instruments import filter_by_tickers
from candlemill.operators.joins import broadcast_or_salted_join, lookup_join
from candlemill.operators.ranking import sort_and_limit
from candlemill.workspace import materialise

# Maps query builder column names to bar columns.
SCREEN_COLUMNS = {
    "Ticker": "ticker",
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}

_DATE_LITERAL_PATTERN = rf"({DATE_PATTERN}|'{DATE_PATTERN}')"
SAVED_QUERY_PATTERN = (
    rf"\A *SELECT ([\w ,*]+?) FROM +bars +WHERE +Date +BETWEEN +{_DATE_LITERAL_PATTERN} +AND +{_DATE_LITERAL_PATTERN}"
    r"(?: +AND +Ticker +IN *\(([^()]+)\))? +ORDER +BY +Date +DESC +LIMIT +(\d+) *\z"
)
LISTED_TICKER_PATTERN = r"\A(?:'[^'\r\n]*'|[^'\s]+)\z"

# Heuristics for estimating export size.
BYTES_PER_VALUE = 10
COMPRESSION_RATIO = 0.15

NO_LIMIT = 2**63 - 1


def extract_bars(
    bars: DataFrame,
    columns: Sequence[str],
    start: date,
    end: date | None = None,
    tickers: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Select columns from the bars in a date range, newest first, optionally filtered by ticker."""
    day = F.col("trade_date")
    filtered = bars.filter(day.between(start, end) if end else day >= start)
    if tickers is not None:
        filtered = filter_by_tickers(filtered, tickers.distinct())
    required_cols = dict.fromkeys(["ticker", "trade_date", *columns])
    return sort_and_limit(
        filtered.select(*required_cols), [day.desc(), "ticker"], limit
    ).select(*columns)


def get_limit_start_date(
    feed: DataFrame, tickers: DataFrame | None, limit: int
) -> date | None:
    """Return the earliest date among the latest ``limit`` bars, or None if there are no bars.

    This lets an extract with a row limit clean and sort a few days of data instead of the full history.
    """

    def make_accumulator(bar_count: Column, day: Column) -> Column:
        return F.struct(
            bar_count.cast("bigint").alias("bars"), day.cast("date").alias("day")
        )

    def accumulate_until_limit(acc: Column, daily_count: Column) -> Column:
        updated = make_accumulator(
            acc["bars"] + daily_count["bars"], daily_count["trade_date"]
        )
        return F.when(acc["bars"] < limit, updated).otherwise(acc)

    masks = (
        build_trading_day_masks(feed)
        if tickers is None
        else filter_by_tickers(build_trading_day_masks(feed), tickers.distinct())
    )
    daily_counts = F.sort_array(
        F.collect_list(F.struct("trade_date", "bars")), asc=False
    )
    return (
        count_bars_per_day(masks)
        .agg(
            F.aggregate(
                daily_counts,
                make_accumulator(F.lit(0), F.lit(None)),
                accumulate_until_limit,
            )["day"]
        )
        .first()[0]
    )


def parse_saved_queries(queries: DataFrame) -> DataFrame:
    """Parse ``request_text`` into ``columns``, start and end dates, ``tickers``, ``row_limit`` and ``is_valid``.

    Quotes around dates and tickers are optional. ``tickers`` is null if the query has no ticker filter.
    """
    select_list, start, end, ticker_list, limit = (
        F.regexp_extract("request_text", SAVED_QUERY_PATTERN, group)
        for group in range(1, 6)
    )
    quote = F.lit("'")
    parsed_fields = {
        "columns": F.when(
            F.trim(select_list) == "*", F.lit(list(SCREEN_COLUMNS))
        ).otherwise(split_on_commas(select_list)),
        "start_date": parse_date(F.btrim(start, quote)),
        "end_date": parse_date(F.btrim(end, quote)),
        "tickers": F.when(ticker_list != "", split_on_commas(ticker_list)),
        "row_limit": F.coalesce(limit.try_cast("bigint"), F.lit(NO_LIMIT)),
    }
    is_valid = (
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & F.forall("columns", lambda name: name.isin(*SCREEN_COLUMNS))
        & (
            F.col("tickers").isNull()
            | F.forall("tickers", lambda ticker: ticker.rlike(LISTED_TICKER_PATTERN))
        )
    )
    unquoted_tickers = F.array_distinct(
        F.transform("tickers", lambda ticker: F.btrim(ticker, quote))
    )
    return queries.withColumns(parsed_fields).withColumns(
        {"is_valid": is_valid, "tickers": unquoted_tickers}
    )


def _count_matching_bars(queries: DataFrame, masks: DataFrame) -> DataFrame:
    """Count the ``bars`` matching each valid query, using bitmasks to avoid joining queries to bars."""
    start = F.col("start_date")
    end = F.col("end_date")
    valid_queries = queries.filter("is_valid")
    mask_bounds = F.min("mask_no").alias("first_mask"), F.max("mask_no").alias(
        "last_mask"
    )
    query_tickers = valid_queries.select(
        "request_id", start, end, F.explode("tickers").alias("ticker")
    )
    query_masks = with_period_masks(
        lookup_join(
            query_tickers, masks.groupBy("ticker").agg(*mask_bounds), ["ticker"]
        ),
        start,
        end,
    )
    ticker_counts = broadcast_or_salted_join(
        query_masks, masks, MASK_KEY_COLUMNS, row_id="request_id"
    ).select(
        "request_id",
        F.bit_count(F.col("days").bitwiseAND(F.col("wanted"))).alias("bars"),
    )
    global_bounds = {
        name: F.lit(mask_no)
        for name, mask_no in masks.agg(*mask_bounds).first().asDict().items()
    }
    market_counts = (
        with_period_masks(
            valid_queries.filter(F.isnull("tickers")).withColumns(global_bounds),
            start,
            end,
        )
        .join(
            F.broadcast(count_bars_per_day(masks)), "mask_no"
        )  # One row per day, regardless of ticker count.
        .filter(F.getbit("wanted", "bit") == 1)
    )
    return (
        ticker_counts.union(market_counts.select("request_id", "bars"))
        .groupBy("request_id")
        .agg(F.sum("bars").alias("bars"))
    )


def estimate_export_size(
    row_count: Column | int, column_count: Column | int
) -> dict[str, Column | float]:
    """Return an export's dimensions and estimated sizes in bytes. Accepts Column expressions or integers."""
    estimated_bytes = BYTES_PER_VALUE * row_count * column_count
    return {
        "row_count": row_count,
        "column_count": column_count,
        "estimated_bytes": estimated_bytes,
        "compressed_bytes": estimated_bytes * COMPRESSION_RATIO,
    }


def profile_saved_queries(queries: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate the result size of each saved query. Size metrics are null for invalid queries."""
    is_valid = F.col("is_valid")
    row_count = F.when(is_valid, F.least(F.coalesce("bars", F.lit(0)), "row_limit"))
    size_metrics = estimate_export_size(
        row_count, F.when(is_valid, F.array_size("columns"))
    )
    query_counts = queries.join(
        _count_matching_bars(queries, materialise(build_trading_day_masks(feed))),
        "request_id",
        "left",
    )
    return query_counts.withColumns(size_metrics).select(
        "request_id", is_valid, *size_metrics
    )
