"""Batch processing of chat requests. Each request specifies a ticker and an optional date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.aggregates import date_of_max, date_of_min
from candlemill.functions.dates import DATE_PATTERN, parse_date, utc_day
from candlemill.functions.numbers import change_pct
from candlemill.operators.bars import PRICE_COLUMNS, clean_bars, get_trading_periods
from candlemill.operators.joins import fits_broadcast, lookup_join, salted_join
from candlemill.operators.series import date_ordered_window, first_close, with_changes
from candlemill.workspace import materialise

DEFAULT_RANGE_PHRASE = "default date range"
PERIOD_PATTERN = rf"\A({DATE_PATTERN})(?: to ({DATE_PATTERN}))?\z"

SPAN_JOIN_KEYS = ["ticker", "span"]
DAYS_PER_SPAN = 64
REQUESTS_PER_TASK = 500


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the ticker and date range from each chat request, dropping malformed requests.

    Supported formats are ``ABC``, ``ABC, default date range``, ``ABC, <start>`` and ``ABC, <start> to <end>``.
    The end defaults to the request date, and the start to the first day of the month before the request.
    """
    text = F.col("request_text")
    request_date = utc_day(F.col("asked_at"))
    parts = F.split(text, ",")
    period = F.coalesce(F.trim(F.get(parts, 1)), F.lit(""))
    is_default = (period == "") | F.lower(text).contains(DEFAULT_RANGE_PHRASE)
    default_start = F.trunc(F.add_months(request_date, -1), "month")
    start, end = (F.regexp_extract(period, PERIOD_PATTERN, group) for group in (1, 2))
    return (
        requests.filter(F.col("origin") == "chat")
        .select(
            "request_id",
            F.upper(F.trim(F.get(parts, 0))).alias("ticker"),
            F.when(is_default, default_start)
            .otherwise(parse_date(start))
            .alias("start_date"),
            F.when(is_default | (end == ""), request_date)
            .otherwise(parse_date(end))
            .alias("end_date"),
        )
        .dropna()
    )


def _span_index(day: Column) -> Column:
    return F.floor(F.unix_date(day) / DAYS_PER_SPAN)


def _explode_request_spans(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Explode each request into one row per overlapping span (date bucket) and materialise the result.

    Joining on ticker alone would compare each request with the ticker's full history. Spans are clipped to that
    history, so the cost is bounded by the available data rather than by user-supplied dates.
    """
    start = F.greatest("start_date", "first_date")
    end = F.least("end_date", "last_date")
    span = F.explode(
        F.when(start <= end, F.sequence(_span_index(start), _span_index(end)))
    ).alias("span")
    return materialise(
        lookup_join(requests, get_trading_periods(feed), ["ticker"]).select(
            *requests.columns, span
        )
    )


def _get_bars_for_spans(spans: DataFrame, feed: DataFrame) -> DataFrame:
    """Return clean bars with their span. If the request keys fit in a broadcast, drop unrequested spans map-side."""
    span = _span_index(F.col("trade_date"))
    if fits_broadcast(request_keys := spans.select(*SPAN_JOIN_KEYS)):
        feed = (
            feed.withColumn("span", span)
            .join(F.broadcast(request_keys), SPAN_JOIN_KEYS, "left_semi")
            .drop("span")
        )
    return clean_bars(feed).withColumn("span", span)


def _join_requests_to_bars(spans: DataFrame, bars: DataFrame) -> DataFrame:
    """Join requests to bars by ticker and date range, salting hot keys to handle skew."""
    joined = salted_join(
        spans,
        bars,
        SPAN_JOIN_KEYS,
        row_id="request_id",
        rows_per_task=REQUESTS_PER_TASK,
    )
    return joined.filter(
        F.col("trade_date").between(F.col("start_date"), F.col("end_date"))
    )


def analyse_requests(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the volatility and the mean, minimum and maximum close for each request's ticker and date range."""
    spans = _explode_request_spans(requests, feed)
    changes = with_changes(
        _get_bars_for_spans(spans, feed).withColumn(
            "previous_date", F.lag("trade_date").over(date_ordered_window())
        )
    )
    change_in_range = F.when(
        F.col("previous_date") >= F.col("start_date"), F.col("change_pct")
    )
    metrics = (
        _join_requests_to_bars(spans, changes)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("bar_count"),
            F.stddev_samp(change_in_range).alias("volatility"),
            F.avg("close_price").alias("average_price"),
            F.max("close_price").alias("max_price"),
            date_of_max("close_price").alias("max_date"),
            F.min("close_price").alias("min_price"),
            date_of_min("close_price").alias("min_date"),
        )
    )
    return requests.join(metrics, "request_id", "left").fillna({"bar_count": 0})


def get_requested_candles(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each request's candles with the cumulative return since its first candle."""
    spans = _explode_request_spans(requests, feed)
    cumulative_return = change_pct(F.col("close_price"), first_close("request_id"))
    return _join_requests_to_bars(spans, _get_bars_for_spans(spans, feed)).select(
        "request_id",
        "trade_date",
        "ticker",
        *PRICE_COLUMNS,
        cumulative_return.alias("cumulative_return_pct"),
    )
