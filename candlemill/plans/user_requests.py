"""Jobs that serve user requests from the chat, query builder and sector screens."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_day
from candlemill.operators import chat, extracts
from candlemill.operators.bars import clean_bars, get_trading_periods
from candlemill.operators.instruments import select_tickers, filter_by_tickers
from candlemill.session import run_concurrently
from candlemill.sources.files import (
    read_csv,
    write_csv,
    write_csv_with_metrics,
    write_text,
)
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import Workspace, materialise

BUILDER_COLUMNS = (
    "ticker",
    "trade_date",
    "open_price",
    "low_price",
    "high_price",
    "close_price",
)
SECTOR_METRICS = ("open_price", "low_price", "high_price", "close_price", "volume")


def chat_request_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and the mean, min and max price for each chat request's ticker and period."""
    requests = chat.parse_requests(read_table(spark, data_dir, "data_requests"))
    return chat.analyse_requests(requests, read_table(spark, data_dir, "daily_bars"))


def chat_request_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the chart candles for each chat request, with the cumulative return since the start of its period."""
    requests = chat.parse_requests(read_table(spark, data_dir, "data_requests"))
    return chat.get_requested_candles(
        requests, read_table(spark, data_dir, "daily_bars")
    )


def saved_query_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Profile the result of each saved builder query and export the result of the latest valid one."""
    workspace = workspace or Workspace.scratch(spark)
    feed = read_table(spark, data_dir, "daily_bars")
    builder_requests = read_table(spark, data_dir, "data_requests").filter(
        F.col("origin") == "builder"
    )
    queries = materialise(extracts.parse_saved_queries(builder_requests))
    latest_request = (
        queries.filter("is_valid")
        .orderBy(F.desc("asked_at"), F.desc("request_id"))
        .select("request_id", "request_text", utc_day(F.col("asked_at")).alias("day"))
        .first()
    )
    if latest_request:
        _export_saved_query(latest_request, feed, workspace)
    is_exported = (
        F.col("request_id") == latest_request.request_id
        if latest_request
        else F.lit(False)
    )
    return extracts.profile_saved_queries(queries, feed).withColumn(
        "exported", is_exported
    )


def _export_saved_query(request: Row, feed: DataFrame, workspace: Workspace) -> None:
    query_file = workspace.path("saved_query")
    write_text(workspace.spark, request.request_text, query_file)
    result_df = run_saved_query(feed, query_file)
    write_csv(
        result_df,
        workspace.path("exports", f"{request.day:%Y%m%d}"),
        compression="gzip",
    )


def run_saved_query(feed: DataFrame, query_file: str) -> DataFrame:
    """Run the builder query saved in ``query_file`` against the feed."""
    text_df = feed.sparkSession.read.text(query_file).toDF("request_text")
    parsed_df = extracts.parse_saved_queries(text_df)
    query = parsed_df.first()
    if query is None or not query.is_valid:
        raise ValueError(f"{query_file} does not hold a query of the builder screen.")
    tickers = (
        parsed_df.select(F.explode("tickers").alias("ticker"))
        if query.tickers
        else None
    )
    columns = [extracts.SCREEN_COLUMNS[name] for name in query.columns]
    extract_df = extracts.extract_bars(
        clean_bars(feed),
        columns,
        query.start_date,
        query.end_date,
        tickers,
        query.row_limit,
    )
    return extract_df.toDF(*query.columns)


def builder_screen_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers available in the query builder, with their first and last trade dates."""
    return get_trading_periods(read_table(spark, data_dir, "daily_bars"))


def query_builder_extract(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start: date = date(2000, 1, 1),
    end: date | None = None,
    columns: Sequence[str] = BUILDER_COLUMNS,
    limit: int = 50_000,
) -> DataFrame:
    """Refresh the query builder's choices and extract ``columns`` for the given tickers and date range, newest first.

    ``tickers`` defaults to all watch list symbols. An empty list selects every ticker.
    """
    workspace = workspace or Workspace.scratch(spark)
    feed = read_table(spark, data_dir, "daily_bars").filter(
        F.col("trade_date").between(start, end or date.max)
    )
    if tickers is None:
        tickers_df = (
            read_table(spark, data_dir, "watch_lists")
            .select(F.col("symbol").alias("ticker"))
            .dropna()
        )
    else:
        tickers_df = create_dataframe(
            spark, ({"ticker": ticker} for ticker in tickers), "ticker string"
        )
    ticker_filter = None if tickers_df.isEmpty() else tickers_df
    limit_start_date, _ = run_concurrently(
        spark,
        lambda: extracts.get_limit_start_date(feed, ticker_filter, limit),
        lambda: _write_choices(builder_screen_choices(spark, data_dir), workspace),
    )
    return extracts.extract_bars(
        clean_bars(feed), columns, limit_start_date or start, end, ticker_filter, limit
    )


def _write_choices(choices: DataFrame, workspace: Workspace) -> None:
    date_range_aggs = {
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    metrics = write_csv_with_metrics(
        choices.orderBy("ticker"), workspace.path("builder_choices"), date_range_aggs
    )
    workspace.report("builder_choices", **metrics)


def sector_extract_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    sector: str = "Technology",
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
    metrics: Sequence[str] = SECTOR_METRICS,
) -> DataFrame:
    """Export the selected metrics for a sector's tickers over a date range as sorted CSV, with no row limit."""
    workspace = workspace or Workspace.scratch(spark)
    sector_tickers = select_tickers(
        read_table(spark, data_dir, "instruments"), F.col("sector") == sector
    )
    bars = filter_by_tickers(
        clean_bars(read_table(spark, data_dir, "daily_bars")), sector_tickers
    )
    extract_df = extracts.extract_bars(
        bars, ["trade_date", "ticker", *metrics], start, end
    )
    output_dir = workspace.path("sector_extract")
    workspace.report(
        "sector_extract",
        sector=sector,
        **write_csv_with_metrics(extract_df, output_dir),
    )
    return read_csv(spark, output_dir, extract_df.schema)
