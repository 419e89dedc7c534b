"""Schemas and readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.files import path_exists

log = logging.getLogger(__name__)

SCHEMAS = {
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, dividends double, stock_splits double, capital_gains double, "
        "fetch_id bigint, fetched_at timestamp"
    ),
    "archive_bars": (
        "ticker string, bar_time timestamp, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, dividends string, stock_splits string, sector string"
    ),
    "crypto_bars": (
        "quote_id bigint, ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint"
    ),
    "bar_files": "file_path string, landed_at timestamp, csv_text string",
    "price_lines": "line_id bigint, file_name string, line_text string",
    "instruments": "symbol string, long_name string, sector string, country string",
    "master_tickers": "ticker string",
    "watch_lists": "symbol string, list_type string",
    "spot_ticks": "tick_id bigint, coin string, polled_at timestamp, payload string",
    "web_pages": "page_id bigint, page_kind string, url string, fetched_at timestamp, html string",
    "work_tickets": "extracted_at timestamp, ticket_id bigint, platform string, deadline_status string",
    "data_requests": "request_id bigint, origin string, asked_at timestamp, request_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    if path_exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    log.warning("There is no table %s in %s; going on without it.", name, data_dir)
    return create_dataframe(spark, [], SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    if not path_exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    # The file source treats a plain path as a directory. Braces make it a glob, which also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan evenly before expensive parsing, if it has no more partitions than there are cores.

    The largest partition determines the runtime of such a scan. Larger inputs balance across cores on their own and
    are returned without a shuffle. Passing a unique key avoids the sort that round-robin partitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as one check result per table. Missing fields are null."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    return spark.createDataFrame(
        pa.table({name: [row.get(name) for row in rows] for name in struct.names}),
        struct,
    )
