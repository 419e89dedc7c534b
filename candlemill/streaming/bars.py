"""Streaming jobs for downloaded bars: incremental price loads, moving averages and bronze file ingestion."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import is_present
from candlemill.operators import landed, segments
from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    has_valid_close,
    deduplicate_by_position,
)
from candlemill.operators.instruments import among_stored
from candlemill.operators.years import partition_year
from candlemill.session import run_concurrently
from candlemill.sources import landing
from candlemill.sources.files import path_exists
from candlemill.sources.tables import stream_table
from candlemill.streaming.sink import TriggerConfig, Stream, StreamTable, VersionedTable
from candlemill.workspace import Workspace, materialize_parquet

# Every Nth batch rewrites the year partitions it affects, compacting the files appended by earlier batches.
BATCHES_PER_COMPACTION = 100

PRICES_SCHEMA = "ticker string, trade_date date, bar_id bigint, open_price double, close_price double, bar_year int"
CLOSES_SCHEMA = (
    "ticker string, trade_date date, bar_id bigint, close_price double, bar_year int"
)
YEARS_SCHEMA = (
    "ticker string, bar_count bigint, first_close double, last_date date, last_closes array<double>, "
    "weighted_sum double, bar_year int"
)
AVERAGES_SCHEMA = (
    "ticker string, last_date date, last_close double, bar_count bigint, daily_return_pct double, "
    "cumulative_return_pct double, sma_20 double, ema_20 double"
)
BRONZE_SCHEMA = (
    "file_path string, line_no int, source_file string, ticker string, bar_time timestamp, open_price double, "
    "high_price double, low_price double, close_price double, volume bigint, dividends double, "
    "stock_splits double, capital_gains double, batch_no bigint"
)
QUARANTINE_SCHEMA = "file_path string, reject_reason string, missing_columns array<string>, batch_no bigint"


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("bar_year", partition_year(F.col("trade_date")))


def merge_first_bars(table: StreamTable, batch: DataFrame, batch_no: int) -> None:
    """Merge a batch into a table, keeping the row with the lowest ``bar_id`` per ticker and date.

    Most rows are either new (appended) or duplicates (ignored). Outside compaction, a year partition is rewritten only
    in the rare case that a row arrives after one with a higher id. The merge is idempotent.
    """
    incoming_df = _with_year(deduplicate_by_position(batch, BAR_KEY_COLUMNS, "bar_id"))
    if batch_no == 0:
        table.upsert(incoming_df, batch_no, BAR_KEY_COLUMNS)
        return
    table.finish_merge(batch_no)
    # Materialize so Spark knows the batch size and can broadcast a small batch instead of shuffling the table's keys.
    incoming_df = materialize_parquet(
        incoming_df, table.stream.path("checkpoint", "arrived")
    )
    existing_df = table.read(table.partitions_of(incoming_df)).join(
        incoming_df, list(BAR_KEY_COLUMNS), "left_semi"
    )
    joined_df = incoming_df.join(
        existing_df.select(*BAR_KEY_COLUMNS, F.col("bar_id").alias("stored_id")),
        list(BAR_KEY_COLUMNS),
        "left",
    )
    is_new = F.isnull("stored_id")
    has_lower_id = F.col("bar_id") < F.col("stored_id")
    changes_df = materialize_parquet(
        joined_df.filter(is_new | has_lower_id),
        table.stream.path("checkpoint", "changes"),
    )
    needs_rewrite = F.lit(True) if batch_no % BATCHES_PER_COMPACTION == 0 else ~is_new
    table.upsert(
        changes_df.filter(needs_rewrite).drop("stored_id"), batch_no, BAR_KEY_COLUMNS
    )
    table.append(changes_df.filter(~needs_rewrite).drop("stored_id"))


def incremental_bars_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load overlapping downloads into a table of open and close prices, deduplicated by ticker and date."""
    stream = Stream(workspace or Workspace.scratch(spark), "incremental_bars")
    prices = stream.table("prices", PRICES_SCHEMA, "bar_year")
    source_df = (
        stream_table(spark, data_dir, "daily_bars", pace.bytes_per_batch)
        .filter(is_present(F.col("open_price")) & is_present(F.col("close_price")))
        .select(*BAR_KEY_COLUMNS, "bar_id", "open_price", "close_price")
    )
    stream.run(source_df, partial(merge_first_bars, prices), pace)
    return prices.read().drop("bar_year")


def moving_averages_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each ticker's latest returns and 20-bar moving averages as downloads and backfills arrive.

    Alongside close prices, the job stores a summary per ticker and year. A batch recomputes only the affected
    summaries, and a ticker's metrics are derived from its summaries without scanning its full history.
    Summaries and metrics are appended as new versions, so other tickers' rows are not rewritten.
    """
    stream = Stream(workspace or Workspace.scratch(spark), "moving_averages")
    closes = stream.table("closes", CLOSES_SCHEMA, "bar_year")
    yearly_summaries = VersionedTable(
        stream, "years", YEARS_SCHEMA, ("ticker", "bar_year")
    )
    averages = VersionedTable(stream, "averages", AVERAGES_SCHEMA, ("ticker",))

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        keys_df = _with_year(batch).select("ticker", "bar_year").distinct()
        affected_keys_df, _ = run_concurrently(
            spark,
            lambda: materialize_parquet(keys_df, stream.path("checkpoint", "touched")),
            lambda: merge_first_bars(closes, batch, batch_no),
        )
        candidates_df = among_stored(
            closes.read(closes.partitions_of(affected_keys_df)), affected_keys_df
        )
        yearly_summaries.write(
            segments.summarise_segments(
                candidates_df.join(affected_keys_df, keys_df.columns, "left_semi"),
                "bar_year",
            ),
            batch_no,
        )
        averages.write(
            segments.compute_latest_metrics(
                among_stored(yearly_summaries.read(batch_no), affected_keys_df)
            ),
            batch_no,
        )

    source_df = stream_table(spark, data_dir, "daily_bars", pace.bytes_per_batch)
    stream.run(
        source_df.filter(has_valid_close()).select(
            *BAR_KEY_COLUMNS, "bar_id", "close_price"
        ),
        process_batch,
        pace,
    )
    return averages.read()


def bar_files_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate newly landed files, append each exactly once to bronze or quarantine, and summarise bronze per ticker.

    Files come from ``landing_dir`` if given, otherwise from the ``bar_files`` table. Each batch writes its own
    partitions, so a replay overwrites the previous attempt. A log of processed paths prevents duplicate loads
    even if ``bar_files`` is compacted and all its rows are redelivered.
    """
    stream = Stream(workspace or Workspace.scratch(spark), "bar_files")
    bronze = stream.table("bronze", BRONZE_SCHEMA, "batch_no")
    quarantine = stream.table("quarantine", QUARANTINE_SCHEMA, "batch_no")
    processed_files = stream.table(
        "taken", "file_path string, batch_no bigint", "batch_no"
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        def write_batch(table: StreamTable, df: DataFrame) -> None:
            table.overwrite(df.withColumn("batch_no", F.lit(batch_no)))

        files_df = (
            landing.read_listed_files(batch, landing_dir) if landing_dir else batch
        )
        lines_df = materialize_parquet(
            landed.parse_files(files_df), stream.path("checkpoint", "lines")
        )
        report_df = materialize_parquet(
            landed.assess_files(lines_df), stream.path("checkpoint", "report")
        )
        # Spark knows the materialized report's size and can broadcast a small one instead of shuffling processed paths.
        duplicates_df = (
            processed_files.read()
            .filter(F.col("batch_no") < batch_no)
            .join(report_df, "file_path", "left_semi")
        )
        duplicates_df = materialize_parquet(
            duplicates_df.select("file_path"), stream.path("checkpoint", "again")
        )
        new_files_df = report_df.join(duplicates_df, "file_path", "left_anti")
        rejected_df = landed.get_rejected_files(new_files_df)
        run_concurrently(
            spark,
            lambda: write_batch(quarantine, rejected_df),
            lambda: write_batch(processed_files, new_files_df.select("file_path")),
        )
        write_batch(
            bronze,
            landed.build_bronze_rows(
                lines_df, duplicates_df.union(rejected_df.select("file_path"))
            ),
        )

    if landing_dir:
        _stream_folder(stream, landing_dir, process_batch, pace)
    else:
        stream.run(
            stream_table(spark, data_dir, "bar_files", pace.bytes_per_batch),
            process_batch,
            pace,
        )
    return landed.summarise_bronze(bronze.read())


def _stream_folder(
    stream: Stream,
    landing_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
) -> None:
    """Stream a directory listing, since Spark's file source would skip empty and hidden files.

    Each poll appends newly discovered files to an arrival log, one part file per batch, and the stream reads that log.
    Files must be fully written before they are moved into the directory.
    """
    spark = stream.workspace.spark
    log_path = stream.path("arrivals")
    while True:
        listing_df = landing.list_folder(
            spark, landing_dir, stream.path("checkpoint", "listing")
        )
        if path_exists(spark, log_path):
            listing_df = listing_df.join(
                spark.read.schema(landing.LISTING_SCHEMA).parquet(log_path),
                "path",
                "left_anti",
            )
        new_files_df = materialize_parquet(
            listing_df, stream.path("checkpoint", "new_files")
        )
        if num_batches := landing.estimate_num_splits(
            new_files_df, pace.bytes_per_batch
        ):
            new_files_df.repartition(num_batches, "path").write.parquet(
                log_path, mode="append"
            )
        if path_exists(spark, log_path):
            arrivals_df = spark.readStream.load(
                log_path, "parquet", landing.LISTING_SCHEMA, maxFilesPerTrigger=1
            )
            stream.run(arrivals_df, process_batch, TriggerConfig())
        if not pace.every_seconds:
            return
        time.sleep(pace.every_seconds)
