"""Jobs that build the silver table, the silver/archive union view and the sector summary, plus post-load checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog.publish import (
    publish_table,
    quoted,
    recover_table,
    replace_table_partitioned_by_year,
    replace_table,
)
from candlemill.functions.dates import utc_day
from candlemill.operators import silver
from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    PRICE_COLUMNS,
    clean_bars,
    clean_and_partition_bars,
    get_latest_downloads,
    estimate_series_partitions,
)
from candlemill.operators.day_masks import (
    count_bars_per_ticker,
    build_trading_day_masks,
)
from candlemill.operators.instruments import with_sector
from candlemill.operators.years import YEAR_PARTITION_COLUMN
from candlemill.sources.files import absolute_path, path_exists
from candlemill.sources.tables import read_optional_table, read_table, table_path
from candlemill.workspace import Workspace


def publish_silver(
    bars: DataFrame,
    instruments: DataFrame,
    workspace: Workspace,
    num_partitions: int | None = None,
) -> DataFrame:
    """Validate the row count and dates, replace ``silver_bars``, report its metrics and return the stored table."""
    table = workspace.table("silver_bars")
    checks = {
        "first_date": F.min("trade_date"),
        "last_date": F.max("trade_date"),
        "rows_without_sector": F.count_if(F.col("sector").isNull()),
    }
    metrics = replace_table_partitioned_by_year(
        silver.silver_bars(bars, instruments, tasks=num_partitions), table, checks
    )
    missing_sector_pct = (
        100 * metrics["rows_without_sector"] / metrics["rows"]
        if metrics["rows"]
        else None
    )
    workspace.report("silver", **metrics, without_sector_pct=missing_sector_pct)
    return workspace.spark.table(table).drop(YEAR_PARTITION_COLUMN)


def publish_union_view(workspace: Workspace, data_dir: str) -> DataFrame:
    """Create or replace the ``all_bars`` view over the silver table and the archive, and return it.

    The view references the archive's input path rather than a table, so it picks up new files and is unaffected by
    changes to, or maintenance of, a workspace copy.
    """
    spark = workspace.spark
    view = workspace.table("all_bars")
    table = workspace.table("silver_bars")
    archive_path = absolute_path(spark, table_path(data_dir, "archive_bars"))
    source_exists = {
        table: recover_table(spark, table),
        archive_path: path_exists(spark, archive_path),
    }
    if missing := [source for source, exists in source_exists.items() if not exists]:
        raise LookupError(
            f"The view {view} can't be created, because there is no table {' and no '.join(missing)}."
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {silver.build_union_view_query(table, f'parquet.{quoted(archive_path)}')}"
    )
    return spark.table(view)


def report_duplicate_days(union_df: DataFrame, workspace: Workspace) -> None:
    """Report the number of duplicate (ticker, trade_date) keys in the union view."""
    duplicate_keys = (
        union_df.groupBy(*BAR_KEY_COLUMNS).count().filter(F.col("count") > 1)
    )
    workspace.report("union_view", repeated_ticker_dates=duplicate_keys.count())


def publish_sector_summary(ticker_counts: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace ``gold_sector_summary`` and return the stored table."""
    return publish_table(
        silver.summarise_sectors(ticker_counts), workspace.table("gold_sector_summary")
    )


def silver_moving_averages(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the silver table from the feed: cleaned bars enriched with sector and moving averages.

    If the instruments table is missing, sectors are left null so that prices still load.
    """
    feed = read_table(spark, data_dir, "daily_bars")
    instruments = read_optional_table(spark, data_dir, "instruments")
    num_partitions = estimate_series_partitions(feed)
    return publish_silver(
        clean_and_partition_bars(feed, num_partitions),
        instruments,
        workspace or Workspace.scratch(spark),
        num_partitions,
    )


def silver_union_view(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the silver table and publish a view that unions it with the historical archive."""
    workspace = workspace or Workspace.scratch(spark)
    silver_moving_averages(spark, data_dir, workspace)
    union_df = publish_union_view(workspace, data_dir)
    report_duplicate_days(union_df, workspace)
    return union_df


def gold_sector_summary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count tickers and records per sector across feed and archive, matching the union view without building silver."""
    bar_counts = count_bars_per_ticker(
        build_trading_day_masks(read_table(spark, data_dir, "daily_bars"))
    ).withColumnRenamed("bars", "records")
    feed_counts = with_sector(
        bar_counts, read_optional_table(spark, data_dir, "instruments")
    )
    archive_counts = silver.count_records_per_ticker(
        silver.select_archive_records(read_table(spark, data_dir, "archive_bars"))
    )
    return publish_sector_summary(
        feed_counts.unionByName(archive_counts), workspace or Workspace.scratch(spark)
    )


def archive_latest_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the feed's latest download per ticker and date into ``merged_bars``, which is seeded from the archive."""
    table = (workspace or Workspace.scratch(spark)).table("merged_bars")
    value_columns = (*PRICE_COLUMNS, "volume")
    if not recover_table(spark, table):
        trade_date = utc_day(F.col("bar_time")).alias("trade_date")
        change_kind = F.lit("kept").alias("change_kind")
        replace_table(
            read_table(spark, data_dir, "archive_bars").select(
                "ticker", trade_date, *value_columns, change_kind
            ),
            table,
        )
    feed = read_table(spark, data_dir, "daily_bars").select(
        *BAR_KEY_COLUMNS, *value_columns, "fetched_at", "bar_id"
    )
    replace_table(
        silver.merge_changes(spark.table(table), get_latest_downloads(feed)), table
    )
    return spark.table(table)


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (ticker, trade_date) keys in the feed and flag conflicting close prices."""
    return silver.find_duplicate_keys(read_table(spark, data_dir, "daily_bars"))


def silver_freshness_check(
    spark: SparkSession, data_dir: str, *, since: date = date(2025, 3, 25)
) -> DataFrame:
    """Summarise data freshness for recent trade dates, including the number of bars with no sector."""
    bars = clean_bars(read_table(spark, data_dir, "daily_bars")).filter(
        F.col("trade_date") >= since
    )
    return silver.summarise_freshness(
        bars, read_optional_table(spark, data_dir, "instruments")
    )
